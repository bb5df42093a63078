"""Exact top-k inner product search on a pivot-distance index (Jagadish et al. 2005).

Vectors are keyed by their nearest pivot and their distance from it. Sorting by that key groups
them into annuli around each pivot, and ranges of annuli form shards. By the triangle inequality,
the distance from a query to an annulus is a lower bound on its distance to any vector inside,
which gives an upper bound on the score. A query searches its home shard first, then only the
shards that could still beat its k-th score. Within a shard, annuli are scanned in descending
order of upper bound until the remaining ones can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tagloom.llm.arrays import (
    distinct,
    from_binary_array,
    find_run_offsets,
    to_binary_array,
)
from tagloom.llm.frames import bounded_sample, shared, materialize, materialize_parts
from tagloom.llm.vectors import as_matrix, count_and_width, is_finite
from tagloom.operators.joins import lookup, stack
from tagloom.session import get_shuffle_partitions

# Caps the size of the directory, which has at most one entry per shard plus one per pivot.
MAX_SHARDS = 1 << 18

_QUERIES_PER_BLOCK = 1024
_MAX_MATRIX_CELLS = 1 << 21
_INT64_INFO = np.iinfo(np.int64)
_ANNULI_SCHEMA = "shard int, pivot long, near double, far double, longest double, ids binary, rows binary"
_QUERY_BLOCKS_SCHEMA = (
    "shard int, queries binary, floors binary, ids binary, rows binary"
)
_HITS_SCHEMA = "query long, query_id long, vec_id long"


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows, dtype=np.float64)


def _pairwise_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(rows)[:, None] - 2 * (rows @ pivots.T) + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_pivots(sample: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialized from the first rows of the sample."""
    pivots = (
        np.unique(sample[:count], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(passes):
        assignments = _pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in distinct(assignments):
            pivots[pivot] = sample[assignments == pivot].mean(axis=0)
    return pivots


def _compute_annulus_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score upper bound and the routing distance for each (query, annulus) pair."""
    pivot, inner_radius, outer_radius, max_sq_norm = (
        annuli[c].to_numpy() for c in ("pivot", "near", "far", "longest")
    )
    pivot_distances = _pairwise_distances(queries, pivots)[:, pivot]
    query_sq_norms = _squared_norms(queries)[:, None]
    gap = np.maximum(
        np.maximum(inner_radius - pivot_distances, pivot_distances - outer_radius), 0
    )
    gap_bound = (query_sq_norms + max_sq_norm - gap**2) / 2
    radius_bound = (queries @ pivots.T)[:, pivot] + np.sqrt(
        query_sq_norms
    ) * outer_radius
    tolerance = 1e-6 * (query_sq_norms + max_sq_norm + _squared_norms(pivots)[pivot])
    return np.minimum(gap_bound, radius_bound) + tolerance, pivot_distances + gap


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact and saturate at int64 limits."""
    left = queries.astype(np.float64)
    right = rows.astype(np.float64)
    products = left @ right.T
    if queries.dtype.kind == "f":
        return products
    if _squared_norms(left).max() * _squared_norms(right).max() < 2.0**104:
        return products.astype(np.int64)
    saturated = np.where(products > 0, _INT64_INFO.max, -_INT64_INFO.max)
    return np.where(np.abs(products) < 2.0**63, queries @ rows.T, saturated)


def _downcast_lossless(rows: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype of the same kind that represents every value exactly."""
    for itemsize in (1, 2, 4) if rows.dtype.kind == "i" else (2, 4):
        with np.errstate(over="ignore"):
            downcast = rows.astype(f"<{rows.dtype.kind}{itemsize}")
        if np.array_equal(downcast, rows):
            return downcast
    return rows


@dataclass(frozen=True)
class _IndexMetadata:
    """Index state that is serialized to executor tasks."""

    pivots: np.ndarray
    dtype: str

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, self.pivots.shape[1], self.dtype)

    def unpack(self, packed: pa.Array, count: int) -> np.ndarray:
        """Deserialize ``count`` vectors, inferring the possibly downcast dtype from their size."""
        buffer = from_binary_array(packed)[0]
        shape = (count, self.pivots.shape[1])
        packed_dtype = f"<{np.dtype(self.dtype).kind}{len(buffer) // prod(shape)}"
        return buffer.view(packed_dtype).astype(self.dtype, copy=False).reshape(shape)

    def keyed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(self.matrix(batch["vector"]), self.pivots)
            with_pivot = batch.append_column(
                "pivot", pa.array(distances.argmin(axis=1))
            )
            yield with_pivot.append_column("distance", pa.array(distances.min(axis=1)))

    def annuli(self, batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
        """Pack sorted vectors into annuli, ordering each annulus by id to break ties."""
        ids, pivot, distance = (
            batch[name].to_numpy() for name in ("id", "pivot", "distance")
        )
        offsets = find_run_offsets(pivot, np.arange(len(batch)) // size)
        order = np.lexsort((ids, np.repeat(offsets[:-1], np.diff(offsets))))
        rows = self.matrix(batch["vector"])
        return pa.record_batch(
            {
                "shard": batch["shard"].take(offsets[:-1]),
                "pivot": pivot[offsets[:-1]],
                "near": distance[offsets[:-1]],
                "far": distance[offsets[1:] - 1],
                "longest": np.maximum.reduceat(_squared_norms(rows), offsets[:-1]),
                "ids": to_binary_array(ids[order], offsets),
                "rows": to_binary_array(rows[order].ravel(), offsets * rows.shape[1]),
            }
        )

    def route(
        self, queries: pa.RecordBatch, directory: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield one block of queries per target shard.

        Queries are routed to their home shard. If a ``floor`` (score threshold) column is present,
        they are instead routed to every other shard that the threshold does not prune.
        """
        rows = self.matrix(queries["vector"])
        shards = directory["shard"].to_numpy()
        upper_bounds, distances = _compute_annulus_bounds(rows, self.pivots, directory)
        is_target = shards == shards[distances.argmin(axis=1), None]
        min_scores = np.full(len(rows), -np.inf)
        if "floor" in queries.column_names:
            min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
            is_target = ~is_target & ~(upper_bounds < min_scores[:, None])
        shard_starts = find_run_offsets(shards)[:-1]
        query_keys = queries["query"].to_numpy()
        ids = queries["id"].to_numpy()
        columns = {
            "queries": query_keys,
            "floors": min_scores,
            "ids": ids,
            "rows": _downcast_lossless(rows),
        }
        shard_masks = np.logical_or.reduceat(is_target, shard_starts, axis=1).T
        for shard, mask in zip(shards[shard_starts], shard_masks, strict=True):
            if mask.any():
                packed = {
                    name: [values[mask].tobytes()] for name, values in columns.items()
                }
                yield pa.record_batch({"shard": [shard], **packed})

    def search(
        self, annuli: pa.Table, block: pa.RecordBatch, k: int, skip_own: bool
    ) -> pa.RecordBatch:
        """Return one shard's top ``k`` per query, doubling the annuli scanned at each step."""
        ids, offsets = from_binary_array(annuli["ids"], "<i8")
        query_ids = from_binary_array(block["ids"], "<i8")[0]
        min_scores = from_binary_array(block["floors"], "<f8")[0]
        rows = self.unpack(annuli["rows"], len(ids))
        queries = self.unpack(block["rows"], len(query_ids))
        sentinel = -np.inf if rows.dtype.kind == "f" else _INT64_INFO.min
        top_scores = np.full((len(queries), k), sentinel)
        top_ids = np.zeros((len(queries), k), np.int64)
        upper_bounds, _ = _compute_annulus_bounds(queries, self.pivots, annuli)
        scan_order = np.argsort(-upper_bounds, axis=1)
        num_scanned = 0
        while num_scanned < len(annuli):
            candidates = scan_order[:, num_scanned : 2 * num_scanned + 1]
            num_scanned += candidates.shape[1]
            thresholds = np.maximum(min_scores, top_scores[:, 0])[:, None]
            query_idx, col_idx = np.nonzero(
                ~(np.take_along_axis(upper_bounds, candidates, axis=1) < thresholds)
            )
            if not len(query_idx):
                break
            annulus_order = np.argsort(candidates[query_idx, col_idx])
            query_idx, annulus_idx = (
                query_idx[annulus_order],
                candidates[query_idx, col_idx][annulus_order],
            )
            for start, stop in pairwise(find_run_offsets(annulus_idx).tolist()):
                active_idx = query_idx[start:stop]
                row_slice = slice(*offsets[annulus_idx[start] :][:2])
                products = _products(queries[active_idx], rows[row_slice])
                if skip_own:
                    products[query_ids[active_idx, None] == ids[row_slice]] = sentinel
                can_improve = products.max(axis=1) >= top_scores[active_idx, 0]
                _update_top_k(
                    top_scores,
                    top_ids,
                    active_idx[can_improve],
                    products[can_improve],
                    ids[row_slice],
                )
        query_idx, hit_idx = np.nonzero(
            (top_scores > sentinel) & (top_scores >= min_scores[:, None])
        )
        hits = {
            "query": from_binary_array(block["queries"], "<i8")[0][query_idx],
            "query_id": query_ids[query_idx],
            "vec_id": top_ids[query_idx, hit_idx],
            "score": top_scores[query_idx, hit_idx],
        }
        return pa.record_batch(hits)


def _update_top_k(
    top_scores: np.ndarray,
    found: np.ndarray,
    queries: np.ndarray,
    products: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge an annulus into each query's top k in place, keeping scores in ascending order."""
    k = top_scores.shape[1]
    products, ids = products[:, ::-1], ids[::-1]
    candidate_idx = np.argsort(products, axis=1, kind="stable")[:, -k:]
    all_scores = np.hstack(
        [top_scores[queries], np.take_along_axis(products, candidate_idx, axis=1)]
    )
    all_ids = np.hstack([found[queries], ids[candidate_idx]])
    top_idx = np.lexsort((~all_ids, all_scores))[:, -k:]
    top_scores[queries] = np.take_along_axis(all_scores, top_idx, axis=1)
    found[queries] = np.take_along_axis(all_ids, top_idx, axis=1)


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    selected_df = vectors.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    return selected_df.filter(col("id").isNotNull() & is_finite(col("vector")))


def _is_integral(vectors: DataFrame) -> bool:
    return dict(vectors.dtypes)["vector"].endswith("int>")


@dataclass(frozen=True)
class PivotIndex:
    """Materialized annuli, plus a directory of each shard's distance range around each pivot.

    Rows are dropped, both when indexing and when querying, if their id or vector is null or the
    vector contains a null or non-finite value. Shorter vectors are zero-padded. Duplicate rows are
    indexed and queried independently. Other columns are ignored. Empty input gives empty output.
    """

    annuli: DataFrame
    directory: pa.Table
    geometry: _IndexMetadata

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivots: int = 64,
        sample_rows: int = 4096,
        annulus_rows: int = 256,
        shard_bytes: int = 32 << 20,
    ) -> PivotIndex:
        """Index all valid rows, fitting the pivots on a sample of at most ``sample_rows``."""
        valid_df = _select_valid_vectors(vectors, id_column, vector_column)
        num_rows, dim = count_and_width(valid_df)
        sample = bounded_sample(
            valid_df, num_rows, sample_rows, "id", "vector"
        ).toArrow()["vector"]
        dtype = "<i8" if _is_integral(valid_df) else "<f8"
        metadata = _IndexMetadata(_fit_pivots(as_matrix(sample, dim), pivots), dtype)
        min_shards = min(
            get_shuffle_partitions(valid_df.sparkSession), ceil(num_rows / annulus_rows)
        )
        num_shards = min(
            max(ceil(8 * num_rows * dim / shard_bytes), min_shards, 1), MAX_SHARDS
        )
        keyed_schema = (
            f"{valid_df.schema.toNullable().toDDL()}, pivot long, distance double"
        )
        keyed_df = valid_df.mapInArrow(metadata.keyed, keyed_schema)
        # Include the id in the partition key to spread duplicate vectors across shards.
        partitioned_df = materialize(keyed_df).repartitionByRange(
            num_shards, "pivot", "distance", "id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("pivot", "distance")
        annuli_df = materialize(
            sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
                lambda batches: (
                    metadata.annuli(batch, annulus_rows) for batch in batches
                ),
                _ANNULI_SCHEMA,
            )
        )
        directory_df = annuli_df.groupBy("shard", "pivot").agg(
            F.min("near").alias("near"),
            F.max("far").alias("far"),
            F.max("longest").alias("longest"),
        )
        return cls(
            annuli_df,
            directory_df.toArrow().sort_by("shard").combine_chunks(),
            metadata,
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own: bool = True,
        wave_queries: int = 1 << 18,
    ) -> DataFrame:
        """Return up to ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by the smaller id. ``skip_own`` excludes matches with the query's own id.
        Scores are longs for an integer index. The number of queries is unlimited: they run in
        waves of about ``wave_queries``, which bounds how much a shard receives at once even when
        nothing can be pruned. Each wave's shuffle data is released before the next wave starts.
        """
        if min(k, wave_queries) < 1:
            raise ValueError("k and wave_queries must be positive")
        valid_df = _select_valid_vectors(queries, id_column, vector_column)
        if self.geometry.dtype == "<i8" and not _is_integral(valid_df):
            raise TypeError("an index of integers takes queries of integers")
        truncated_df = valid_df.withColumn(
            "vector", F.slice("vector", 1, self.geometry.pivots.shape[1])
        )
        keyed_df = materialize(
            truncated_df.withColumn("query", monotonically_increasing_id())
        )
        num_waves = max(ceil(keyed_df.count() / wave_queries), 1)

        def search_wave(wave: int) -> DataFrame:
            in_wave = pmod(xxhash64("query"), lit(num_waves)) == wave
            return self._best(keyed_df.filter(in_wave), k, skip_own)

        return materialize_parts(queries.sparkSession, num_waves, search_wave)

    def _best(self, queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        home_hits_df = materialize(self._search(queries, k, skip_own))
        min_score = (
            when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
        )
        with_min_score_df = lookup(
            queries, home_hits_df.groupBy("query").agg(min_score), "query"
        )
        hits_df = home_hits_df.union(self._search(with_min_score_df, k, skip_own))
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        ranked_df = hits_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(col("rank") <= k)

    def _search(self, queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Route and search queries. Each task buffers one shard and streams its query blocks."""
        metadata = self.geometry
        num_entries = len(self.directory)
        get_directory = shared(queries.sparkSession, self.directory)
        block_size = max(
            min(_QUERIES_PER_BLOCK, _MAX_MATRIX_CELLS // max(num_entries, 1)), 1
        )

        def route_queries(batches):
            directory = get_directory()
            for batch in batches:
                for start in range(0, len(batch) if num_entries else 0, block_size):
                    yield from metadata.route(batch.slice(start, block_size), directory)

        def search_shard(batches):
            annulus_batches, annuli = [], None
            for batch in batches:
                first_block_idx = batch["queries"].null_count
                if first_block_idx:
                    annulus_batches.append(batch.slice(0, first_block_idx))
                for row_idx in range(first_block_idx, len(batch)):
                    if annuli is None:
                        annuli = pa.Table.from_batches(annulus_batches).combine_chunks()
                    yield metadata.search(annuli, batch.slice(row_idx, 1), k, skip_own)

        num_shards = int(self.directory["shard"].to_numpy().max(initial=0)) + 1
        combined_df = stack(
            self.annuli, queries.mapInArrow(route_queries, _QUERY_BLOCKS_SCHEMA)
        )
        sorted_df = combined_df.repartitionById(
            num_shards, "shard"
        ).sortWithinPartitions(isnull("pivot"))
        score_type = "long" if metadata.dtype == "<i8" else "double"
        return sorted_df.mapInArrow(search_shard, f"{_HITS_SCHEMA}, score {score_type}")
