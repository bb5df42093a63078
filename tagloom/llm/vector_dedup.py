"""Find near-duplicate embeddings with cross-polytope LSH (Andoni et al. 2015).

Each hash function rotates a vector with three rounds of random sign flips and fast Hadamard
transforms, then returns the closest signed axis. A table's bucket key combines several hashes.
With multi-probe lookup, a vector also checks the next closest buckets. Every candidate pair is
verified by exact cosine similarity, so false negatives are possible but false positives are not.

Real embeddings tend to share a common direction, which would skew them into a few buckets. Vectors
are therefore mean-centred per label before hashing if a sample shows that this lowers the cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, monotonically_increasing_id

from tagloom.llm.arrays import splitmix64
from tagloom.llm.candidates import (
    BLOCK_NODES,
    POSTINGS_SCHEMA,
    count_similarity_edges,
    build_neighbourhoods,
)
from tagloom.llm.frames import bounded_sample, materialize, materialize_result
from tagloom.llm.vectors import as_matrix, count_and_width, is_finite
from tagloom.operators.graph import find_connected_components
from tagloom.operators.joins import null_safe_join, lookup

_BUCKETS_PER_VECTOR = 16
_HASH_BATCH_SIZE = 1 << 16
_CLUSTER_SAMPLES = 4
_MEAN_SAMPLES = 32


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the unscaled Walsh-Hadamard transform of each column (of power-of-two length)."""
    source = columns.copy()
    target = np.empty(columns.shape, columns.dtype)
    for level in range(len(columns).bit_length() - 1):
        pairs = source.reshape(1 << level, 2, -1)
        results = target.reshape(1 << level, 2, -1)
        np.add(pairs[:, 0], pairs[:, 1], out=results[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=results[:, 1])
        source, target = target, source
    return source


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH family of ``tables`` tables with ``hashes`` hashes per key, in ``width`` dimensions.

    ``means`` maps each scope to the mean subtracted from its unit vectors. The None entry is the
    default for all other scopes.
    """

    width: int
    hashes: int
    probes: int
    tables: int
    seed: int
    means: Mapping[int | None, np.ndarray] = field(default_factory=dict)

    @classmethod
    def tuned(
        cls,
        count: int,
        width: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeLSH:
        """Choose a key length that makes chance collisions rare, and enough tables for ``recall``.

        Single-table recall is estimated on random pairs with cosine similarity at the threshold.
        """
        width = max(1 << (width - 1).bit_length(), 32)
        num_hashes = math.ceil(math.log(_BUCKETS_PER_VECTOR * max(count, 1), 2 * width))
        single_table = cls(width, num_hashes, probes, 1, seed)
        anchors, noise = map(
            _l2_normalize, np.random.default_rng(seed).normal(size=(2, 2000, width))
        )
        orthogonal = _l2_normalize(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        anchor_keys = single_table.keys(anchors, 0)
        neighbour_keys = single_table.keys(neighbours, 0)
        miss_rate = (
            1
            - ((anchor_keys == neighbour_keys[0]) | (neighbour_keys == anchor_keys[0]))
            .any(axis=0)
            .mean()
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall, np.clip(miss_rate, 0.01, 0.999))),
        )

    def fitted(
        self, sample: pa.Table, count: int, threshold: float, recall: float
    ) -> CrossPolytopeLSH:
        """Return a mean-centred family if it at least halves postings and candidates, else self.

        Centring also widens the angle between similar vectors, so it needs more tables. Tables are
        added until the sampled vectors collide with synthetic neighbours at the threshold often
        enough to reach ``recall``.
        """
        rows = _l2_normalize(as_matrix(sample["vector"], self.width))
        scopes = sample["scope"].to_numpy()
        if len(rows) < _MEAN_SAMPLES:
            return self
        scope_ids, scope_sizes = np.unique(scopes, return_counts=True)
        means = {
            scope: rows[scopes == scope].mean(axis=0)
            for scope in scope_ids[scope_sizes >= _MEAN_SAMPLES]
        }
        centred = replace(self, means=means | {None: rows.mean(axis=0)})
        cost_ratio = self._cost(rows, scopes, count) / centred._cost(
            rows, scopes, count
        )
        anchors = centred.residuals(rows, scopes)
        # Place each synthetic neighbour at the same distance from the mean as its anchor.
        radius = np.linalg.norm(anchors, axis=1, keepdims=True) + 1e-9
        cosine = np.maximum(1 - (1 - threshold) / radius**2, -1)
        noise = np.random.default_rng(self.seed).normal(size=anchors.shape)
        orthogonal = _l2_normalize(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True) / radius**2
        )
        neighbours = cosine * anchors + radius * np.sqrt(1 - cosine**2) * orthogonal
        collided = False
        for table in range(int(self.tables * cost_ratio / 2)):
            anchor_keys = self.keys(anchors, table)
            neighbour_keys = self.keys(neighbours, table)
            collided |= (
                (anchor_keys == neighbour_keys[0]) | (neighbour_keys == anchor_keys[0])
            ).any(axis=0)
            if collided.mean() >= recall:
                return replace(centred, tables=table + 1)
        return self

    def _cost(self, rows: np.ndarray, scopes: np.ndarray, count: int) -> float:
        """Extrapolate postings plus candidates per vector and table from a sample to ``count``."""
        keys = self.keys(self.residuals(rows, scopes), 0).view(np.int64) ^ scopes
        primary_keys = np.sort(keys[0])
        collisions = (
            np.searchsorted(primary_keys, keys, "right")
            - np.searchsorted(primary_keys, keys)
        ).sum() - len(rows)
        return self.probes + collisions * count / len(rows) ** 2

    def residuals(self, rows: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Subtract each scope's mean from its unit vectors, if this family is mean-centred."""
        if not self.means:
            return rows
        return rows - np.array(
            [self.means.get(scope, self.means[None]) for scope in scopes]
        )

    def keys(self, rows: np.ndarray, table: int) -> np.ndarray:
        """Return one table's bucket keys, a column per vector: its primary bucket, then probes."""
        signs = np.random.default_rng([self.seed, table]).choice(
            np.float32([-1, 1]), (self.hashes, 3, self.width, 1)
        )
        columns = np.ascontiguousarray(rows.T, np.float32)
        row_ids = np.arange(len(rows))
        primary_keys = np.zeros(len(rows), np.uint64)
        key_deltas = []
        probe_costs = []
        for hash_index, flips in enumerate(signs, table * self.hashes):
            rotated = columns
            for flip in flips:
                rotated = hadamard_transform(rotated * flip)
            magnitudes = np.abs(rotated.T, order="C")
            nearest = []
            for _ in range(3):
                axis = magnitudes.argmax(axis=1)
                vertex = (
                    2 * (hash_index * self.width + axis)
                    + (rotated[axis, row_ids] < 0)
                    + 1
                )
                nearest.append((splitmix64(vertex), magnitudes[row_ids, axis]))
                magnitudes[row_ids, axis] = -1
            (best_hash, best_magnitude), *alternatives = nearest
            primary_keys += best_hash
            key_deltas += [alt_hash - best_hash for alt_hash, _ in alternatives]
            probe_costs += [
                best_magnitude - alt_magnitude for _, alt_magnitude in alternatives
            ]
        best_probes = np.argsort(probe_costs, axis=0, kind="stable")[: self.probes - 1]
        return np.vstack(
            [
                primary_keys,
                primary_keys
                + np.take_along_axis(np.array(key_deltas), best_probes, axis=0),
            ]
        )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per vector and bucket.

        ``rank`` is null for probes, so a vector can only be the leader of its primary buckets.
        """
        chunk_size = max(_HASH_BATCH_SIZE // self.width, 64)
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            scopes = chunk["scope"].to_numpy()
            rows = self.residuals(
                _l2_normalize(as_matrix(chunk["vector"], self.width)), scopes
            )
            keys = np.array([self.keys(rows, table) for table in range(self.tables)])
            _, probe_ids, row_ids = np.indices(keys.shape).reshape(3, -1)
            yield pa.record_batch(
                {
                    "key": (keys.view(np.int64) ^ scopes).ravel(),
                    "node": chunk["node"].take(row_ids),
                    "load": np.full(len(row_ids), 1 / BLOCK_NODES),
                    "rank": pa.array(
                        chunk["rank"].to_numpy()[row_ids], mask=probe_ids > 0
                    ),
                }
            )


def _find_cluster_centres(
    sample: pa.Table, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and scopes of the near-duplicate clusters large enough to show in a sample."""
    rows = _l2_normalize(as_matrix(sample["vector"], width))
    scopes = sample["scope"].to_numpy()
    is_similar = (rows @ rows.T >= threshold) & (scopes[:, None] == scopes)
    centres = []
    leaders = []
    unassigned = np.ones(len(rows), bool)
    for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        if (
            unassigned[row]
            and (members := is_similar[row] & unassigned).sum() >= _CLUSTER_SAMPLES
        ):
            centres.append(rows[members].mean(axis=0))
            leaders.append(row)
            unassigned &= ~members
    return _l2_normalize(np.reshape(centres, (-1, width))), scopes[leaders]


def _assign_cliques(
    vectors: DataFrame, sample: pa.Table, width: int, threshold: float
) -> DataFrame:
    """Assign vectors within half the threshold angle of a cluster centre to the same clique.

    Such vectors are guaranteed to match each other, so they need no pairwise comparison.
    """
    centres, scopes = _find_cluster_centres(sample, width, threshold)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign(batches):
        for batch in batches:
            is_close = (
                _l2_normalize(as_matrix(batch["vector"], width)) @ centres.T
                >= half_angle_cosine
            )
            row_ids, centre_ids = np.nonzero(
                is_close & (batch["scope"].to_numpy()[:, None] == scopes)
            )
            clique_ids = batch["node"].to_numpy().copy()
            np.minimum.at(clique_ids, row_ids, centre_ids - len(centres))
            yield batch.select(["node", "weight"]).append_column(
                "clique", pa.array(clique_ids)
            )

    return vectors.mapInArrow(assign, "node long, weight long, clique long")


def _find_components(
    vectors: DataFrame, lsh: CrossPolytopeLSH, sample: pa.Table, threshold: float
) -> DataFrame:
    """Return ``node``, ``n_links`` and the component ``root`` for each distinct vector."""

    def make_comparator(tiles: pa.Table) -> Callable[[slice, slice], np.ndarray]:
        rows = _l2_normalize(as_matrix(tiles["vector"], lsh.width))
        scopes = tiles["scope"].to_numpy()
        return lambda left, right: (
            (rows[left] @ rows[right].T >= threshold)
            & (scopes[left, None] == scopes[right])
        )

    def find_candidates() -> DataFrame:
        postings = vectors.mapInArrow(lsh.postings, POSTINGS_SCHEMA)
        return lookup(
            build_neighbourhoods(materialize(postings)), cliques.drop("weight"), "node"
        )

    cliques = materialize(_assign_cliques(vectors, sample, lsh.width, threshold))
    candidates = materialize_result(vectors.sparkSession, find_candidates)
    edges = materialize(
        count_similarity_edges(candidates, vectors.drop("rank"), make_comparator)
    )
    roots = find_connected_components(
        edges.select("node", "root").union(cliques.select("node", "clique"))
    )
    inter_clique_counts = edges.groupBy("node").agg(F.sum("links").alias("outside"))
    intra_clique_counts = cliques.groupBy("clique").agg(
        (F.sum("weight") - 1).alias("inside")
    )
    joined = lookup(
        lookup(
            lookup(cliques, intra_clique_counts, "clique"), inter_clique_counts, "node"
        ),
        roots,
        "node",
    )
    return joined.selectExpr(
        "node",
        "inside + coalesce(outside, 0) AS n_links",
        "coalesce(root, node) AS root",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    recall: float = 0.99,
    probes: int = 4,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the
    component) and ``kept``.

    Two rows are linked if their cosine similarity is at least ``threshold`` and they have the same
    value in the ``within`` column. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. At most ``sample_rows`` vectors are
    sampled to detect very large clusters and a common direction. If there is a common direction,
    the recall holds on average over vectors distributed like the sample.

    A row has no links if its ``within`` value is null, or if its vector is null, empty, all zeros
    or contains a null or non-finite value. Shorter vectors are zero-padded. Identical vectors are
    always linked, including duplicate rows. A null id is ignored when choosing ``component_id``,
    and is kept only if its component has no non-null id. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and probes be positive"
        )
    label = col(within) if within else lit(0)
    vector = col(vector_column)
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    df = embeddings.select(col(id_column).cast("long"), label, vector, is_valid)
    df = df.toDF("vec_id", "label", "vector", "usable")

    def compute() -> DataFrame:
        grouped = df.filter("usable").groupBy("label", "vector")
        deduplicated = grouped.agg(
            F.count("*").alias("weight"), F.min("vec_id").alias("first")
        )
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        hash_exprs = "xxhash64(label) AS scope", "xxhash64(label, vector) AS rank"
        vectors = nodes.selectExpr("node", "weight", "vector", *hash_exprs)
        count, width = count_and_width(vectors)
        lsh = CrossPolytopeLSH.tuned(count, width, threshold, recall, probes, seed)
        sample = bounded_sample(vectors, count, sample_rows, "rank").toArrow()
        lsh = lsh.fitted(sample, count, threshold, recall)
        nodes_with_roots = materialize(
            lookup(nodes, _find_components(vectors, lsh, sample, threshold), "node")
        )
        component_ids = nodes_with_roots.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        nodes_with_components = lookup(nodes_with_roots, component_ids, "root")
        valid_df = null_safe_join(
            df.filter("usable"), nodes_with_components, ["label", "vector"], "left"
        )
        invalid_df = df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id")
        return valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)

    result = materialize_result(embeddings.sparkSession, compute)
    return result.withColumn("kept", expr("vec_id <=> component_id"))
