"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

This follows the partitioned k-wise signatures of Wang et al. (2016). Shingles are ordered from
rare to frequent and assigned to classes by document frequency. The prefixes of two similar sets
must share either one shingle of the rarest class or k shingles of class k, with the prefix
extended accordingly. Common phrases therefore produce candidates only when several co-occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tagloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_binary_array,
    offsets_to_row_indices,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    to_binary_array,
)
from tagloom.llm.candidates import (
    BLOCK_NODES,
    POSTINGS_SCHEMA,
    assign_all_tiles,
    count_similarity_edges,
    assign_initial_tiles,
    build_neighbourhoods,
    compute_intersection_sizes,
    find_spanning_edges,
)
from tagloom.llm.corpus import Corpus, CountLookup, dedup_sort_key, text_digest
from tagloom.llm.frames import materialize, materialize_result, left_join_as_struct
from tagloom.llm.words import find_words, hash_ngrams
from tagloom.operators.graph import find_connected_components
from tagloom.operators.joins import lookup

_BLOCK_SHINGLES = 1 << 19
_SHINGLE_SETS_SCHEMA = (
    "digest binary, n_shingles long, shingles binary, rarities binary"
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are similar if the Jaccard index of their ``words``-grams is at least ``threshold``.

    ``class_limits`` affects only performance. By default, shingles in at most 2**4 texts are
    indexed individually, those in at most 2**8 in pairs, and the rest in triples.
    """

    words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (4, 8)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "words must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text and their offsets."""
        words = find_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        ngrams = hash_ngrams(word_hashes, self.words)
        shingle_sets = []
        for start, stop in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if stop - start >= self.words:
                shingle_sets.append(distinct(ngrams[start : stop - self.words + 1]))
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
                )
        return np.concatenate(shingle_sets), lengths_to_offsets(
            [len(shingles) for shingles in shingle_sets]
        )

    def shared_parts(self, texts: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        """Return each set's size and the shingles that also occur in other texts.

        The shingles are omitted if there are too few to reach the threshold.
        """
        shingles, offsets = self.sets(texts["text"])
        counts = lookup_counts(shingles)
        sizes = np.diff(offsets)
        can_match = np.diff(lengths_to_offsets(counts > 1)[offsets]) >= _ceil_multiply(
            sizes, self.ratio
        )
        shared_indices = np.flatnonzero((counts > 1) & np.repeat(can_match, sizes))
        offsets = np.searchsorted(shared_indices, offsets)
        return pa.table(
            {
                "digest": texts["digest"],
                "n_shingles": sizes,
                "shingles": to_binary_array(shingles[shared_indices], offsets),
                "rarities": to_binary_array(
                    np.ceil(np.log2(counts[shared_indices])).astype(np.uint8), offsets
                ),
            }
        )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the signature postings of each shingle set.

        Any two similar sets share a signature for which the smaller set is eligible as leader.
        """
        for batch in batches:
            for batch_slice in iter_batch_slices(
                from_binary_array(batch["rarities"])[1], 1 << 17
            ):
                yield from self._signatures(batch[batch_slice])

    def _signatures(self, shingle_sets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = from_binary_array(shingle_sets["shingles"], "<u8")
        log_counts = from_binary_array(shingle_sets["rarities"])[0]
        set_indices = offsets_to_row_indices(offsets)
        order = np.argsort(set_indices << 8 | log_counts, kind="stable")
        shingles = shingles[order]
        arity = 1 + np.searchsorted(self.class_limits, log_counts[order])
        nodes = shingle_sets["node"].to_numpy()
        sizes = shingle_sets["n_shingles"].to_numpy()
        loads = np.clip(np.diff(offsets) / _BLOCK_SHINGLES, 1 / BLOCK_NODES, 0.5)
        # Maximum shared shingles that a match can lack: for any match, and for one at least as large.
        max_missing = np.diff(offsets) - _ceil_multiply(sizes, self.ratio)
        max_missing_as_smaller = np.diff(offsets) - _ceil_multiply(
            sizes, 2 * self.ratio / (1 + self.ratio)
        )
        # A candidate pair is generated at the size level of its smaller set.
        level, min_level = (
            np.frexp(n)[1] - 1 for n in (sizes, _ceil_multiply(sizes, self.ratio))
        )
        for level_delta in range((level - min_level).max() + 1):
            groups, k = self._groups(
                shingles, arity, np.maximum(level - level_delta, 0)[set_indices]
            )
            coverage = _compute_prefix_coverage(set_indices, groups, k, offsets)
            prefix = np.flatnonzero(
                (coverage <= max_missing[set_indices])
                & (level - level_delta >= min_level)[set_indices]
            )
            keys, last_indices = _hash_combinations(
                shingles[prefix], set_indices[prefix], groups[prefix], k[prefix]
            )
            key_rows = set_indices[prefix[last_indices]]
            can_be_leader = (
                coverage[prefix[last_indices]] <= max_missing_as_smaller[key_rows]
            ) & (level_delta == 0)
            rank = pa.array(nodes[key_rows], mask=~can_be_leader)
            yield pa.record_batch(
                {
                    "key": keys,
                    "node": nodes[key_rows],
                    "load": loads[key_rows],
                    "rank": rank,
                }
            )

    def _groups(
        self, shingles: np.ndarray, arity: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition each class so the number of combinations stays linear in the prefix length.

        Each group of class k extends the prefix by k - 1. The number of groups is capped so that
        the full prefix fits in any set of the level. Sets too small for even one group fall back
        to single shingles.
        """
        overhead = sum(range(len(self.class_limits) + 1)) + 1
        num_buckets = (
            _ceil_multiply(1 << level.astype(np.int64), self.ratio) // overhead
        )
        k = np.where(num_buckets > 0, arity, 1)
        bucket = (shingles >> 1).view(np.int64) % np.maximum(num_buckets, 1)
        return bucket << 12 | level << 6 | k, k

    def comparison(
        self, shingle_sets: pa.Table
    ) -> Callable[[slice, slice], np.ndarray]:
        """Return a function that verifies candidate pairs by counting their common shingles."""
        shingles, offsets = from_binary_array(shingle_sets["shingles"], "<u8")
        sizes = shingle_sets["n_shingles"].to_numpy()
        ratio = self.ratio

        def compare(left: slice, right: slice) -> np.ndarray:
            intersection = compute_intersection_sizes(shingles, offsets, left, right)
            union = sizes[left, None] + sizes[right] - intersection
            return intersection * ratio.denominator >= union * ratio.numerator

        return compare


def _ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _compute_prefix_coverage(
    set_indices: np.ndarray, groups: np.ndarray, k: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each shingle, count the preceding ones another set must lack to share no signature."""
    order = np.lexsort((groups, set_indices))
    adds_coverage = np.empty(len(set_indices), bool)
    adds_coverage[order] = (
        concat_ranges(1, np.diff(find_run_offsets(set_indices[order], groups[order])))
        >= k[order]
    )
    cumulative = lengths_to_offsets(adds_coverage)
    return cumulative[:-1] - cumulative[offsets[set_indices]]


def _hash_combinations(
    shingles: np.ndarray, set_indices: np.ndarray, groups: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last shingle index of every k-combination within a set and group."""
    order = np.lexsort((groups, set_indices))
    run_offsets = find_run_offsets(set_indices[order], groups[order])
    shingles = shingles[order]
    k = k[order]
    last = np.arange(len(order))
    num_following = np.repeat(run_offsets[1:], np.diff(run_offsets)) - last - 1
    keys = splitmix64(groups[order]) + shingles
    all_keys, all_last = [], []
    for length in range(1, k.max(initial=1) + 1):
        is_complete = k[last] == length
        all_keys.append(keys[is_complete])
        all_last.append(order[last[is_complete]])
        keys = splitmix64(keys[~is_complete])
        last = last[~is_complete]
        keys = np.repeat(keys, num_following[last])
        last = concat_ranges(last + 1, num_following[last])
        keys += shingles[last]
    return np.concatenate(all_keys).view(np.int64), np.concatenate(all_last)


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the ``root`` of each ``node``, without verifying already connected candidates."""
    block_counts = materialize(
        members.groupBy("leader").agg(expr("ceil(sum(load)) AS blocks"))
    )
    initial_tiles = assign_initial_tiles(lookup(members, block_counts, "leader"))
    roots = find_connected_components(
        materialize(
            find_spanning_edges(initial_tiles, shingle_sets, similarity.comparison)
        )
    )
    multi_block_leaders = block_counts.filter("blocks > 1").drop("blocks")
    if multi_block_leaders.isEmpty():
        return roots
    remaining = lookup(
        lookup(members, multi_block_leaders, "leader", "inner"), roots, "node"
    )
    remaining = materialize(remaining.withColumn("clique", coalesce("root", "node")))
    new_edges = find_spanning_edges(
        assign_all_tiles(remaining), shingle_sets, similarity.comparison
    )
    new_edges = materialize(new_edges)
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(roots.unionByName(new_edges))
    )


def _assign_components(
    corpus: Corpus, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    """Return the corpus rows with ``n_shingles`` and ``first``, their component's representative."""
    shared_shingles = corpus.map_with_counts(
        lambda texts: similarity.sets(texts)[0],
        1 / 6,
        similarity.shared_parts,
        _SHINGLE_SETS_SCHEMA,
    )
    nodes = materialize(
        shared_shingles.withColumn("node", monotonically_increasing_id())
    )
    rows = lookup(corpus.rows, nodes.select("digest", "n_shingles", "node"), "digest")
    shingle_sets = nodes.filter("length(shingles) > 0").drop("digest")
    members = materialize_result(
        nodes.sparkSession,
        lambda: build_neighbourhoods(
            materialize(shingle_sets.mapInArrow(similarity.postings, POSTINGS_SCHEMA))
        ),
    )
    shingle_sets = shingle_sets.drop("rarities")
    if count_links:
        weights = (
            rows.filter("n_shingles > 0")
            .groupBy("node")
            .agg(count("*").alias("weight"))
        )
        payloads = lookup(shingle_sets, weights, "node")
        singletons = members.withColumn("clique", col("node"))
        links = materialize(
            count_similarity_edges(singletons, payloads, similarity.comparison)
        )
        roots = find_connected_components(links.select("node", "root"))
        all_links = links.select("node", "links").union(
            weights.selectExpr("node", "weight - 1")
        )
        link_counts = all_links.groupBy("node").agg(F.sum("links").alias("n_links"))
        rows = lookup(rows, link_counts, "node").fillna(0, ["n_links"])
    else:
        roots = _find_components(members, shingle_sets, similarity)
    rows = materialize(
        lookup(rows, roots, "node").withColumn("root", coalesce("root", "node"))
    )
    row_key = struct(dedup_sort_key(col("doc_id")).alias("place"), "doc_id", "digest")
    representatives = (
        rows.filter("n_shingles > 0").groupBy("root").agg(F.min(row_key).alias("first"))
    )
    grouped = lookup(rows, representatives, "root").withColumn(
        "first", coalesce("first", row_key)
    )
    return grouped.drop("node", "root")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Components are transitive. Words are split on ASCII whitespace and only A to Z are lowercased.
    A text shorter than one shingle is treated as a single shingle; a null or blank text has none
    and matches nothing. Long texts are not truncated. Duplicate rows each get an output row, a
    null id is never chosen to identify a component, and empty input gives empty output. Other
    columns are ignored.

    ``count_links`` adds ``n_links``, the number of other similar rows. This requires comparing
    every pair of near-duplicates, whereas finding components alone is linear in the group size.
    """
    grouped = materialize_result(
        docs.sparkSession,
        lambda: _assign_components(
            Corpus.of(docs, id_column, text_column), similarity, count_links
        ),
    )
    extra_columns = ["n_links"] if count_links else []
    return grouped.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", *extra_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties on id are broken by text digest. Null and blank texts are all kept, except that rows with
    the same id and text are always deduplicated.
    """

    def find_representatives() -> DataFrame:
        grouped = _assign_components(
            Corpus.of(docs, id_column, text_column), similarity, False
        )
        first_rows = grouped.filter("doc_id <=> first.doc_id AND digest = first.digest")
        return first_rows.groupBy("doc_id", "digest").agg(count("*").alias("repeats"))

    representatives = materialize_result(docs.sparkSession, find_representatives)
    join_keys = {
        "doc_id": col(id_column).cast("long"),
        "digest": text_digest(col(text_column)),
    }
    joined, match_column = left_join_as_struct(docs, representatives, **join_keys)
    unique_rows = joined.filter(col(match_column)["repeats"] == 1).drop(match_column)
    if representatives.filter("repeats > 1").isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy(match_column).orderBy(lit(0)))
    duplicate_rows = joined.filter(col(match_column)["repeats"] > 1).withColumn(
        match_column, row_number
    )
    return unique_rows.union(
        duplicate_rows.filter(col(match_column) == 1).drop(match_column)
    )
