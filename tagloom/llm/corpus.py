"""Deduplicate the texts of a corpus and count token frequencies across the distinct texts.

Exploding to one row per token would be the largest shuffle of any job here. Instead, texts are
hash-partitioned into *lanes* of a few megabytes. Each lane pre-aggregates its token counts and
sends one packed row to each hash bucket. A bucket sums the partial counts and sends each lane the
totals for its tokens that occur more than once. Even the most frequent token therefore costs one
entry per lane, and the texts are shuffled only once because Spark reuses that exchange for the
second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tagloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    find_run_offsets,
    to_binary_array,
)
from tagloom.llm.frames import materialize
from tagloom.llm.words import iter_text_slices
from tagloom.operators.joins import materialize_hot_keys, null_safe_join
from tagloom.session import get_shuffle_partitions

LANE_BYTES = 8 << 20
TOKENS_PER_BUCKET = 2 << 20
MAX_DOC_ID = 2**63 - 1

_PARTIAL_COUNTS_SCHEMA = "lane int, bucket int, cells binary, counts binary"

CountLookup = Callable[[np.ndarray], np.ndarray]


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 truncated to 16 bytes. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def dedup_sort_key(doc_id: Column) -> Column:
    """Return the key that orders duplicates by document ID, nulls last."""
    return coalesce(doc_id.cast("long"), lit(MAX_DOC_ID))


@dataclass(frozen=True)
class Corpus:
    """``rows`` holds each input row's ``doc_id`` and ``digest``; ``lanes`` holds the texts."""

    rows: DataFrame
    lanes: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame, id_column: str, text_column: str) -> Corpus:
        """Hash documents into lanes. Duplicates share a lane; hot texts are deduplicated up front."""
        text = coalesce(col(text_column), lit(""))
        texts = docs.select(
            col(id_column).cast("long").alias("doc_id"),
            text_digest(text).alias("digest"),
            text.alias("text"),
        )
        rows = materialize(
            texts.selectExpr("doc_id", "digest", "octet_length(text) + 32L AS bytes")
        )
        total_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
        duplicate_bytes = rows.groupBy("digest").agg(
            expr("sum(bytes) - max(bytes) AS bytes")
        )
        hot_keys = materialize_hot_keys(
            duplicate_bytes.where(col("bytes") > LANE_BYTES // 32).select("digest")
        )
        texts = texts.select(
            "digest", dedup_sort_key(col("doc_id")).alias("first"), "text"
        )
        if hot_keys is not None:
            hot_groups = null_safe_join(
                texts, hot_keys, ["digest"], "left_semi"
            ).groupBy("digest", "text")
            other_texts = null_safe_join(texts, hot_keys, ["digest"], "left_anti")
            texts = other_texts.unionByName(
                hot_groups.agg(F.min("first").alias("first"))
            )
        lane = pmod(xxhash64("digest"), lit(_groups(docs, total_bytes / LANE_BYTES)))
        return cls(
            rows.drop("bytes"), texts.withColumn("lane", lane.cast("int")), total_bytes
        )

    def map_with_counts(
        self,
        tokenize: Callable[[pa.Array], np.ndarray],
        tokens_per_byte: float,
        map_fn: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit tokens of all distinct texts, then pass each text to ``map_fn`` once.

        ``map_fn`` receives a table of ``digest``, ``first`` (see ``dedup_sort_key``) and ``text``,
        and a function that looks up token counts. Counts are keyed by bucket and low 32 bits, so
        about one token in 2,000 collides with another. Counts are never underestimated and are
        consistent across texts.
        """
        num_buckets = _groups(
            self.lanes, self.size * tokens_per_byte / TOKENS_PER_BUCKET
        )

        def hash_to_cells(tokens):
            return (((tokens >> 32) * num_buckets) & 0xFFFFFFFF00000000) | (
                tokens & 0xFFFFFFFF
            )

        def count_lane_tokens(lane):
            cells = [
                hash_to_cells(tokenize(texts["text"]))
                for texts in _iter_distinct_texts(lane)
            ]
            return _build_partial_counts(lane["lane"][0].as_py(), np.concatenate(cells))

        def map_lane(lane, totals):
            low_bits, offsets = from_binary_array(totals["cells"], "<u4")
            high_bits = np.repeat(
                totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            cell_index = pd.Index((high_bits << 32) | low_bits)
            counts = np.append(from_binary_array(totals["counts"], "<u4")[0], 1)

            def lookup_counts(tokens):
                return counts[cell_index.get_indexer(hash_to_cells(tokens))]

            return pa.concat_tables(
                map_fn(texts, lookup_counts) for texts in _iter_distinct_texts(lane)
            )

        partial_counts = self.lanes.groupBy("lane").applyInArrow(
            count_lane_tokens, _PARTIAL_COUNTS_SCHEMA
        )
        totals = partial_counts.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, _PARTIAL_COUNTS_SCHEMA
        )
        cogrouped = self.lanes.groupBy("lane").cogroup(totals.groupBy("lane"))
        return cogrouped.applyInArrow(map_lane, schema)


def _groups(rows: DataFrame, num_full_groups: float) -> int:
    """Choose the number of groups, allowing smaller groups (up to a limit) to improve parallelism."""
    target_parallelism = min(
        4 * get_shuffle_partitions(rows.sparkSession), ceil(32 * num_full_groups)
    )
    return max(ceil(num_full_groups), target_parallelism, 1)


def _iter_distinct_texts(lane: pa.Table) -> Iterator[pa.Table]:
    indexed = lane.select(["digest", "first"]).append_column(
        "row", [np.arange(len(lane))]
    )
    deduplicated = indexed.group_by("digest", use_threads=False).aggregate(
        [("first", "min"), ("row", "min")]
    )
    text = lane["text"].take(deduplicated["row_min"]).combine_chunks()
    texts = pa.table(
        {
            "digest": deduplicated["digest"],
            "first": deduplicated["first_min"],
            "text": text,
        }
    )
    return (texts[batch_slice] for batch_slice in iter_text_slices(text))


def _build_partial_counts(lane: int, cells: np.ndarray) -> pa.Table:
    cells.sort()
    run_offsets = find_run_offsets(cells)
    cells = cells[run_offsets[:-1]]
    bucket_offsets = find_run_offsets(cells >> 32)
    return pa.table(
        {
            "lane": np.full(len(bucket_offsets) - 1, lane, np.int32),
            "bucket": (cells[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "cells": to_binary_array(cells.astype("<u4"), bucket_offsets),
            "counts": to_binary_array(
                np.diff(run_offsets).astype("<u4"), bucket_offsets
            ),
        }
    )


def _sum_bucket_counts(tallies: pa.Table) -> pa.Table:
    cells, offsets = from_binary_array(tallies["cells"], "<u4")
    counts, _ = from_binary_array(tallies["counts"], "<u4")
    sorted_keys = np.sort(
        (cells.astype(np.uint64) << 32) | np.arange(len(cells), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    run_offsets = find_run_offsets(sorted_keys >> 32)
    sums = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.minimum(sums, 0xFFFFFFFF), np.diff(run_offsets))
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    columns = {
        "lane": tallies["lane"],
        "bucket": tallies["bucket"],
        "cells": to_binary_array(cells[is_repeated], offsets),
        "counts": to_binary_array(totals[is_repeated], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
