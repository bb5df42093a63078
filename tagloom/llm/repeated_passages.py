"""Deduplicate repeated passages using a sparse suffix array.

Each window of ``min_words`` words is anchored at its minimizer, the n-gram with the smallest hash.
Identical windows have the same minimizer, so only suffixes at anchor positions are kept (about one
in twenty), and only if their n-gram occurs more than once. The suffixes are sorted, adjacent ones
are compared, and matches are extended in both directions. This finds every repeated window, as a
full suffix array would (Lee et al. 2022; Grabowski and Raniszewski 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tagloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    to_binary_array,
    to_list_array,
    rebatch_by_group,
)
from tagloom.llm.corpus import Corpus, CountLookup, dedup_sort_key, text_digest
from tagloom.llm.frames import (
    make_batched_udf,
    materialize,
    materialize_result,
    with_struct_fields,
    left_join_as_struct,
)
from tagloom.llm.words import WordSpans, find_words, hash_ngrams
from tagloom.operators.joins import null_safe_join, lookup

# Suffix rows set `context`, window rows set `hash`, and runs of known duplicates set neither.
_SUFFIX_ENTRIES_SCHEMA = (
    "digest binary, first long, start long, key long, "
    "context binary, before long, hash long, end long"
)
_SPANS_SCHEMA = "digest binary, start long, end long, later boolean"
_RESULT_SCHEMA = (
    "n_words long, repeated_words long, removed_words long, "
    "removed_spans array<struct<start long, end long>>, clean_text string"
)


class _Anchors(NamedTuple):
    """Minimizer positions, each with the start and length of the run of windows that share it."""

    place: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class PassageSearch:
    """Search for passages of at least ``min_words`` words. Other settings only affect performance.

    An n-gram that starts more than ``crowded`` suffixes is a hot key that would overload the task
    sorting them. Its windows are instead matched individually by hash, and the hashes are
    pre-aggregated before the shuffle.
    """

    min_words: int = 50
    gram_words: int = 12
    crowded: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.gram_words < self.min_words:
            raise ValueError("gram_words must be positive and less than min_words")

    def _anchors(self, words: WordSpans, ngram_hashes: np.ndarray) -> _Anchors:
        # Store the position in the low bits so that ties resolve to the leftmost n-gram.
        minimizers = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        target_width = self.min_words - self.gram_words + 1
        while width < target_width:
            step = min(width, target_width - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        window_counts = np.maximum(np.diff(words.bounds) - self.min_words + 1, 0)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        positions = minimizers[window_starts].astype(np.uint32)
        run_offsets = find_run_offsets(positions)
        return _Anchors(
            positions[run_offsets[:-1]].astype(np.int64),
            window_starts[run_offsets[:-1]],
            np.diff(run_offsets),
        )

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the hashes of the n-grams at the anchor positions."""
        words = find_words(texts)
        ngram_hashes = hash_ngrams(words.hashes(), self.gram_words)
        return splitmix64(ngram_hashes[self._anchors(words, ngram_hashes).place])

    def entries(self, texts: pa.Table, count_lookup: CountLookup) -> pa.Table:
        """Build rows for the suffixes to sort, hot-key windows and runs of known duplicates.

        The context of a suffix holds all the words covered by its windows.
        """
        words = find_words(texts["text"])
        ngram_hashes = hash_ngrams(words.hashes(), self.gram_words)
        positions, starts, window_counts = self._anchors(words, ngram_hashes)
        keys = splitmix64(ngram_hashes[positions])
        key_counts = count_lookup(keys)
        keys = keys.view(np.int64)

        def build_entries(
            batch_starts, key=None, context=None, before=None, hashes=None, length=None
        ):
            text_idx = np.searchsorted(words.bounds, batch_starts, "right") - 1
            relative_starts = batch_starts - words.bounds[text_idx]
            nulls = pa.nulls(len(relative_starts), pa.int64())
            return pa.table(
                {
                    "digest": texts["digest"].take(text_idx),
                    "first": texts["first"].take(text_idx),
                    "start": relative_starts,
                    "key": nulls if key is None else key,
                    "context": (
                        pa.nulls(len(relative_starts), pa.binary())
                        if context is None
                        else context
                    ),
                    "before": nulls if before is None else before,
                    "hash": nulls if hashes is None else hashes.view(np.int64),
                    "end": nulls if length is None else relative_starts + length,
                }
            )

        is_sortable = (key_counts > 1) & (key_counts <= self.crowded)
        context = words.passages(
            starts[is_sortable],
            (starts + window_counts + self.min_words - 2)[is_sortable],
        )
        suffixes = build_entries(
            starts[is_sortable],
            keys[is_sortable],
            context,
            (positions - starts)[is_sortable],
        )

        is_hot = key_counts > self.crowded
        starts = concat_ranges(starts[is_hot], window_counts[is_hot])
        keys = np.repeat(keys[is_hot], window_counts[is_hot])
        window_hashes = ngram_hashes[starts + self.min_words - self.gram_words]
        for offset in range(0, self.min_words - self.gram_words, self.gram_words):
            window_hashes = splitmix64(window_hashes) + ngram_hashes[starts + offset]
        text_ranks = _compute_ranks(texts, "first", "digest")
        order = np.lexsort(
            (
                text_ranks[offsets_to_row_indices(words.bounds)[starts]],
                window_hashes,
                keys,
            )
        )
        # Global matching only needs a batch's first two occurrences; the rest are known duplicates.
        is_candidate = np.empty(len(order), bool)
        is_candidate[order] = (
            concat_ranges(
                0, np.diff(find_run_offsets(keys[order], window_hashes[order]))
            )
            < 2
        )
        duplicate_starts = starts[~is_candidate]
        run_offsets = find_run_offsets(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        duplicates = build_entries(
            duplicate_starts[run_offsets[:-1]],
            length=np.diff(run_offsets) + self.min_words - 1,
        )
        candidates = build_entries(
            starts[is_candidate],
            keys[is_candidate],
            hashes=window_hashes[is_candidate],
            length=self.min_words,
        )
        return pa.concat_tables([suffixes, candidates, duplicates])

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans around each suffix. ``later`` marks those that occur earlier too."""
        for suffixes in rebatch_by_group(batches, ["key"]):
            positions = suffixes["start"].to_numpy() + suffixes["before"].to_numpy()
            for is_later, match_mask in enumerate(self._extend(suffixes)):
                max_left = len(match_mask) - 1
                spans = {
                    "digest": suffixes["digest"],
                    "start": positions - (max_left - match_mask[::-1].argmax(axis=0)),
                    "end": positions - match_mask.argmax(axis=0) + self.min_words,
                    "later": np.full(len(positions), bool(is_later)),
                }
                yield from pa.table(spans).filter(match_mask.any(axis=0)).to_batches()

    def _extend(self, suffixes: pa.Table) -> np.ndarray:
        """Return two masks whose ``[i, j]`` is the window starting ``i`` words before suffix ``j``.

        The first marks repeated windows, and the second those that are not the first occurrence.
        Identical windows are adjacent both among the sorted suffixes and among their sorted,
        reversed left contexts.
        """
        words = find_words(suffixes["context"])
        word_idx = np.arange(len(words.starts))
        word_ids = (
            words.passages(word_idx, word_idx).dictionary_encode().indices.to_numpy()
        )
        left_lengths = suffixes["before"].to_numpy()
        num_suffixes = len(suffixes)
        positions = words.bounds[:-1] + left_lengths
        right_lengths = np.diff(words.bounds) - left_lengths
        max_left = self.min_words - self.gram_words
        right_rank, right_lcp = _sort_with_lcp(
            word_ids, positions[:, None] + np.arange(self.min_words), right_lengths
        )
        left_rank, left_lcp = _sort_with_lcp(
            word_ids, positions[:, None] - 1 - np.arange(max_left), left_lengths
        )
        corpus_order = np.argsort(_compute_ranks(suffixes, "first", "digest", "start"))
        match_masks = np.zeros((2, max_left + 1, num_suffixes), bool)
        for left in range(max_left + 1):
            right = self.min_words - left
            suffix_idx = corpus_order[
                ((left_lengths >= left) & (right_lengths >= right))[corpus_order]
            ]
            window_ids = np.cumsum(right_lcp < right)[right_rank[suffix_idx]] * (
                num_suffixes + 1
            )
            window_ids += np.cumsum(left_lcp < left)[left_rank[suffix_idx]]
            order = np.argsort(window_ids, kind="stable")
            suffix_idx = suffix_idx[order]
            equals_next = np.diff(window_ids[order]) == 0
            match_masks[0, left, suffix_idx[:-1][equals_next]] = True
            match_masks[:, left, suffix_idx[1:][equals_next]] = True
        return match_masks


def _compute_ranks(table: pa.Table, *sort_columns: str) -> np.ndarray:
    indexed = table.select(sort_columns).append_column("row", [np.arange(len(table))])
    return np.argsort(
        indexed.sort_by([(name, "ascending") for name in sort_columns])[
            "row"
        ].to_numpy()
    )


def _sort_with_lcp(
    word_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort word sequences and return their ranks and the longest common prefix (LCP) array."""
    sequences = word_ids.take(positions, mode="clip")
    sequences[np.arange(positions.shape[1]) >= lengths[:, None]] = -1
    order = np.argsort(sequences.view(f"S{sequences.strides[0]}").ravel())
    sequences = sequences[order]
    lcp = np.zeros(len(sequences), np.int64)
    lcp[1:] = np.logical_and.accumulate(sequences[1:] == sequences[:-1], axis=1).sum(
        axis=1
    )
    return np.argsort(order), lcp


def _find_repeated_spans(corpus: Corpus, search: PassageSearch) -> DataFrame:
    """Return the ``first`` document, ``has_copies`` flag and repeated ``spans`` per ``digest``."""
    key_density = 2 / (search.min_words - search.gram_words + 2) / 6
    entries_df = materialize(
        corpus.map_with_counts(
            search.keys, key_density, search.entries, _SUFFIX_ENTRIES_SCHEMA
        )
    )
    suffixes_df = entries_df.filter("before IS NOT NULL").drop("hash", "end")
    sorted_suffixes_df = suffixes_df.repartition("key").sortWithinPartitions("key")
    windows_df = entries_df.filter("hash IS NOT NULL").drop("context", "before")
    occurrence = struct("first", "digest", "start")
    first_occurrence = when(count("*") > 1, F.min(occurrence)).alias("oldest")
    repeated_hashes_df = (
        windows_df.groupBy("key", "hash")
        .agg(first_occurrence)
        .filter("oldest IS NOT NULL")
    )
    hot_matches_df = null_safe_join(
        windows_df, repeated_hashes_df, ["key", "hash"], "inner"
    )
    spans_df = (
        sorted_suffixes_df.mapInArrow(search.matches, _SPANS_SCHEMA)
        .union(
            hot_matches_df.select("digest", "start", "end", occurrence != col("oldest"))
        )
        .union(
            entries_df.filter("key IS NULL").select("digest", "start", "end", lit(True))
        )
    )
    spans_agg = expr("collect_list(struct(start, end, later)) AS spans")
    spans_by_digest_df = spans_df.groupBy("digest").agg(spans_agg)
    sort_key = dedup_sort_key(col("doc_id"))
    distinct_texts_df = corpus.rows.groupBy("digest").agg(
        F.min(sort_key).alias("first"),
        (F.min(sort_key) < F.max(sort_key)).alias("has_copies"),
    )
    return lookup(distinct_texts_df, spans_by_digest_df, "digest").filter(
        "has_copies OR spans IS NOT NULL"
    )


def _remove_spans(rows: pa.StructArray, min_words: int) -> pa.StructArray:
    texts, spans, has_copies, is_copy = rows.flatten()
    words = find_words(texts)
    word_counts = np.diff(words.bounds)
    word_text_idx = offsets_to_row_indices(words.bounds)
    span_starts, span_ends, is_later = (
        field.to_numpy(False) for field in spans.flatten().flatten()
    )
    base_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )

    def build_coverage_mask(
        span_selector: np.ndarray | slice, whole_text_mask: pa.Array
    ) -> np.ndarray:
        deltas = np.bincount(
            (base_offsets + span_starts)[span_selector],
            minlength=len(word_text_idx) + 1,
        )
        deltas -= np.bincount(
            (base_offsets + span_ends)[span_selector], minlength=len(word_text_idx) + 1
        )
        whole_text_mask = whole_text_mask.fill_null(False).to_numpy(False) & (
            word_counts >= min_words
        )
        return (np.cumsum(deltas)[:-1] > 0) | whole_text_mask[word_text_idx]

    is_repeated = build_coverage_mask(slice(None), has_copies)
    is_removed = build_coverage_mask(is_later, is_copy)
    run_offsets = find_run_offsets(word_text_idx, is_removed)
    removed_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    removed_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    text_idx = word_text_idx[removed_starts]
    byte_offsets = from_binary_array(texts)[1]
    next_word_starts = np.append(words.starts, len(words.content))[removed_ends]
    removed_byte_ranges = np.column_stack(
        [
            words.starts[removed_starts],
            np.minimum(next_word_starts, byte_offsets[text_idx + 1]),
        ]
    )
    segment_lengths = np.diff(
        removed_byte_ranges.ravel(), prepend=0, append=len(words.content)
    )
    clean_bytes = words.content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(removed_starts, words.bounds)
    clean_offsets = (
        byte_offsets - lengths_to_offsets(segment_lengths[1::2])[span_offsets]
    )
    removed_spans = pa.record_batch(
        {
            "start": removed_starts - words.bounds[text_idx],
            "end": removed_ends - words.bounds[text_idx],
        }
    )
    result = {
        "n_words": word_counts,
        "repeated_words": np.diff(lengths_to_offsets(is_repeated)[words.bounds]),
        "removed_words": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
        "removed_spans": to_list_array(removed_spans.to_struct_array(), span_offsets),
        "clean_text": to_binary_array(clean_bytes, clean_offsets).view(pa.string()),
    }
    return pa.record_batch(result).to_struct_array()


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``clean_text`` column without the passages that occur earlier in the corpus.

    A word is *repeated* if a window covering it occurs anywhere else. It is *removed*, along with
    trailing whitespace, if that other occurrence is in a document with a smaller id or earlier in
    the same document. Words are split on ASCII whitespace and compared exactly. Also adds
    ``n_words``, ``repeated_words``, ``removed_words`` and ``removed_spans`` (word offsets, end
    exclusive).

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort
    last, and ties on id are broken by the text digest. Rows with the same id and text count as one
    document and all receive the same result. Empty input gives empty output.
    """
    spans_df = materialize_result(
        docs.sparkSession,
        lambda: _find_repeated_spans(Corpus.of(docs, id_column, text_column), search),
    )
    text = col(text_column)
    joined_df, match_column = left_join_as_struct(
        docs, spans_df, digest=text_digest(text)
    )
    match_struct = col(match_column)
    is_copy = dedup_sort_key(col(id_column)) > match_struct["first"]
    remove_spans_udf = make_batched_udf(
        docs.sparkSession,
        lambda: lambda rows: _remove_spans(rows, search.min_words),
        _RESULT_SCHEMA,
    )
    result = remove_spans_udf(
        struct(text, match_struct["spans"], match_struct["has_copies"], is_copy)
    )
    cleaned_df = with_struct_fields(
        joined_df.withColumn(match_column, result), col(match_column)
    ).drop(match_column)
    return cleaned_df.withColumn(
        "clean_text", when(text.isNotNull(), col("clean_text"))
    )
