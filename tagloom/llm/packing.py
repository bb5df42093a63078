"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass materializes each document with its offset within its partition. A prefix sum over
the partition totals makes those offsets global, and the second pass splits documents at every
multiple of the sequence length. No tokens are shuffled, and only the last sequence can be short.
For trainers that accept any power-of-two length, it can be split further into such lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tagloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from tagloom.llm.frames import shared, materialize

_SEGMENT_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def _with_local_offsets(docs: DataFrame, token_dtype: str) -> DataFrame:
    """Add each document's ``partition`` and ``local_end``, its end offset within that partition."""

    def append_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        running_total = 0
        for batch in batches:
            offsets = running_total + from_binary_array(batch["tokens"], token_dtype)[1]
            running_total = offsets[-1]
            with_partition = batch.append_column(
                "partition", pa.repeat(partition_id, len(batch))
            )
            yield with_partition.append_column("local_end", pa.array(offsets[1:]))

    offset_fields = StructType.fromDDL("partition long, local_end long")
    return docs.mapInArrow(append_offsets, StructType([*docs.schema, *offset_fields]))


def _compute_partition_offsets(docs_with_offsets: DataFrame) -> np.ndarray:
    """Return each partition's global token offset, collecting one value per first-pass task."""
    totals = (
        docs_with_offsets.groupBy("partition")
        .agg(F.max("local_end").alias("total"))
        .toArrow()
    )
    partition_ids = totals["partition"].to_numpy()
    sizes = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    sizes[partition_ids] = totals["total"].to_numpy()
    return lengths_to_offsets(sizes)


class _SequenceLayout:
    """Sequence boundaries in a stream of ``total`` tokens: full-length sequences, then the tail."""

    def __init__(self, total: int, length: int, split_tail: bool):
        self._length, (self._full, remainder) = length, divmod(total, length)
        powers_of_two = [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        self._tail = (
            total
            - remainder
            + lengths_to_offsets(powers_of_two if split_tail else [remainder])
        )

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the sequence that contains each token position."""
        return positions // self._length + np.searchsorted(
            self._tail[1:], positions, "right"
        )

    def start(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Return each sequence's start offset. The id after the last maps to the end of the stream."""
        tail_starts = self._tail[np.maximum(sequence_ids - self._full, 0)]
        return np.minimum(sequence_ids * self._length, tail_starts)


def _split_into_segments(
    docs: pa.RecordBatch,
    partition_offsets: np.ndarray,
    token_dtype: str,
    layout: _SequenceLayout,
) -> pa.RecordBatch:
    tokens, offsets = from_binary_array(docs["tokens"], token_dtype)
    doc_ends = (
        partition_offsets[docs["partition"].to_numpy()] + docs["local_end"].to_numpy()
    )
    doc_starts = doc_ends - np.diff(offsets)
    first_sequence_ids = layout.holding(doc_starts)
    segment_counts = layout.holding(doc_ends - 1) - first_sequence_ids + 1
    doc_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
    sequence_ids = concat_ranges(first_sequence_ids, segment_counts)
    segment_starts = np.maximum(doc_starts[doc_indices], layout.start(sequence_ids))
    segment_lengths = (
        np.minimum(doc_ends[doc_indices], layout.start(sequence_ids + 1))
        - segment_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": segment_starts - doc_starts[doc_indices],
            "length": segment_lengths,
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": segment_starts - layout.start(sequence_ids),
            "tokens": to_binary_array(tokens, lengths_to_offsets(segment_lengths)),
        }
    )


def pack_documents(
    docs: DataFrame,
    token_dtype: str,
    end_token: int,
    sequence_length: int = 4096,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
    split_tail: bool = False,
) -> DataFrame:
    """Split documents of ``token_dtype`` token ids into segments that fill sequences exactly.

    Each segment has a ``doc_id``, its ``start`` in the document, its ``length``, the document's
    ``doc_tokens``, a ``sequence_id``, its ``offset`` in that sequence, and its ``tokens``.
    Partition and row order are preserved, and ``end_token`` is appended to each document. With
    ``split_tail``, the remainder after the last full sequence is split into sequences of decreasing
    power-of-two lengths, so that ``assemble_sequences`` adds no padding.

    A null or empty document yields only the end token, and a long one spans as many sequences as
    needed. Each row is a separate document, even if its id is null or duplicated. Other columns
    are ignored regardless of name, and empty input gives empty output. Offsets are materialized
    before use, so a retried task produces the same segments.
    """
    if sequence_length < 1:
        raise ValueError("sequences cannot be empty")
    end_token_bytes = np.array(end_token, token_dtype).tobytes()
    terminated_tokens = concat(coalesce(tokens_column, lit(b"")), lit(end_token_bytes))
    token_docs = docs.select(id_column, terminated_tokens).toDF("doc_id", "tokens")
    docs_with_offsets = materialize(_with_local_offsets(token_docs, token_dtype))
    get_partition_offsets = shared(
        docs.sparkSession, _compute_partition_offsets(docs_with_offsets)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_offsets = get_partition_offsets()
        layout = _SequenceLayout(
            int(partition_offsets[-1]), sequence_length, split_tail
        )
        return (
            _split_into_segments(batch, partition_offsets, token_dtype, layout)
            for batch in batches
        )

    return docs_with_offsets.mapInArrow(
        split_batches,
        StructType([docs_with_offsets.schema[0], *StructType.fromDDL(_SEGMENT_SCHEMA)]),
    )


def assemble_sequences(
    segments: DataFrame, token_dtype: str, pad_token: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate segments into rows of ``sequence_id``, ``tokens``, ``n_tokens`` and ``boundaries``.

    ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and ``start`` in order,
    for attention masks and position ids. A short sequence is padded to the full length unless
    ``n_tokens`` is a power of two. Each group contains at most ``sequence_length`` segments.
    """
    padding = np.array(pad_token, token_dtype).tobytes()
    segment = struct("offset", "length", "doc_id", "start", "tokens")
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(concatenated, sequence_length * len(padding), lit(padding))
    return grouped.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("tokens"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("tokens")).alias("boundaries"),
    )
