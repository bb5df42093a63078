"""Write token ids to binary shards in the order that training will read them.

Documents are sorted by a keyed hash and concatenated, and the resulting token stream is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and each contiguous range
of slots is one shard file. A trainer reads the files sequentially and can resume at any step with
a single seek. The output is deterministic: it depends only on the documents and the settings, not
on the cluster or the input partitioning.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_string,
    length,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tagloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_binary_array,
    find_group_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    rebatch_by_group,
)
from tagloom.llm.frames import materialize, materialize_result
from tagloom.llm.permutation import FeistelPermutation
from tagloom.operators.joins import lookup, stack
from tagloom.session import get_shuffle_partitions
from tagloom.storage.files import Folder

MANIFEST_FILE = "manifest.json"

_SHARD_FILE_TEMPLATE = "shard-%06d.bin"
_SEGMENTS_SCHEMA = "slot long, position long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, crc32 long"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for reading the shards. Written last, as the manifest that marks them complete."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    packing: str
    end_token: int
    key: str

    @property
    def sequences(self) -> int:
        """The total number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.packing).itemsize


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, accepting Hadoop's s3a and s3n schemes."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _prepare_output_uri(folder: Folder) -> str:
    """Create the folder and check that Arrow can access it, since tasks cannot use Hadoop."""
    folder.create()
    try:
        fs, root = _resolve_filesystem(folder.uri())
        if fs.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(root)
    except (pa.ArrowException, OSError) as exc:
        raise ValueError(f"Arrow cannot write shards to {folder.path}") from exc
    return folder.uri()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{_SHARD_FILE_TEMPLATE % shard}"


def _with_copy_index(docs: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers duplicate rows with the same ``id`` and ``tokens``.

    To avoid skew, duplicates are counted with partial aggregation and then regenerated across many
    tasks, so no task collects a large group. If all ids are unique, this costs one scan of the ids.
    """
    first_copy = lit(0).cast("long").alias("copy")
    duplicate_ids = materialize(
        docs.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return docs.select("*", first_copy)
    docs, num_tasks = materialize(docs), get_shuffle_partitions(docs.sparkSession)
    counts = (
        lookup(docs, duplicate_ids, "id", "left_semi").groupBy("id", "tokens").count()
    )
    salted = counts.selectExpr(
        "*", f"explode(sequence(0L, least(count, {num_tasks}) - 1)) AS share"
    )
    copies = salted.repartition(num_tasks, "id", "tokens", "share").selectExpr(
        "id", "tokens", f"explode(sequence(share, count - 1, {num_tasks})) AS copy"
    )
    return (
        lookup(docs, duplicate_ids, "id", "left_anti")
        .select("*", first_copy)
        .unionByName(copies)
    )


def _build_token_stream(docs: DataFrame, key: str) -> DataFrame:
    """Sort documents by keyed hash into range partitions (``lane``), with byte offsets in each."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    sort_key = shiftrightunsigned(xxhash64(lit(key), "id", "tokens", "copy"), 1)
    hashed = _with_copy_index(docs).withColumn("draw", sort_key)
    partition_id = shiftright(shiftright("draw", 32) * num_partitions, 31).cast("int")
    window = Window.partitionBy("lane").orderBy("draw", "tokens")
    end_offset = F.sum(length("tokens")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = hashed.withColumn("lane", partition_id).repartitionById(
        num_partitions, "lane"
    )
    return partitioned.select("lane", end_offset.alias("end"), "tokens")


def _pieces(
    docs: pa.RecordBatch,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
) -> pa.RecordBatch:
    """Merge adjacent documents, split at sequence boundaries and return segments in ``shards``."""
    tokens, offsets = from_binary_array(docs["tokens"], layout.packing)
    ends = (
        partition_offsets[docs["lane"].to_numpy()] + docs["end"].to_numpy()
    ) // tokens.itemsize
    run_offsets = find_run_offsets(ends - offsets[1:])
    shift = (ends - offsets[1:])[run_offsets[:-1]]
    offsets = offsets[run_offsets]
    seq_len = layout.sequence_length
    first_seq = (offsets[:-1] + shift) // seq_len
    last_seq = (offsets[1:] + shift) // seq_len
    seq_boundaries = (
        concat_ranges(first_seq + 1, last_seq - first_seq) * seq_len
        - shift[offsets_to_row_indices(lengths_to_offsets(last_seq - first_seq))]
    )
    splits = distinct(np.concatenate([offsets, seq_boundaries]))
    positions = splits[:-1] + shift[np.searchsorted(offsets, splits[:-1], "right") - 1]
    slots = FeistelPermutation(layout.sequences, layout.key).forward(
        positions // seq_len
    )
    shard_ids = slots // layout.sequences_per_shard
    selected = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    # Compress here because Spark's shuffle codec barely shrinks token ids.
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = pa.array(
        [compress(tokens[splits[i] : splits[i + 1]]) for i in selected], pa.binary()
    )
    return pa.record_batch(
        {"slot": slots[selected], "position": positions[selected], "tokens": compressed}
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one shard from its sorted segments and yield its index rows.

    Retries are idempotent: each attempt writes the same bytes to a temporary file and renames it.
    """
    grouped_batches = rebatch_by_group(batches, ["slot"])
    if (first_batch := next(grouped_batches, None)) is None:
        return
    shard = first_batch["slot"][0].as_py() // layout.sequences_per_shard
    fs, folder = _resolve_filesystem(uri)
    temp_path = f"{folder}/_attempt-{uuid4().hex}"
    decompress = zstandard.ZstdDecompressor().decompress
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for segments in chain([first_batch], grouped_batches):
            decompressed = pa.array(
                map(decompress, segments["tokens"].to_pylist()), pa.binary()
            )
            tokens, offsets = from_binary_array(decompressed, layout.packing)
            slot_offsets = find_group_offsets(segments, ["slot"])
            checksums = []
            for start, stop in pairwise(offsets[slot_offsets].tolist()):
                record = np.full(
                    layout.sequence_length, layout.end_token, layout.packing
                )
                record[: stop - start] = tokens[start:stop]
                file.write(record)
                checksums.append(zlib.crc32(record))
            slots, positions = (
                segments[c].to_numpy()[slot_offsets[:-1]] for c in ("slot", "position")
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": slots // layout.sequences_per_shard,
                    "byte_offset": slots % layout.sequences_per_shard * layout.stride,
                    "sequence": positions // layout.sequence_length,
                    "n_tokens": np.diff(offsets[slot_offsets]),
                    "crc32": checksums,
                }
            )
    fs.move(temp_path, _shard_path(folder, shard))


def _write_shard_range(
    stream: DataFrame,
    partition_offsets: np.ndarray,
    uri: str,
    layout: ShardLayout,
    shards: range,
) -> DataFrame:
    """Write a contiguous range of shards, one per task, and return their materialized index."""
    segments = stream.mapInArrow(
        lambda batches: (
            _pieces(batch, partition_offsets, layout, shards) for batch in batches
        ),
        _SEGMENTS_SCHEMA,
    )
    partition_id = expr(
        f"CAST(slot div {layout.sequences_per_shard} - {shards.start} AS int)"
    )
    sorted_segments = segments.repartitionById(
        len(shards), partition_id
    ).sortWithinPartitions("slot", "position")
    return materialize(
        sorted_segments.mapInArrow(
            lambda batches: _write_shard(batches, uri, layout), _INDEX_SCHEMA
        )
    )


def write_shards(
    docs: DataFrame,
    path: str,
    packing: str,
    end_token: int,
    key: str = "",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    identity: Sequence[str] = ("doc_id",),
    tokens_column: str = "tokens",
    passes: int = 4,
) -> DataFrame:
    """Write documents with token ids of dtype ``packing`` to a new or empty shared folder.

    Returns one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence`` (its index in
    the stream), ``n_tokens``, ``crc32`` and ``path`` (its shard file). Each document is followed by
    ``end_token``, which also pads the last sequence of the stream. A long document spans multiple
    sequences, and a null or empty one contributes only its end token. A document's position is
    determined by its tokens and its ``identity`` columns, where null is treated as a regular value.
    Duplicate rows are numbered so that they are shuffled independently across the stream. Other
    columns are ignored, and empty input produces no shards.

    The shards are written in up to ``passes`` ranges. Each pass rescans the stream but shuffles
    only its own range, which limits executor disk usage and the work repeated after a failure.
    The folder must be accessible with Arrow's own configuration rather than Hadoop's; otherwise it
    is rejected before any document is read.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequences and shards cannot be empty, and one pass is needed at least"
        )
    spark, folder = docs.sparkSession, Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    uri, end_token_bytes = (
        _prepare_output_uri(folder),
        np.array(end_token, packing).tobytes(),
    )
    terminated_tokens = concat(coalesce(tokens_column, lit(b"")), lit(end_token_bytes))
    layout = None

    def write() -> DataFrame:
        nonlocal layout
        keyed_docs = docs.select(xxhash64(struct(*identity)), terminated_tokens).toDF(
            "id", "tokens"
        )
        stream = materialize_result(spark, lambda: _build_token_stream(keyed_docs, key))
        partition_ends = stream.groupBy("lane").agg(F.max("end").alias("end")).toArrow()
        partition_sizes = np.zeros(get_shuffle_partitions(spark), np.int64)
        partition_sizes[partition_ends["lane"].to_numpy()] = partition_ends[
            "end"
        ].to_numpy()
        partition_offsets = lengths_to_offsets(partition_sizes)
        num_tokens = int(partition_offsets[-1]) // len(end_token_bytes)
        layout = ShardLayout(
            num_tokens, sequence_length, sequences_per_shard, packing, end_token, key
        )
        shards = range(max(layout.shards, 1))
        shards_per_pass = -(-len(shards) // passes)
        shard_ranges = (
            shards[start : start + shards_per_pass]
            for start in shards[::shards_per_pass]
        )
        return stack(
            *(
                _write_shard_range(stream, partition_offsets, uri, layout, shard_range)
                for shard_range in shard_ranges
            )
        )

    index = materialize_result(spark, write)
    fs, root = _resolve_filesystem(uri)
    temp_path = f"{root}/_attempt-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(json.dumps(asdict(layout), indent=2).encode())
    fs.move(temp_path, f"{root}/{MANIFEST_FILE}")
    return index.withColumn(
        "path", format_string(f"%s/{_SHARD_FILE_TEMPLATE}", lit(folder.path), "shard")
    )


def read_layout(path: str) -> ShardLayout:
    """Read the manifest of a shard folder. The file is missing if the write did not complete."""
    fs, folder = _resolve_filesystem(path)
    with fs.open_input_stream(f"{folder}/{MANIFEST_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order, starting at ``first_slot``."""
    layout = read_layout(path)
    fs, folder = _resolve_filesystem(path)
    first_shard, num_skipped = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(_shard_path(folder, shard)) as file:
            file.seek(num_skipped * layout.stride if shard == first_shard else 0)
            while block := file.read(256 * layout.stride):
                yield from np.frombuffer(block, layout.packing).reshape(
                    -1, layout.sequence_length
                )
