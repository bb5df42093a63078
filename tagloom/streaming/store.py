"""Tables and topics that a streaming job appends to once per micro-batch.

Batch *n* is stored in the folder ``batch=n``. It is written to a staging folder and renamed into
place, and a retry skips the write if the folder exists, which gives exactly-once semantics. A keyed
store holds only each batch's changes; its ``merge`` function combines them on read.

Every ``COMPACT_EVERY`` batches of a Parquet store are also compacted into one folder under
``_compacted``, the same number of those into a larger one, and so on. A read therefore opens a few
dozen folders at most, and a running job resolves them by batch id without a directory listing. A
store that is queried by time or serial id keeps its files sorted, for ``storage.pruning``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagloom.operators.joins import semi_join, stack
from tagloom.storage.files import Folder, create_staging_folder
from tagloom.storage.partitions import (
    KEY_PARTITION_COLUMN,
    prune_partitions_by_key,
    key_part,
)
from tagloom.storage.pruning import (
    FINE_GRAINED_PARQUET_OPTIONS,
    SORT_KEY_COLUMN,
    to_sort_key,
)

COMPACT_EVERY = 16
FILE_BYTES = 64 << 20
SMALL_FILE_BYTES = 4 << 20
LINES_PER_COMPRESSED_FILE = 100_000

_BATCH_PREFIX = "batch="
_COMPACTED_DIR = "_compacted"
_ANNOUNCED_DIR = "_announced"
_TOPIC_PREFIX = "topic="


def text_write_options(compression: str | None) -> dict[str, str | int]:
    """Return text writer options. Compressed files are not splittable, so their size is capped."""
    if compression is None:
        return {}
    return {"compression": compression, "maxRecordsPerFile": LINES_PER_COMPRESSED_FILE}


class _BatchSpan(NamedTuple):
    """A folder that contains the batches from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class Store:
    """A table stored in a named folder under a job's output location.

    ``merge`` must give the same result however its input is grouped, and the rows of a single
    batch must already be merged. ``split_by`` names a column to partition the files by.

    Files are sorted by the ``layout`` columns, falling back to ``key``, a string id column whose
    ``to_sort_key`` value is stored and sorted on. Rows failing the SQL predicate ``alive`` expire.

    An ``announced`` store publishes its batch count in a marker file for downstream jobs to watch.
    If ``partition_key`` also names a string column, they can look up rows with ``read_keys``.

    ``compression`` is the codec for new JSON files. Readers infer it from the file extension.
    """

    name: str
    schema: str | None = None
    file_format: str = "parquet"
    merge: Callable[[DataFrame], DataFrame] | None = None
    split_by: str | None = None
    key: str | None = None
    layout: tuple[str, ...] = ()
    alive: str | None = None
    announced: bool = False
    partition_key: str | None = None
    compression: str | None = None

    def append(self, root: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch idempotently and return its rows as read back from storage."""
        spark = rows.sparkSession
        if self.schema is not None:
            rows = rows.to(StructType.fromDDL(self.schema))
        folder = Folder(spark, f"{root}/{self.name}")
        path = self._commit(rows, folder, f"{_BATCH_PREFIX}{batch_id}")
        if self.file_format == "parquet":
            self._compact(folder, batch_id, rows.schema)
        if self.announced:
            self.announce(spark, root, batch_id + 1)
        return self._scan(spark, [path], rows.schema)

    def read(
        self, spark: SparkSession, root: str, only: Column | None = None
    ) -> DataFrame:
        """Read the store as of its last committed batch. ``only`` filters rows before the merge."""
        paths = [
            span.path
            for span in _select_covering_spans(
                _list_spans(Folder(spark, f"{root}/{self.name}"))
            )
        ]
        if not paths:
            return _create_empty_df(spark, self.schema)
        df = self._select(spark, paths, self.schema, only)
        return self.merged(df) if len(paths) > 1 else df

    def read_before(
        self, spark: SparkSession, root: str, batch_id: int, only: Column | None = None
    ) -> DataFrame | None:
        """Return the rows of earlier batches, or None. Filter them before calling ``merged``."""
        paths = _find_batch_folders(Folder(spark, f"{root}/{self.name}"), 0, batch_id)
        return self._select(spark, paths, self.schema, only) if paths else None

    def batches(self, spark: SparkSession, root: str) -> int:
        """Return the published batch count."""
        return max(map(int, self._markers(spark, root).names()), default=0)

    def announce(self, spark: SparkSession, root: str, batches: int) -> None:
        """Publish the committed batch count to downstream jobs. The count never decreases."""
        if (published_count := self.batches(spark, root)) < batches:
            markers = self._markers(spark, root)
            if published_count:
                (markers / str(published_count)).move_to(markers / str(batches))
            else:
                (markers / str(batches)).touch()

    def announcements(self, spark: SparkSession, root: str) -> DataFrame:
        """Return an empty stream that triggers a micro-batch whenever a new count is published."""
        markers = self._markers(spark, root)
        markers.create()
        return spark.readStream.option("ignoreMissingFiles", True).text(markers.path)

    def read_batches(self, spark: SparkSession, root: str, numbers: range) -> DataFrame:
        """Read the given batches without merging them."""
        paths = [
            f"{root}/{self.name}/{_BATCH_PREFIX}{batch_id}" for batch_id in numbers
        ]
        return (
            self._scan(spark, paths, self.schema)
            if paths
            else _create_empty_df(spark, self.schema)
        )

    def read_keys(
        self, spark: SparkSession, root: str, part: str, keys: DataFrame
    ) -> DataFrame:
        """Read merged rows where ``split_by`` is ``part`` and ``partition_key`` is in ``keys``."""
        paths = _find_batch_folders(
            Folder(spark, f"{root}/{self.name}"), 0, self.batches(spark, root)
        )
        if not paths:
            return _create_empty_df(spark, self.schema)
        reader = spark.read.schema(
            f"{self.schema}, part string, {KEY_PARTITION_COLUMN} int"
        )
        batch_dfs = (reader.parquet(path).filter(col("part") == part) for path in paths)
        pruned_df = stack(
            *(prune_partitions_by_key(df, keys, self.partition_key) for df in batch_dfs)
        )
        return self.merged(
            semi_join(
                pruned_df.drop("part", KEY_PARTITION_COLUMN), keys, [self.partition_key]
            )
        )

    def stream(self, spark: SparkSession, root: str) -> DataFrame:
        """Read all batches as a stream, for a downstream job."""
        folder = Folder(spark, f"{root}/{self.name}")
        folder.create()
        reader = spark.readStream.option("recursiveFileLookup", True)
        return reader.load(folder.path, self.file_format, self.schema)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Combine rows from multiple batches using ``merge``, if it is set."""
        return rows if self.merge is None else self.merge(rows)

    def superseded(self, spark: SparkSession, root: str, batch_id: int) -> list[str]:
        """List the folders that are no longer read once the job has reached ``batch_id``."""
        spans = _list_spans(Folder(spark, f"{root}/{self.name}"))
        earlier_spans = [span for span in spans if span.last < batch_id]
        return sorted(
            span.path
            for span in set(earlier_spans).difference(
                _select_covering_spans(earlier_spans)
            )
        )

    def _markers(self, spark: SparkSession, root: str) -> Folder:
        return Folder(spark, f"{root}/{_ANNOUNCED_DIR}/{self.name}")

    def _scan(
        self, spark: SparkSession, paths: list[str], schema: StructType | str | None
    ) -> DataFrame:
        return spark.read.load(
            paths, self.file_format, schema, recursiveFileLookup=True
        )

    def _select(
        self,
        spark: SparkSession,
        paths: list[str],
        schema: str | None,
        only: Column | None = None,
    ) -> DataFrame:
        if self.key and schema:
            schema = f"{schema}, {SORT_KEY_COLUMN} bigint"
        df = self._scan(spark, paths, schema).filter(self.alive or "true")
        return (df if only is None else df.filter(only)).drop(SORT_KEY_COLUMN)

    def _order(self) -> list[str]:
        sort_cols = self.layout or ([self.key] if self.key else [])
        return [SORT_KEY_COLUMN if name == self.key else name for name in sort_cols]

    def _commit(
        self, rows: DataFrame, folder: Folder, name: str, num_files: int | None = None
    ) -> str:
        """Write a folder unless it exists. With ``num_files``, range-partition by sort order."""
        target = folder / name
        if target.exists():
            return target.path
        partition_cols = ["part"] if self.split_by else []
        if self.split_by:
            rows = rows.withColumn("part", col(self.split_by))
        if self.partition_key:
            partition_cols.append(KEY_PARTITION_COLUMN)
            rows = rows.withColumn(
                KEY_PARTITION_COLUMN, key_part(self.partition_key)
            ).hint("rebalance", *partition_cols)
        if self.key:
            rows = rows.withColumn(SORT_KEY_COLUMN, to_sort_key(self.key))
        if sort_cols := self._order():
            partitioned_df = (
                rows.repartitionByRange(num_files, *partition_cols, *sort_cols)
                if num_files
                else rows
            )
            rows = partitioned_df.sortWithinPartitions(*partition_cols, *sort_cols)
        writer = rows.write.options(
            **(FINE_GRAINED_PARQUET_OPTIONS if sort_cols else {})
        )
        if self.file_format == "json":
            writer = writer.options(**text_write_options(self.compression))
        with create_staging_folder(folder) as staging:
            writer.save(
                staging.path, self.file_format, partitionBy=partition_cols or None
            )
            staging.move_to(target, disposable=isinstance(self, State))
        return target.path

    def _compact(self, folder: Folder, batch_id: int, schema: StructType) -> None:
        """Compact the batches that are due, or globally sort a batch of many small files.

        A lookup reads one page from every file whose range contains the key. Small overlapping
        files are therefore kept only if ``COMPACT_EVERY`` such batches would fit in a single file.
        One page is a small share of a large file, so a batch of large files is not re-sorted,
        regardless of its total size.
        """
        batch_count, span_length = batch_id + 1, 1
        while batch_count > 0 and batch_count % (span_length * COMPACT_EVERY) == 0:
            span_length *= COMPACT_EVERY
        if span_length == 1 and not self._order():
            return
        first_batch_id = batch_count - span_length
        paths = _find_batch_folders(folder, first_batch_id, batch_count)
        total_bytes = sum(Folder(folder.spark, path).total_size() for path in paths)
        if span_length == 1 and total_bytes * COMPACT_EVERY <= FILE_BYTES:
            return
        df = self._select(folder.spark, paths, schema.toNullable().toDDL())
        if span_length > 1:
            df = self.merged(df).to(df.schema)
        elif len(df.inputFiles()) <= max(1, total_bytes // SMALL_FILE_BYTES):
            return
        self._commit(
            df,
            folder,
            f"{_COMPACTED_DIR}/{first_batch_id}-{batch_id}",
            total_bytes // FILE_BYTES + 1,
        )


class State(Store):
    """A store that is private to its job and kept under the checkpoint location."""

    def append(self, root: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch, and delete this run's folders that compaction has superseded."""
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            folder = Folder(rows.sparkSession, f"{root}/{self.name}")
            for path in set(folder.own_folders()).difference(
                _find_batch_folders(folder, 0, batch_id)
            ):
                Folder(rows.sparkSession, path).remove_if_own()
        return super().append(root, batch_id, rows)


@dataclass(frozen=True)
class FileSinkOutput:
    """A named output that needs no per-batch logic and is written by Spark's built-in file sink."""

    name: str
    schema: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read all committed batches."""
        return spark.read.load(f"{root}/{self.name}", self.file_format, self.schema)

    def stream(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the output as a stream, for a downstream job."""
        return spark.readStream.load(
            f"{root}/{self.name}", self.file_format, self.schema
        )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def _find_batch_folders(folder: Folder, first: int, end: int) -> list[str]:
    """Return the fewest folders covering batches ``[first, end)``, without a directory listing."""
    paths = []
    while first < end:
        span_lengths = [1]
        while (
            first % (next_length := span_lengths[0] * COMPACT_EVERY) == 0
            and first + next_length <= end
        ):
            span_lengths.insert(0, next_length)
        length_by_name = {
            f"{_COMPACTED_DIR}/{first}-{first + length - 1}": length
            for length in span_lengths
        }
        length_by_name[f"{_BATCH_PREFIX}{first}"] = 1
        if existing_name := next(
            (name for name in length_by_name if (folder / name).exists()), None
        ):
            paths.append(f"{folder.path}/{existing_name}")
        first += length_by_name.get(existing_name, 1)
    return paths


def _list_spans(folder: Folder) -> list[_BatchSpan]:
    spans = []
    for name in folder.names():
        if name.startswith(_BATCH_PREFIX):
            batch_id = int(name.removeprefix(_BATCH_PREFIX))
            spans.append(_BatchSpan(batch_id, batch_id, f"{folder.path}/{name}"))
        elif name == _COMPACTED_DIR:
            for span_name in (folder / name).names():
                first, last = map(int, span_name.split("-"))
                spans.append(
                    _BatchSpan(first, last, f"{folder.path}/{name}/{span_name}")
                )
    return spans


def _select_covering_spans(spans: Sequence[_BatchSpan]) -> list[_BatchSpan]:
    """Select the fewest spans that cover each batch once, preferring compacted spans on ties."""
    selected: list[_BatchSpan] = []
    for span in sorted(spans, key=lambda span: (span.first, -span.last, span.path)):
        if not selected or span.first > selected[-1].last:
            selected.append(span)
    return selected


def append_to_topics(root: str, batch_id: int, messages: DataFrame) -> None:
    """Write each ``value`` as a line in its ``topic`` folder, idempotently and in a single pass."""
    folder = Folder(messages.sparkSession, root)
    with create_staging_folder(folder) as staging:
        messages.select("topic", "value").write.partitionBy("topic").text(staging.path)
        for name in staging.names():
            target = folder / f"{name}/{_BATCH_PREFIX}{batch_id}"
            if name.startswith(_TOPIC_PREFIX) and not target.exists():
                (staging / name).move_to(target)


def read_topics(
    spark: SparkSession, root: str, schema: str, read_as: str = "json"
) -> DataFrame:
    """Read the JSON messages from all topic folders, adding a ``topic`` column."""
    folder = Folder(spark, root)
    paths = [
        f"{folder.path}/{name}"
        for name in folder.names()
        if name.startswith(_TOPIC_PREFIX)
    ]
    schema_with_topic = f"{schema}, topic string"
    if not paths:
        return _create_empty_df(spark, schema_with_topic)
    return spark.read.load(
        paths, read_as, schema_with_topic, basePath=folder.path
    ).drop("batch")
