"""Starting, resuming and awaiting streaming jobs."""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import count
from threading import Event, Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tagloom.operators.joins import stack
from tagloom.session import submit_async
from tagloom.sources.tables import InputTables
from tagloom.storage.files import Folder
from tagloom.storage.scratch import materialize, new_scratch_path, scratch_scope
from tagloom.streaming.store import FileSinkOutput, State, Store, append_to_topics

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_UNLOAD_ON_COMMIT_KEY = "spark.sql.streaming.stateStore.unloadOnCommit"
# One batch for all new input, plus one no-data batch that evicts expired state.
_SHORT_RUN_BATCHES = 2
_query_start_lock = Lock()


@contextmanager
def _apply_state_settings(spark: SparkSession, job: Job) -> Iterator[list[str]]:
    """Apply defaults to queries started in the block. Yield the config keys that were unset."""
    is_long_running = job.every is not None
    streaming_conf = {
        "stateStore.providerClass": _ROCKSDB_PROVIDER,
        "stateStore.rocksdb.changelogCheckpointing.enabled": is_long_running,
        # An available-now run cannot rely on the maintenance thread to delete old state versions.
        "stateStore.unloadOnCommit": not is_long_running,
        "stateStore.rocksdb.trackTotalNumberOfRows": job.counts_state,
        "minBatchesToRetain": 5,
        # RocksDB files have their own checksums.
        "checkpoint.fileChecksum.enabled": is_long_running,
        # Spark cannot verify that the aggregations in ``keyed`` emit each change only once.
        "statefulOperator.checkCorrectness.enabled": False,
    }
    defaults = {
        f"spark.sql.streaming.{key}": value for key, value in streaming_conf.items()
    }
    # Each shuffle partition has its own state store, so default to one per core.
    defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield unset_keys
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas into one. Use ``side`` to extract each of them."""
    nested_dfs = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return stack(*(df.withColumn("_side", lit(df.columns[0])) for df in nested_dfs))


def side(rows: DataFrame, name: str) -> DataFrame:
    """Extract the named stream from the output of ``multiplex_streams``."""
    return rows.filter(col("_side") == name).select(f"{name}.*")


@dataclass(frozen=True)
class Job:
    """A streaming job's output location, checkpoint location and started queries.

    With a trigger interval in ``every`` (such as ``"30 seconds"``), the job runs until stopped.
    Otherwise it processes the available input and exits. Either way it resumes from ``checkpoint``.

    ``compression`` (such as ``"snappy"`` or ``"gzip"``) is the codec for its JSON Lines stores.
    ``counts_state`` reports the number of state rows, at the cost of one lookup per write.
    """

    output: str
    checkpoint: str
    every: str | None = None
    compression: str | None = field(default=None, kw_only=True)
    counts_state: bool = field(default=True, kw_only=True)
    queries: list[StreamingQuery] = field(
        default_factory=list, compare=False, repr=False
    )
    stopping: Event = field(default_factory=Event, compare=False, repr=False)

    def stage(self, name: str) -> Job:
        """Return a stage of this job, with the same output and its own checkpoint location."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def has_run(self, spark: SparkSession) -> bool:
        """Return whether a query has previously been started from this checkpoint location."""
        return Folder(spark, f"{self.checkpoint}/query").exists()

    def claim(self, spark: SparkSession, name: str) -> None:
        """Ensure that this job owns the output directories matching a name or glob pattern.

        Batch IDs restart at zero with a new checkpoint. Given an existing output, the job would
        treat the old batches as already committed and silently write nothing.
        """
        marker = Folder(spark, f"{self.checkpoint}/claimed/{name.rstrip('=*')}")
        if marker.exists():
            return
        output = Folder(spark, self.output)
        if any(
            (output / dir_name).names()
            for dir_name in fnmatch.filter(output.names(), name)
        ):
            raise FileExistsError(
                f"{self.output}/{name} belongs to another restart location"
            )
        marker.create()

    def start(self, writer: DataStreamWriter) -> None:
        """Start a query with this job's trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        self.queries.append(writer.start())

    def append(self, stream: DataFrame, output: FileSinkOutput) -> None:
        """Write a stream through Spark's file sink, which commits each batch exactly once."""
        self.claim(stream.sparkSession, output.name)
        writer = stream.to(StructType.fromDDL(output.schema)).writeStream
        writer = writer.format(output.file_format).option(
            "path", f"{self.output}/{output.name}"
        )
        with _apply_state_settings(stream.sparkSession, self):
            self.start(writer)

    def hand_on(self, name: str, stream: DataFrame) -> DataFrame:
        """Write a stream in its own stage and return the output as a stream for the next stage.

        As a separate query, the next stage can define its own watermark. An available-now run
        waits for this stage only, while the job's other stages keep running.
        """
        output = FileSinkOutput(name, stream.schema.toNullable().toDDL())
        self.stage(name).append(stream, output)
        if self.every is None:
            self._await(self.queries[-1:])
        return output.stream(stream.sparkSession, self.output)

    def for_each_batch(
        self,
        stream: DataFrame,
        step: Callable[[Batch, DataFrame], Any],
        mode: str = "append",
    ) -> None:
        """Run ``step`` on each micro-batch. Every action on its rows re-reads the source."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            try:
                spark = rows.sparkSession
                with scratch_scope(spark), Batch(spark, self, batch_id) as batch:
                    step(batch, rows)
            except Exception:
                if self.stopping.is_set():
                    # Spark hits a stack overflow when it inspects a long error while stopping.
                    raise InterruptedError("the job was stopped") from None
                raise

        self.start(stream.writeStream.outputMode(mode).foreachBatch(process_batch))

    def for_each_stateful_batch(
        self,
        stream: DataFrame,
        step: Callable[[Batch, DataFrame], Any],
        mode: str = "append",
    ) -> None:
        """Run ``for_each_batch`` on a stream that uses Spark's state store.

        A stateful batch must be evaluated exactly once and in full for its state to advance, and
        Spark disables adaptive query execution for it, so it is materialized before ``step`` runs.

        An available-now run unloads its state stores after its first batches, which deletes old
        versions. For any further batches the stores stay loaded, to avoid refetching all state.
        """
        spark = stream.sparkSession
        batch_counter = count(1)

        def process_batch(batch: Batch, rows: DataFrame) -> None:
            step(replace(batch, spark=spark), materialize(rows, read_with=spark))
            if (
                next(batch_counter) == _SHORT_RUN_BATCHES
                and _UNLOAD_ON_COMMIT_KEY in defaulted_keys
            ):
                # Set this on the query's own session, which plans the next batch.
                rows.sparkSession.conf.set(_UNLOAD_ON_COMMIT_KEY, False)

        with _apply_state_settings(spark, self) as defaulted_keys:
            self.for_each_batch(stream, process_batch, mode)

    def for_each_update(self, step: Callable[..., Any], **streams: DataFrame) -> None:
        """Run streams in one query, calling ``step`` with each batch and their rows by keyword.

        An aggregation emits the keys updated by the batch, so ``step`` can receive new rows along
        with the state of their keys, and both are committed atomically.
        """

        def demultiplex(batch: Batch, rows: DataFrame) -> None:
            step(batch, **{name: side(rows, name) for name in streams})

        self.for_each_stateful_batch(
            multiplex_streams(**streams), demultiplex, "update"
        )

    def run(
        self, start: Callable[..., None], tables: InputTables, **options: Any
    ) -> None:
        """Call a ``start_*`` function and await termination. Always stop all queries on exit."""
        try:
            start(tables, self, **options)
            self.wait()
        finally:
            self.stop()

    def catch_up(self) -> None:
        """In an available-now run, await the started stages before another reads their output."""
        if self.every is None:
            self.wait()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise."""
        self._await(list(self.queries))
        self.stop()

    def _await(self, active_queries: list[StreamingQuery]) -> None:
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        except BaseException:
            self.stop()
            raise

    def stop(self) -> None:
        """Stop all queries. An in-flight batch is retried on the next start."""
        self.stopping.set()
        while self.queries:
            self.queries.pop().stop()
        self.stopping.clear()


@dataclass(frozen=True)
class Batch:
    """A micro-batch and its view of the job's stores. Awaits async writes on context exit."""

    spark: SparkSession
    job: Job
    id: int
    writing: list[Future] = field(default_factory=list, compare=False, repr=False)

    def __enter__(self) -> Batch:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *_exc_info: object
    ) -> None:
        wait(self.writing)
        if exc_type is None:
            for future in self.writing:
                future.result()

    def _root(self, store: Store) -> str:
        return (
            f"{self.job.checkpoint}/state"
            if isinstance(store, State)
            else self.job.output
        )

    def write(self, store: Store, rows: DataFrame) -> DataFrame:
        """Append this batch's rows to a store and return them as stored."""
        if self.id == 0 and not isinstance(store, State):
            self.job.claim(self.spark, store.name)
        if self.job.compression:
            store = replace(store, compression=self.job.compression)
        return store.append(self._root(store), self.id, rows)

    def write_meanwhile(self, store: Store, rows: DataFrame) -> None:
        """Start an async ``write`` that only later batches read. A failure fails this batch."""
        self.writing.append(submit_async(self.spark, self.write, store, rows))

    def earlier(self, store: Store, only: Column | None = None) -> DataFrame | None:
        """Return the unmerged rows written by earlier batches, or None in the job's first batch.

        A retry sees the same rows, regardless of what the failed attempt wrote.
        """
        rows = store.read_before(self.spark, self._root(store), self.id, only)
        if rows is None and self.id > 0:
            raise FileNotFoundError(
                f"{self._root(store)}/{store.name} is gone, or the job's options have changed"
            )
        return rows

    def route(self, messages: DataFrame) -> None:
        """Write each ``value`` to the output directory of its ``topic``."""
        if self.id <= 0:
            self.job.claim(self.spark, "topic=*")
        append_to_topics(self.job.output, self.id, messages)


def run_once(
    start: Callable[..., None],
    spark: SparkSession,
    data_dir: str,
    compression: str | None = None,
    **options: Any,
) -> str:
    """Run a job on the tables in ``data_dir`` and return its output path in scratch storage."""
    scratch_dir = new_scratch_path(spark)
    output = f"{scratch_dir}/output"
    checkpoint = f"{scratch_dir}/checkpoint"
    job = Job(output, checkpoint, compression=compression, counts_state=False)
    job.run(start, InputTables(spark, data_dir), **options)
    return job.output
