"""Archive tables: an audit trail of all row changes, and log events partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tagloom.functions.clock import (
    clock_text,
    date_partition_key,
    epoch_to_local_date,
    epoch_to_local_ms,
)
from tagloom.functions.values import digest, epoch_ms
from tagloom.sources.log import events
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.storage.scratch import new_scratch_path
from tagloom.storage.sinks import DAY_COLUMN, overwrite_day_partitions
from tagloom.streaming.incremental import deduplicate_across_batches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import Store

AUDIT_TRAIL = Store(
    "audit_trail",
    "seq bigint, op string, db_name string, t_name string, log_before string, log_after string, "
    "ts_ms bigint, digest binary",
    layout=("ts_ms",),
)


def build_audit_records(envelopes: DataFrame) -> DataFrame:
    """Return the row changes of all databases, with a content ``digest`` for deduplication."""
    payload_json = to_json(
        struct(*(name for name in envelopes.columns if name != "seq"))
    )
    return envelopes.dropna(subset=["op"]).select(
        "seq",
        "op",
        col("source.db").alias("db_name"),
        col("source.table").alias("t_name"),
        col("before").alias("log_before"),
        col("after").alias("log_after"),
        epoch_ms(col("ts_ms")).alias("ts_ms"),
        digest(payload_json).alias("digest"),
    )


def _append_new_records(batch: Batch, records: DataFrame) -> None:
    deduplicate_across_batches(batch, AUDIT_TRAIL, records, ["ts_ms", "digest"])


def start_audit_trail(tables: InputTables, job: Job) -> None:
    """Append every row change to the audit table, deduplicating redelivered changes."""
    job.for_each_batch(
        build_audit_records(tables.stream(CHANGES_TOPIC)), _append_new_records
    )


def read_audit_trail(spark: SparkSession, output: str) -> DataFrame:
    """Read the audit table, formatting capture times in the shop's local time."""
    return AUDIT_TRAIL.read(spark, output).select(
        col("seq").cast("string").alias("id"),
        "op",
        "db_name",
        "t_name",
        "log_before",
        "log_after",
        clock_text(epoch_to_local_ms(col("ts_ms"))).alias("ts"),
    )


def change_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of the entire change stream."""
    return read_audit_trail(spark, run_once(start_audit_trail, spark, data_dir))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add ``event_date``, ``event_time`` and partition key ``ds`` from ``ts``, in shop local time."""
    local_date = epoch_to_local_date(col("ts"))
    return df.withColumns(
        {
            "event_date": local_date.cast("string"),
            "event_time": clock_text(epoch_to_local_ms(col("ts"))),
            DAY_COLUMN: date_partition_key(local_date),
        }
    )


def write_event_archive(tables: InputTables, output: str) -> DataFrame:
    """Write log events, including their raw payload, partitioned by event date.

    Only the partitions for dates present in the log are overwritten.
    """
    return overwrite_day_partitions(
        with_calendar_columns(events(tables.read(LOG_TOPIC), "value")), output, "events"
    )


def event_calendar_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived events with their calendar columns and without the raw payload."""
    return write_event_archive(
        InputTables(spark, data_dir), new_scratch_path(spark)
    ).drop("value")
