"""Bootstrap a new consumer from a position in the database log.

The consumer receives a snapshot of every row as of that position, then each later change exactly
once. Changes are ordered by log position because they can be redelivered, and can be reordered
during both capture and delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.operators.dedupe import get_first_per_key, get_last_per_key
from tagloom.operators.joins import null_safe_join, stack
from tagloom.operators.running import with_row_number
from tagloom.sources.changes import (
    VERSION_ORDER,
    changes,
    check_envelopes,
    exclude_deletes,
)
from tagloom.sources.positions import LogPosition, log_position
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table

_ROW_KEY = ("table_name", "id")


def _get_initial_snapshot_reads(records: DataFrame) -> DataFrame:
    """Return the snapshot reads that are the earliest version of their row."""
    first_versions = get_first_per_key(
        records.select(*_ROW_KEY, *VERSION_ORDER, "op"), _ROW_KEY, VERSION_ORDER
    )
    initial_read_seqs = first_versions.filter("op = 'r'").select("seq")
    return null_safe_join(
        records.filter("op = 'r'"), initial_read_seqs, ["seq"], "left_semi"
    )


def build_feed_from_position(records: DataFrame, start: LogPosition) -> DataFrame:
    """Build a feed from stored row images and deletes. ``step`` 0 is a row's state at ``start``."""
    positioned = records.withColumn("position", log_position()).dropna(
        subset=["position"]
    )
    positioned = materialize(
        get_first_per_key(
            positioned.filter("op != 'r'"), [*_ROW_KEY, "position"], ["seq"]
        )
    )
    is_incremental = col("position") >= start.column()
    initial_reads = _get_initial_snapshot_reads(records).withColumn(
        "position", LogPosition("", 0, 0).column()
    )
    snapshot = exclude_deletes(
        get_last_per_key(
            stack(initial_reads, positioned.filter(~is_incremental)),
            _ROW_KEY,
            ["position"],
        )
    )
    snapshot_cols = {"op": lit("r"), "before": lit(None).cast("string"), "step": lit(0)}
    incremental_changes = with_row_number(
        positioned.filter(is_incremental), _ROW_KEY, ["position"], "step"
    )
    return stack(incremental_changes, snapshot.withColumns(snapshot_cols)).drop(
        "position"
    )


def write_feed_from_position(tables: InputTables, output: str, start: str) -> DataFrame:
    """Write a snapshot of all tables as of a log position, FILE:POS[:ROW], and their later changes.

    The feed is JSON, with each row's envelopes sorted by step across the output files. Inserts,
    updates and deletes without a position are written to ``unplaced_changes``.
    """
    start_position = LogPosition.parse(start)
    records = materialize(
        filter_accepted(check_envelopes(changes(tables.read(CHANGES_TOPIC)))).drop(
            "row"
        )
    )
    unpositioned = records.filter((col("op") != "r") & log_position().isNull())
    overwrite_table(unpositioned, output, "unplaced_changes", "json")
    feed = materialize(build_feed_from_position(records, start_position)).orderBy(
        *_ROW_KEY, "step"
    )
    return overwrite_table(feed, output, "change_feed", "json")


def change_feed_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed for a consumer that starts at offset 5000 of ``binlog.000015``."""
    tables = InputTables(spark, data_dir)
    output = new_scratch_path(spark)
    return write_feed_from_position(tables, output, "binlog.000015:5000").selectExpr(
        *_ROW_KEY, "step", "op", "seq", "IF(op = 'd', before, after) AS row_text"
    )
