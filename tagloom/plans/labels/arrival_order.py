"""Cumulative activity in arrival order. Unlike event-time snapshots, these rows are never revised."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, transform, unix_millis, when

from tagloom.functions.clock import floor_to_window
from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import lookup, stack
from tagloom.operators.running import WindowFrame, running_sum, with_running_aggregates
from tagloom.plans.labels import activity
from tagloom.session import run_concurrently
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize
from tagloom.streaming.incremental import Transform
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import (
    batch_stamp,
    deduplicate_stream,
    share_across_branches,
    stamped,
)
from tagloom.streaming.store import Store
from tagloom.streaming.watermarks import advance_clock

RUNNING_ACTIVITY = Store(
    "running_activity", f"seq bigint, uid string, ts bigint, {activity.ACTIVITY_SCHEMA}"
)

_MIN_SEQ = -(2**63)


def _get_latest_per_window(rows: DataFrame) -> DataFrame:
    return get_last_per_key(rows, ["uid", "window_start"], ["pv"])


_SNAPSHOT_SCHEMA = (
    f"uid string, window_start bigint, ts_ms bigint, {activity.ACTIVITY_SCHEMA}"
)
ARRIVAL_SNAPSHOTS = Store("arrival_snapshots", _SNAPSHOT_SCHEMA, "json")
# Holds the open window, plus late rows whose broker timestamp falls in an already closed window.
UNPUBLISHED_SNAPSHOTS = Store(
    "unpublished_snapshots",
    f"{_SNAPSHOT_SCHEMA}, backdated boolean",
    layout=("window_start",),
    merge=_get_latest_per_window,
)


def compute_account_updates(records: DataFrame) -> DataFrame:
    """Compute ``views`` and value histories for each account with a new record in the batch.

    Values from earlier batches apply to every row, even if ``seq`` has not increased since.
    """
    views = deduplicate_stream(
        records.select(*activity.RECORD_COLUMNS), activity.RECORD_COLUMNS
    )
    occurrences = deduplicate_stream(
        activity.explode_value_occurrences(records, "seq"),
        ["uid", "field", "value"],
        "since",
    )
    history_aggregates = activity.build_history_aggregates(activity.SET_FIELDS, "stamp")
    by_account = stamped(stack(views.select("uid", "ts"), occurrences)).groupBy("uid")
    totals = by_account.agg(count("ts").alias("views"), *history_aggregates)

    def resolve_since(occurrence: Column) -> Column:
        since = when(
            occurrence["stamp"] == batch_stamp(), occurrence["since"]
        ).otherwise(_MIN_SEQ)
        return struct(occurrence["value"].alias("value"), since.alias("since"))

    return totals.withColumns(
        {field: transform(field, resolve_since) for field in activity.SET_FIELDS}
    )


def _start_activity_stream(
    tables: InputTables,
    job: Job,
    guests: bool,
    select_records: Transform,
    publish: Callable[[Batch, DataFrame], object],
) -> None:
    """Compute the running ``pv`` of new records, then publish the selected ones with their sets."""

    def process_batch(batch: Batch, new: DataFrame, accounts: DataFrame) -> None:
        following_count = running_sum("one", WindowFrame.AFTER)
        with_counts = with_running_aggregates(
            new.withColumn("one", lit(1)), ["uid"], ["seq"], later=following_count
        )
        with_pv = lookup(
            with_counts, accounts.select("uid", "views"), "uid"
        ).selectExpr(*new.columns, "views - coalesce(later, 0) AS pv")
        with_sets = activity.with_cumulative_sets_from_history(
            materialize(select_records(with_pv)), accounts, "seq"
        )
        publish(batch, activity.sets_as_text(with_sets))

    views = page_views(tables.stream(LOG_TOPIC), "arrived_at", *activity.VIEW_FIELDS)
    records = share_across_branches(
        activity.to_activity_records(views, "seq", "arrived_at", guests=guests)
    )
    new_records = deduplicate_stream(records, activity.RECORD_COLUMNS).select(
        "uid", "ts", "seq", "arrived_at"
    )
    job.for_each_update(
        process_batch, new=new_records, accounts=compute_account_updates(records)
    )


def _get_latest_per_arrival_window(records: DataFrame) -> DataFrame:
    window_start = floor_to_window(
        unix_millis("arrived_at"), activity.SNAPSHOT_WINDOW
    ).alias("window_start")
    return _get_latest_per_window(
        records.select("uid", window_start, col("ts").alias("ts_ms"), "pv", "seq")
    )


def _publish_closed_windows(batch: Batch, snapshots: DataFrame) -> None:
    """Buffer the latest window, which is still open, and publish the newly closed ones."""
    rows = materialize(snapshots.drop("seq"))
    previous_open_window = advance_clock(batch, "open_window", rows, "window_start")
    pending_store = UNPUBLISHED_SNAPSHOTS
    flagged = rows.withColumn("backdated", lit(False))
    if previous_open_window is not None:
        pending_store = replace(
            pending_store, alive=f"backdated OR window_start >= {previous_open_window}"
        )
        buffered = batch.earlier(
            pending_store, col("window_start") == previous_open_window
        )
        flagged = rows.withColumn(
            "backdated", col("window_start") < previous_open_window
        )
        flagged = materialize(_get_latest_per_window(flagged.unionByName(buffered)))
    open_window = flagged.agg(F.max("window_start")).first()[0]
    is_publishable = ~col("backdated") & (col("window_start") < lit(open_window))
    run_concurrently(
        batch.spark,
        partial(batch.write, ARRIVAL_SNAPSHOTS, flagged.filter(is_publishable)),
        partial(batch.write, pending_store, flagged.filter(~is_publishable)),
    )


def start_running_activity(tables: InputTables, job: Job, guests: bool = True) -> None:
    """Write an account's running totals after every new page view."""

    def publish(batch: Batch, rows: DataFrame) -> None:
        batch.write(RUNNING_ACTIVITY, rows)

    _start_activity_stream(tables, job, guests, lambda records: records, publish)


def start_arrival_snapshots(tables: InputTables, job: Job, guests: bool = True) -> None:
    """Write an account's running totals once per two-minute window of arrival time.

    A window is published exactly once, when the first view of a later window arrives.
    """
    _start_activity_stream(
        tables, job, guests, _get_latest_per_arrival_window, _publish_closed_windows
    )


def read_arrival_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the published windows together with the current state of the unpublished ones."""
    unpublished = UNPUBLISHED_SNAPSHOTS.read(spark, output).drop("backdated")
    return _get_latest_per_window(
        ARRIVAL_SNAPSHOTS.read(spark, output).unionByName(unpublished)
    )


def user_running_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct page view with its account's running totals."""
    return RUNNING_ACTIVITY.read(
        spark, run_once(start_running_activity, spark, data_dir)
    )


def activity_by_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's totals at the end of every arrival window in which it was active."""
    return read_arrival_snapshots(
        spark, run_once(start_arrival_snapshots, spark, data_dir)
    )
