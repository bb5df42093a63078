"""Streaming activity snapshots, with every account's history in Spark's state store.

The state holds each record and, per account, the total views, the views per window, the list of
those windows and the first occurrence of each value. A batch looks up only its own accounts, and
only the windows from each account's earliest record in the batch onwards. Earlier views are
derived from the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from tagloom.functions.clock import floor_to_window
from tagloom.operators.joins import stack
from tagloom.plans.labels import activity
from tagloom.plans.labels.activity import RECORD_COLUMNS, SNAPSHOT_WINDOW
from tagloom.session import get_shuffle_partitions
from tagloom.streaming.keyed import batch_stamp, earliest, deduplicate_stream, stamped
from tagloom.streaming.watermarks import with_watermark


def _get_later_windows(views: DataFrame) -> DataFrame:
    """Return each account's windows, from any batch, after its earliest window in this batch."""
    known_windows = (
        stamped(views)
        .groupBy("uid")
        .agg(
            collect_set("window_start").alias("starts"),
            expr("max(struct(stamp, -window_start AS lead)) AS newest"),
        )
    )
    # If the system clock moved backwards, the latest stamp is not this batch's, so take all windows.
    lower_bound = when(
        col("newest.stamp") == batch_stamp(), -col("newest.lead")
    ).otherwise(-1)
    later_windows_expr = (
        "explode(filter(starts, start -> start > since)) AS window_start"
    )
    return known_windows.withColumn("since", lower_bound).selectExpr(
        "uid", later_windows_expr
    )


def compute_window_updates(
    records: DataFrame, max_lateness_ms: int | None = None
) -> DataFrame:
    """Return totals for the windows a batch can affect, plus account totals with a null window.

    ``max_lateness_ms`` bounds how far a record can lag behind one that arrived before it, so that
    older records and windows can be evicted from state. Without it, records may be arbitrarily late.
    """
    window_start = floor_to_window(col("ts"), SNAPSHOT_WINDOW)
    views = records.select(*RECORD_COLUMNS, window_start.alias("window_start"))
    aggregates = (
        count("ts").alias("views"),
        F.max("ts").alias("ts_ms"),
        (F.max("stamp") >= batch_stamp()).alias("changed"),
    )
    if max_lateness_ms is None:
        affected = stack(
            stamped(deduplicate_stream(views, views.columns)), _get_later_windows(views)
        )
        window_keys = ["uid", "window_start"]
        return affected.groupingSets([window_keys, ["uid"]], *window_keys).agg(
            *aggregates
        )

    def build_deduplicated_views() -> DataFrame:
        # Each branch needs its own plan, since watermarks do not propagate through a shared shuffle.
        watermarked = with_watermark(
            views, "window_start", max_lateness_ms + SNAPSHOT_WINDOW
        )
        return stamped(deduplicate_stream(watermarked, watermarked.columns))

    # A later window can contain an earlier arrival only if it starts within the lateness bound.
    next_start = col("window_start") + SNAPSHOT_WINDOW
    max_start = col("ts") + max_lateness_ms
    later_starts = explode(sequence(next_start, max_start, lit(SNAPSHOT_WINDOW)))
    later_windows = views.filter(next_start <= max_start).select(
        "uid", later_starts.alias("window_start")
    )
    affected = stack(
        build_deduplicated_views(),
        later_windows.withColumn("window_start_at", timestamp_millis("window_start")),
    )
    window_totals = affected.groupBy("uid", "window_start", "window_start_at").agg(
        *aggregates
    )
    return stack(
        window_totals.drop("window_start_at"),
        build_deduplicated_views().groupBy("uid").agg(*aggregates),
    )


def compute_history_updates(records: DataFrame) -> DataFrame:
    """Return the ``build_history_aggregates`` columns for a batch's accounts.

    A late record that predates a known value's first occurrence adds another entry for that value.
    """
    first_occurrences = earliest(
        activity.explode_value_occurrences(records, "ts"),
        ["uid", "field", "value"],
        "since",
    )
    # An unchanged first occurrence adds to no field's list, but still triggers its account's output.
    updates = first_occurrences.withColumn("field", when(col("moved"), col("field")))
    return updates.groupBy("uid").agg(*activity.build_history_aggregates())


def build_changed_snapshots(
    window_updates: DataFrame, history_updates: DataFrame
) -> DataFrame:
    """Build the snapshots that a batch creates or corrects from its window and history updates."""
    running_window = Window.partitionBy("uid").orderBy("window_start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_window = isnotnull("window_start")
    views = col("views")
    prior_views = F.sum(when(is_window, -views).otherwise(views)).over(full_window)
    # Rows become wide later, so set an explicit partition count to stop Spark from coalescing them.
    running_totals = window_updates.repartition(
        get_shuffle_partitions(window_updates.sparkSession), "uid"
    ).withColumns(
        {
            "pv": prior_views + F.sum(when(is_window, views)).over(running_window),
            "outdated": bool_or(is_window & col("changed")).over(running_window),
        }
    )
    changed = running_totals.filter("outdated AND views > 0").select(
        "uid", "window_start", "ts_ms", "pv"
    )
    return activity.with_cumulative_sets_from_history(changed, history_updates, "ts_ms")
