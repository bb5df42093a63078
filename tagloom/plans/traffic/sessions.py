"""Sessionization by inactivity timeout, for devices whose own visit IDs are unreliable.

Page views are pre-aggregated into time buckets as wide as the idle timeout. A session cannot split
within a bucket, so sessionization runs over each device's buckets, at most a few dozen per day.
Stored sessions that new views could extend are included as additional buckets. They are pruned by
end time; only the few sessions that last for hours are scanned in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from tagloom.functions.clock import HOUR_MS, MINUTE_MS, floor_to_window
from tagloom.functions.values import digest
from tagloom.operators.joins import semi_join, null_safe_join
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.pruning import prune_by_time_range
from tagloom.storage.scratch import materialize
from tagloom.streaming.incremental import deduplicate_across_batches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import State
from tagloom.streaming.totals import AdditiveReport

SESSIONS = AdditiveReport(
    "sessions",
    {"mid": "string", "start_ts": "bigint", "end_ts": "bigint"},
    dict.fromkeys(["pv", "search_count", "account_count", "dur_sum"], "bigint"),
)

_SUM_COLUMNS = ("pv", "search_count", "dur_sum")
_LONG_SESSION_THRESHOLD = 2 * HOUR_MS


def _add_up(visits: DataFrame) -> DataFrame:
    """Aggregate to one row per session and account, dropping fully retracted rows."""
    sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in _SUM_COLUMNS)
    return visits.groupBy(*SESSIONS.keys, "uid").agg(*sums).filter("pv != 0")


def _merge_session_state(visits: DataFrame) -> DataFrame:
    return _add_up(visits).withColumn(
        "lasting", expr(f"end_ts - start_ts > {_LONG_SESSION_THRESHOLD}")
    )


_SEEN_VIEWS_STATE = State("views", layout=("ts",))
_SESSIONS_STATE = State(
    "visits", layout=("lasting", "end_ts"), merge=_merge_session_state
)


def _find_extendable_sessions(
    batch: Batch, views: DataFrame, idle_ms: int
) -> DataFrame:
    """Return the stored sessions that the already persisted ``views`` could extend.

    The result may also include a few other sessions from the same devices.
    """
    stored_sessions = batch.earlier(_SESSIONS_STATE)
    lookahead_ms = idle_ms + _LONG_SESSION_THRESHOLD
    short_sessions = prune_by_time_range(
        stored_sessions.filter("NOT lasting"),
        "end_ts",
        views,
        "ts",
        -idle_ms,
        lookahead_ms,
    )
    return _add_up(
        semi_join(
            short_sessions.unionByName(stored_sessions.filter("lasting")),
            views,
            ["mid"],
        )
    )


def _aggregate_view_buckets(views: DataFrame, idle_ms: int) -> DataFrame:
    bucket = floor_to_window(col("ts"), idle_ms).alias("slot")
    return views.groupBy("mid", bucket, expr("nullif(uid, '') AS uid")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("pv"),
        expr("count_if(item_type = 'keyword') AS search_count"),
        F.sum("during_time").alias("dur_sum"),
    )


def _sessionize_buckets(buckets: DataFrame, idle_ms: int) -> DataFrame:
    """Assign session start and end times to each bucket, then aggregate by session and account."""
    bucket_bounds = buckets.groupBy("mid", "slot").agg(
        F.min("start_ts").alias("first_ts"), F.max("end_ts").alias("last_ts")
    )
    device_window = Window.partitionBy("mid").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        device_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    session_bounds = (
        bucket_bounds.withColumn("idle", col("first_ts") - previous_end_ts)
        .withColumn("opens_at", expr(f"IF(idle <= {idle_ms}, NULL, first_ts)"))
        .withColumn("start_ts", F.max("opens_at").over(device_window))
        .withColumn(
            "end_ts", F.max("last_ts").over(Window.partitionBy("mid", "start_ts"))
        )
    )
    return _add_up(
        null_safe_join(
            buckets.drop("start_ts", "end_ts"), session_bounds, ["mid", "slot"], "inner"
        )
    )


def start_sessions(
    tables: InputTables, job: Job, idle_ms: int = 30 * MINUTE_MS
) -> None:
    """Maintain sessions per device. New views can extend a session; late views can merge two."""

    def process_batch(batch: Batch, views: DataFrame) -> None:
        dedup_keys = [name for name in views.columns if name != "seq"]
        new_views = deduplicate_across_batches(
            batch, _SEEN_VIEWS_STATE, views, dedup_keys
        )
        buckets = _aggregate_view_buckets(new_views, idle_ms)
        old_sessions = buckets.limit(0)
        if batch.id > 0:
            old_sessions = materialize(
                _find_extendable_sessions(batch, new_views, idle_ms)
            )
        session_buckets = old_sessions.withColumn("slot", -1 - col("start_ts"))
        retractions = old_sessions.selectExpr(
            *SESSIONS.keys, "uid", *(f"-{name} AS {name}" for name in _SUM_COLUMNS)
        )
        new_sessions = materialize(
            _sessionize_buckets(buckets.unionByName(session_buckets), idle_ms)
        )
        batch.write(
            _SESSIONS_STATE, _merge_session_state(new_sessions.unionByName(retractions))
        )
        account_columns = {"account_count": isnotnull("uid").cast("int")}
        SESSIONS.correct(
            batch,
            old_sessions.withColumns(account_columns),
            new_sessions.withColumns(account_columns),
        )

    stream = page_views(
        tables.stream(LOG_TOPIC), "uid", "item_type", "during_time", "value"
    )
    job.for_each_batch(stream.withColumn("value", digest(col("value"))), process_batch)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions in the log, including open ones, using a 30-minute idle timeout."""
    return SESSIONS.read(spark, run_once(start_sessions, spark, data_dir))
