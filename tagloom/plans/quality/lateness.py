"""Measure how late messages arrive, to help choose a watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, percentile_approx

from tagloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_to_local_date
from tagloom.operators.running import running_max, with_running_aggregates
from tagloom.sources.changes import changes
from tagloom.sources.log import events
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize
from tagloom.streaming.watermarks import SOURCE_WATERMARK_DELAY_MS

LATENESS_THRESHOLDS = (
    0,
    SOURCE_WATERMARK_DELAY_MS,
    MINUTE_MS,
    10 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    7 * DAY_MS,
)
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def with_lag(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``lag_ms``: how far each ``ts_ms`` is behind its partition's running max in ``seq`` order."""
    running_max_df = with_running_aggregates(
        materialize(df), partition_cols, ["seq"], newest=running_max("ts_ms")
    )
    return running_max_df.selectExpr(*df.columns, "newest - ts_ms AS lag_ms")


def find_late_changes(
    envelopes_df: DataFrame, allowed_lateness_ms: int = SOURCE_WATERMARK_DELAY_MS
) -> DataFrame:
    """Return changes whose lag exceeds the allowed lateness, with the excess in ``behind_ms``."""
    changes_df = changes(envelopes_df).select("seq", "table_name", "op", "ts_ms")
    lateness_df = with_lag(changes_df).selectExpr(
        *changes_df.columns, f"lag_ms - {allowed_lateness_ms} AS behind_ms"
    )
    return lateness_df.filter("behind_ms > 0")


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that a three-second watermark would drop."""
    return find_late_changes(InputTables(spark, data_dir).read(CHANGES_TOPIC))


def late_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each topic that a watermark would drop at each lateness threshold."""
    tables = InputTables(spark, data_dir)
    events_df = events(tables.read(LOG_TOPIC)).selectExpr(
        f"'{LOG_TOPIC}' AS topic", "seq", "ts AS ts_ms"
    )
    changes_df = changes(tables.read(CHANGES_TOPIC)).selectExpr(
        f"'{CHANGES_TOPIC}' AS topic", "seq", "ts_ms"
    )
    late_count_aggs = (
        expr(
            f"struct({threshold_ms}L AS allowance_ms, count_if(lag_ms > {threshold_ms}) AS late_count)"
        )
        for threshold_ms in LATENESS_THRESHOLDS
    )
    return (
        with_lag(events_df.unionByName(changes_df), ["topic"])
        .groupBy("topic")
        .agg(count("*").alias("row_count"), array(*late_count_aggs).alias("losses"))
        .select("topic", "row_count", inline("losses"))
        .withColumn("late_share", expr("late_count / row_count"))
    )


def compute_arrival_delays(tables: InputTables) -> DataFrame:
    """Compute ``delay`` from device to broker for events, and from commit to capture for changes."""
    log_delays_df = events(tables.read(LOG_TOPIC), "arrived_at").selectExpr(
        "'log' AS origin", "ts", "unix_millis(arrived_at) - ts AS delay"
    )
    committed_df = changes(tables.read(CHANGES_TOPIC)).filter(
        "op != 'r' AND source.ts_ms > 0"
    )
    cdc_delays_df = committed_df.selectExpr(
        "concat('db.', table_name) AS origin",
        "ts_ms AS ts",
        "ts_ms - source.ts_ms AS delay",
    )
    return log_delays_df.unionByName(cdc_delays_df)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the delay per origin and day."""
    delays_df = compute_arrival_delays(InputTables(spark, data_dir))
    percentiles = percentile_approx(
        "delay", list(QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return delays_df.groupBy(
        "origin", epoch_to_local_date(col("ts")).alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        F.max("delay").alias("max_ms"),
    )
