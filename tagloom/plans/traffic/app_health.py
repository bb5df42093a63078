"""App error and launch time metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    isnotnull,
)

from tagloom.functions.clock import epoch_to_local_date
from tagloom.functions.values import digest, whole_number
from tagloom.operators.ranking import most_frequent
from tagloom.sources.log import events
from tagloom.sources.tables import LOG_TOPIC, InputTables


def app_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, errors, affected devices and launch times per day and app version.

    Duplicate messages are counted once.
    """
    log_events = events(
        InputTables(spark, data_dir).read(LOG_TOPIC), "vc", "err", "start", "value"
    )
    deduplicated = log_events.select(
        digest(col("value")).alias("message"),
        epoch_to_local_date(col("ts")).alias("event_date"),
        "vc",
        expr("IF(err IS NULL, NULL, mid) AS failed_mid"),
        "err.error_code",
        isnotnull("start").alias("launch"),
        whole_number(col("start.loading_time")).alias("loading_ms"),
    ).distinct()
    group_keys = ["event_date", "vc"]
    # Compute daily totals and per-error-code counts in one pass; the next aggregation merges them.
    metrics = deduplicated.groupingSets(
        [group_keys, [*group_keys, "error_code"]], *group_keys, "error_code"
    ).agg(
        (grouping("error_code") == 1).alias("whole"),
        count("*").alias("event_count"),
        count("failed_mid").alias("error_count"),
        count_distinct("failed_mid").alias("error_devices"),
        count_if("launch").alias("launch_count"),
        avg("loading_ms").alias("mean_loading_ms"),
    )

    def select_daily_totals(*columns: str) -> list[Column]:
        return [expr(f"max({name}) FILTER (WHERE whole) AS {name}") for name in columns]

    return metrics.groupBy(*group_keys).agg(
        *select_daily_totals("event_count", "error_count", "error_devices"),
        most_frequent("error_code", "event_count").alias("top_error_code"),
        *select_daily_totals("launch_count", "mean_loading_ms"),
    )
