"""Unique visitors per channel: exact over the whole log, estimated over any date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from tagloom.functions.clock import date_partition_key, epoch_to_local_date
from tagloom.operators.sketches import distinct_sketch
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import new_scratch_path
from tagloom.storage.sinks import DAY_COLUMN, overwrite_day_partitions


def channel_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct devices with a page view in each channel."""
    views = page_views(InputTables(spark, data_dir).read(LOG_TOPIC), "ch")
    return views.groupBy("ch").agg(count_distinct("mid").alias("uv_ct"))


def write_visitor_summaries(tables: InputTables, output: str) -> DataFrame:
    """Write page view counts and an HLL sketch of devices per day and channel.

    Overwrites the partitions for the days present in the log.
    """
    views = page_views(tables.read(LOG_TOPIC), "ch")
    summaries = views.groupBy(
        epoch_to_local_date(col("ts")).alias("event_date"), "ch"
    ).agg(count("*").alias("pv"), distinct_sketch("mid").alias("devices"))
    with_partition_key = summaries.withColumn(
        DAY_COLUMN, date_partition_key(col("event_date"))
    )
    return overwrite_day_partitions(with_partition_key, output, "visitor_summaries")


def _estimate_device_count(condition: Column | None = None) -> Column:
    sketch = col("devices") if condition is None else when(condition, col("devices"))
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_visitors_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct devices (``uv``) per channel over an inclusive date range."""
    in_range = summaries.filter(col("event_date").between(start_date, end_date))
    return in_range.groupBy("ch").agg(
        F.sum("pv").alias("pv"), _estimate_device_count().alias("uv")
    )


def with_trailing_week_visitors(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct devices for each summary row."""
    is_same_day = col("age") == 0
    exploded = summaries.withColumn("age", explode(sequence(lit(0), lit(6))))
    rolling_totals = exploded.groupBy(
        date_add("event_date", "age").alias("event_date"), "ch"
    ).agg(
        F.sum(when(is_same_day, col("pv"))).alias("pv"),
        _estimate_device_count(is_same_day).alias("uv_day"),
        _estimate_device_count().alias("uv_week"),
    )
    return rolling_totals.dropna(subset=["pv"])


def rolling_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day visitors per channel from the stored summaries."""
    return with_trailing_week_visitors(
        write_visitor_summaries(InputTables(spark, data_dir), new_scratch_path(spark))
    )
