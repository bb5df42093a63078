"""Visit-level metrics: the purchase funnel and click-through rates for displayed SKUs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    nullif,
    sort_array,
    struct,
)

from tagloom.functions.clock import MINUTE_MS, floor_to_window, epoch_to_local_date
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables

# Maps each output count column to its page ID, in funnel order.
FUNNEL_STEPS = {
    "detail_count": "good_detail",
    "cart_count": "cart",
    "order_count": "order",
    "payment_count": "payment",
}

_VISIT_KEY = ("mid", "sid")
_TIME_BUCKET_MS = 5 * MINUTE_MS


def funnel_progress(views: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Return each visit's ``first`` view and the number of funnel steps ``reached`` in order.

    Visits are unbounded, so their views are not collected into a single array. Each five-minute
    bucket is reduced to a small transition table from entry step to exit step, and these tables
    are composed in time order.
    """
    num_steps = len(pages)
    step_index = nullif(array_position(lit(list(pages)), col("page_id")), lit(0)) - 1
    buckets = (
        views.dropna(subset=["sid"])
        .groupBy(
            *_VISIT_KEY, floor_to_window(col("ts"), _TIME_BUCKET_MS).alias("slice")
        )
        .agg(
            F.min(struct("ts", "seq", "ch")).alias("first"),
            sort_array(collect_set(col("ts") * num_steps + step_index)).alias("marks"),
        )
    )
    transitions_sql = f"""
        transform(sequence(0, {num_steps}), entry ->
            aggregate(marks, entry, (at, mark) -> IF(mark % {num_steps} = at, at + 1, at)))
    """
    steps_reached_sql = "aggregate(sort_array(collect_list(struct(slice, exits))), 0, (at, s) -> s.exits[at])"
    return (
        buckets.withColumn("exits", expr(transitions_sql))
        .groupBy(*_VISIT_KEY)
        .agg(F.min("first").alias("first"), expr(steps_reached_sql).alias("reached"))
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits reaching each step (product page, cart, order, payment) per day and channel."""
    views = page_views(
        InputTables(spark, data_dir).read(LOG_TOPIC), "sid", "ch", "page_id"
    )
    visits = funnel_progress(views, list(FUNNEL_STEPS.values()))
    return visits.groupBy(
        epoch_to_local_date(col("first.ts")).alias("visit_date"),
        col("first.ch").alias("ch"),
    ).agg(
        count("*").alias("visit_count"),
        *(
            count_if(col("reached") > i).alias(name)
            for i, name in enumerate(FUNNEL_STEPS)
        ),
    )


# Emit a row per displayed or opened item, so clicks can be counted in one pass without a join.
_SKU_EVENTS_SQL = """
    inline(array_append(
        transform(coalesce(displays, array()), shown ->
            struct(shown.item AS sku_id, shown.item_type AS kind, true AS displayed)),
        struct(item AS sku_id, item_type AS kind, false AS displayed)))
"""


def click_through(views: DataFrame) -> DataFrame:
    """Compute click-through per SKU: the share of visits displaying it that later opened it."""
    item_events = views.dropna(subset=["sid"]).selectExpr(
        *_VISIT_KEY, "ts", _SKU_EVENTS_SQL
    )
    exposures = (
        item_events.filter("kind = 'sku_id' AND sku_id IS NOT NULL")
        .groupBy(*_VISIT_KEY, "sku_id")
        .agg(
            expr("min(ts) FILTER (WHERE displayed) AS first_shown"),
            expr("max(ts) FILTER (WHERE NOT displayed) AS last_opened"),
        )
        .dropna(subset=["first_shown"])
    )
    counts = exposures.groupBy("sku_id").agg(
        count("*").alias("exposure_count"),
        expr("count_if(last_opened > first_shown) AS click_count"),
    )
    return counts.withColumn("click_rate", expr("click_count / exposure_count"))


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate for each displayed SKU."""
    messages = InputTables(spark, data_dir).read(LOG_TOPIC)
    return click_through(page_views(messages, "sid", "item", "item_type", "displays"))
