"""Attribute orders to the buyer's in-app activity around the order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tagloom.functions.clock import DAY_MS, local_to_epoch_ms
from tagloom.functions.values import is_non_empty
from tagloom.operators.joins import semi_join
from tagloom.operators.time_joins import RangeJoinSpec, asof_join, fan_out_join
from tagloom.plans.labels.activity import (
    SET_FIELDS,
    build_activity_snapshots,
    sets_as_text,
)
from tagloom.plans.labels.behaviour import read_activity_records
from tagloom.plans.labels.line_matching import build_distinct_lines
from tagloom.plans.trade.orders import orders
from tagloom.sources.log import page_views, search_term
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize

ACTIVITY_JOIN_WINDOW = 2 * DAY_MS
ATTRIBUTION_WINDOW = DAY_MS

_LINE_KEY = ("order_seq", "detail_seq")
_LINE_FIELDS = ("user_id", "order_detail_id", "sku_id", "total_amount", "ts_ms")


def _materialize_lines(tables: InputTables) -> DataFrame:
    return materialize(
        build_distinct_lines(tables.read(CHANGES_TOPIC)).select(
            *_LINE_KEY, *_LINE_FIELDS
        )
    )


def build_buyer_snapshots(tables: InputTables, lines_df: DataFrame) -> DataFrame:
    """Build and materialize activity snapshots only for accounts that have an order line."""
    activity_df = semi_join(
        read_activity_records(tables), lines_df.selectExpr("user_id AS uid"), ["uid"]
    )
    snapshots_df = sets_as_text(
        build_activity_snapshots(materialize(activity_df.distinct()))
    )
    return materialize(
        snapshots_df.selectExpr("uid AS user_id", "ts_ms AS ts", "pv", *SET_FIELDS)
    )


def order_activity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its buyer's activity snapshots up to two days before or after it."""
    tables = InputTables(spark, data_dir)
    lines_df = _materialize_lines(tables)
    snapshots_df = build_buyer_snapshots(tables, lines_df)
    joined_df = fan_out_join(
        lines_df,
        snapshots_df,
        RangeJoinSpec.within("user_id", "ts_ms", "ts", ACTIVITY_JOIN_WINDOW),
    )
    return joined_df.select(*_LINE_KEY, "ts", *_LINE_FIELDS, "pv", *SET_FIELDS)


def attribute_orders(
    orders_df: DataFrame, views_df: DataFrame, lookback_ms: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each order to its buyer's last page view and last search within ``lookback_ms``."""
    touchpoints_df = (
        views_df.filter(is_non_empty("uid"))
        .withColumn("term", search_term())
        .selectExpr(
            "uid AS user_id",
            "ts AS moment",
            "struct(ts, seq, ch, mid) AS touch",
            "IF(term != '', struct(ts, seq, term), NULL) AS search",
        )
    )
    timestamped_orders_df = orders_df.withColumn(
        "moment", local_to_epoch_ms(col("create_time"))
    )
    joined_df = asof_join(
        timestamped_orders_df,
        touchpoints_df,
        "user_id",
        "moment",
        latest=["touch", "search"],
    )
    in_window_exprs = {
        name: expr(f"IF({name}.ts >= moment - {lookback_ms}, {name}, NULL)")
        for name in ("touch", "search")
    }
    return joined_df.withColumns(in_window_exprs).selectExpr(
        *orders_df.columns,
        "touch.ts AS touch_ts",
        "touch.ch",
        "touch.mid",
        "search.term AS search_term",
    )


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its last-touch channel, device and search term from the prior 24 hours."""
    tables = InputTables(spark, data_dir)
    views_df = page_views(tables.read(LOG_TOPIC), "uid", "ch", "item", "item_type")
    orders_df = orders(tables, "user_id", "total_amount", "create_time")
    return attribute_orders(orders_df, views_df).drop("create_time")
