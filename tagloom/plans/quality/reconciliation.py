"""Reconcile orders against their order details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from tagloom.functions.values import money_sum, is_non_empty
from tagloom.operators.joins import stack
from tagloom.operators.time_joins import asof_join
from tagloom.plans.labels.line_matching import DETAIL_JOIN_WINDOW
from tagloom.plans.trade.orders import orders
from tagloom.sources.changes import get_current_snapshot, images
from tagloom.sources.tables import CHANGES_TOPIC, InputTables

_UNMATCHED_REASON_SQL = """
    CASE WHEN coalesce(order_id, '') = '' THEN 'no_key'
         WHEN nearest_gap_ms IS NULL THEN 'no_order'
         ELSE 'out_of_range' END AS reason
"""
_AMOUNT_ISSUE_SQL = """
    CASE WHEN order_count = 0 THEN 'no_order'
         WHEN detail_count = 0 THEN 'no_details'
         WHEN total_amount IS NULL OR priced_count < detail_count THEN 'null_amount'
         WHEN total_amount != detail_amount THEN 'mismatch' END AS issue
"""


def find_unmatched_details(
    envelopes_df: DataFrame, window_ms: int = DETAIL_JOIN_WINDOW
) -> DataFrame:
    """Return detail images with no order image within ``window_ms``, and the gap to the nearest."""
    details_df = images(envelopes_df, "order_detail", "order_id").drop("op")
    order_times_df = images(envelopes_df, "order_info").selectExpr(
        "id AS order_id", "ts_ms", "ts_ms AS before_ms", "ts_ms AS after_ms"
    )
    joined_df = asof_join(
        details_df,
        order_times_df,
        "order_id",
        "ts_ms",
        latest=["before_ms"],
        earliest=["after_ms"],
    )
    return (
        joined_df.withColumn(
            "nearest_gap_ms", expr("least(ts_ms - before_ms, after_ms - ts_ms)")
        )
        .filter(f"nearest_gap_ms IS NULL OR nearest_gap_ms > {window_ms}")
        .selectExpr(
            "seq",
            "id AS detail_id",
            "order_id",
            _UNMATCHED_REASON_SQL,
            "nearest_gap_ms",
        )
    )


def unmatched_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order details dropped by the purchase label join, each with the reason."""
    return find_unmatched_details(InputTables(spark, data_dir).read(CHANGES_TOPIC))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their details, or where either is missing."""
    tables = InputTables(spark, data_dir)
    details_df = get_current_snapshot(
        tables.read(CHANGES_TOPIC), "order_detail", "order_id", "split_total_amount"
    )
    combined_df = stack(
        orders(tables, "total_amount"), details_df.filter(is_non_empty("order_id"))
    )
    totals_df = combined_df.groupBy("order_id").agg(
        count_if(isnull("id")).alias("order_count"),
        F.max("total_amount").alias("total_amount"),
        count("id").alias("detail_count"),
        count("split_total_amount").alias("priced_count"),
        money_sum("split_total_amount").alias("detail_amount"),
    )
    classified_df = totals_df.selectExpr(
        "order_id", _AMOUNT_ISSUE_SQL, "total_amount", "detail_count", "detail_amount"
    )
    return classified_df.dropna(subset=["issue"])
