"""Per-buyer purchase volume, discount usage and shipping destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tagloom.functions.values import money_sum, is_non_empty
from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import lookup
from tagloom.operators.ranking import most_frequent
from tagloom.plans.labels.line_matching import (
    LINE_ARRIVAL_ORDER,
    LINE_KEY,
    with_line_version,
)
from tagloom.plans.labels.purchases import PURCHASE_LABELS, start_purchase_labels
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import run_once

_AMOUNT_EXPRS = {
    "list_amount": "order_price * sku_num",
    "activity_amount": "split_activity_amount",
    "coupon_amount": "split_coupon_amount",
    "charged_amount": "split_total_amount",
}


def read_discount_labels(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate stored purchase labels per buyer, using the latest version of each order line."""
    line_versions = with_line_version(PURCHASE_LABELS.read(spark, output)).selectExpr(
        *LINE_KEY,
        *LINE_ARRIVAL_ORDER,
        "user_id",
        "sku_num",
        "nullif(consignee, '') AS consignee",
        "nullif(province_id, '') AS province_id",
        *(f"{expr} AS {name}" for name, expr in _AMOUNT_EXPRS.items()),
    )
    lines = materialize(
        get_last_per_key(line_versions, LINE_KEY, LINE_ARRIVAL_ORDER).filter(
            is_non_empty("user_id")
        )
    )
    totals = lines.groupBy("user_id").agg(
        count("*").alias("line_count"),
        F.expr("coalesce(sum(sku_num), 0) AS unit_count"),
        *(money_sum(name).alias(name) for name in _AMOUNT_EXPRS),
        count_distinct("consignee").alias("consignee_count"),
    )
    by_province = lines.groupBy("user_id", "province_id").agg(count("*").alias("lines"))
    top_province = most_frequent("province_id", "lines").alias("usual_province_id")
    share_expr = "double(activity_amount + coupon_amount) / double(list_amount)"
    return lookup(
        totals, by_province.groupBy("user_id").agg(top_province), "user_id"
    ).selectExpr(
        "user_id",
        "line_count",
        "unit_count",
        *_AMOUNT_EXPRS,
        f"IF(list_amount > 0, {share_expr}, NULL) AS discount_share",
        "consignee_count",
        "usual_province_id",
    )


def buyer_discount_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's units, amounts, discount share, consignee count and top province."""
    return read_discount_labels(spark, run_once(start_purchase_labels, spark, data_dir))
