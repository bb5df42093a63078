"""Frequently co-purchased SKUs, used to make offers to a SKU's buyers.

All pairs are enumerated only for regular-sized orders. In bulk orders, the number of pairs would
grow quadratically and nearly all would tie. SKUs that appear in exactly the same bulk orders have
identical bulk pair counts, so only the lowest IDs in each such group can win the tie-break, and
only those are generated as candidates. The result is still exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
)

from tagloom.functions.values import is_non_empty
from tagloom.operators.joins import semi_join, anti_join, lookup, stack
from tagloom.operators.ranking import top_k
from tagloom.plans.trade.orders import order_lines
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize


def _build_item_pairs(items: DataFrame, partners: DataFrame) -> DataFrame:
    partner_items = partners.selectExpr("order_id", "sku_id AS partner_id")
    return lookup(items, partner_items, "order_id", "inner").filter(
        "sku_id != partner_id"
    )


def find_top_copurchases(
    lines: DataFrame, k: int = 10, bulk_size: int = 64
) -> DataFrame:
    """Return each SKU's top ``k`` partners by shared order count, with confidence and lift.

    Ties are broken by the smallest partner ID. ``bulk_size`` affects performance, not the result.
    """
    items = materialize(
        lines.select("order_id", "sku_id").filter(is_non_empty("sku_id")).distinct()
    )
    order_sizes = materialize(items.groupBy("order_id").count())
    bulk_orders = order_sizes.filter(col("count") > bulk_size)
    regular_items = anti_join(items, bulk_orders, ["order_id"])
    bulk_items = semi_join(items, bulk_orders, ["order_id"])
    by_sku = stack(regular_items.select("sku_id"), bulk_items).groupBy("sku_id")
    bulk_order_ids = sort_array(collect_list("order_id")).alias("bulk")
    sku_stats = materialize(by_sku.agg(count("*").alias("baskets"), bulk_order_ids))
    candidates = top_k(
        sku_stats.filter("size(bulk) > 0"), ["bulk"], ["sku_id"], k + 1, "place"
    )
    bulk_pairs = _build_item_pairs(
        bulk_items, candidates.withColumn("order_id", explode("bulk"))
    ).drop("order_id")
    by_pair = stack(
        _build_item_pairs(regular_items, regular_items), bulk_pairs
    ).groupBy("sku_id", "partner_id")
    pair_counts = lookup(
        by_pair.agg(count("order_id").alias("ordinary")), sku_stats, "sku_id"
    )
    partner_stats = sku_stats.toDF("partner_id", "its_baskets", "its_bulk")
    shared_order_count = expr("ordinary + size(array_intersect(bulk, its_bulk))")
    pair_counts = lookup(pair_counts, partner_stats, "partner_id").withColumn(
        "pair_count", shared_order_count
    )
    top_pairs = top_k(
        pair_counts, ["sku_id"], [desc("pair_count"), "partner_id"], k, "partner_rank"
    )
    confidence = col("pair_count") / col("baskets")
    return top_pairs.select(
        "sku_id",
        "partner_id",
        "partner_rank",
        "pair_count",
        confidence.alias("confidence"),
        (confidence * order_sizes.count() / col("its_baskets")).alias("lift"),
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchased SKUs for each SKU across all current orders."""
    return find_top_copurchases(order_lines(InputTables(spark, data_dir), []))
