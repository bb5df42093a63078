"""Audience size, composition and overlap reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    sort_array,
)

from tagloom.functions.values import money_sum, is_non_empty
from tagloom.operators.joins import null_safe_join, lookup
from tagloom.operators.ranking import build_comparison_pairs
from tagloom.operators.sketches import distinct_sketch
from tagloom.plans.catalog.lookups import sku_entries
from tagloom.plans.profiles.accounts import TAGS, read_tagged_accounts
from tagloom.plans.trade.orders import build_enriched_lines, order_lines, orders
from tagloom.session import run_concurrently
from tagloom.sources.log import page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, buyers and spend for every combination of gender, age band and level.

    ``rolled`` is the grouping ID, with a bit set for each rolled-up tag: 4, 2 and 1 in that order.
    """
    tables = InputTables(spark, data_dir)
    spend_by_user = (
        orders(tables, "user_id", "total_amount")
        .groupBy(col("user_id").alias("uid"))
        .agg(money_sum("total_amount").alias("spend"))
    )
    users = read_tagged_accounts(tables).join(spend_by_user, "uid", "left")
    cube = users.cube(*TAGS).agg(
        grouping_id().cast("int").alias("rolled"),
        count("*").alias("user_count"),
        count("spend").alias("buyer_count"),
        money_sum("spend").alias("spend"),
    )
    return cube.select("rolled", *TAGS, "user_count", "buyer_count", "spend")


def _compute_tag_shares(members: DataFrame, audience_keys: Sequence[str]) -> DataFrame:
    """Count the members per audience, tag and value, and their ``share`` of the whole audience."""
    counts = (
        members.unpivot(list(audience_keys), list(TAGS), "tag", "tag_value")
        .groupBy(*audience_keys, "tag", "tag_value")
        .agg(count("*").alias("user_count"))
    )
    counts = materialize(counts)
    audience_sizes = counts.groupBy(*audience_keys, "tag").agg(
        F.sum("user_count").alias("size")
    )
    joined = null_safe_join(
        counts.dropna(subset=["tag_value"]),
        audience_sizes,
        [*audience_keys, "tag"],
        "inner",
    )
    return joined.withColumn("share", expr("user_count / size")).drop("size")


def audience_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each brand's buyers by tag. An ``affinity`` of 100 equals the all-user baseline."""
    tables = InputTables(spark, data_dir)
    branded_skus = (
        sku_entries(tables)
        .filter(is_non_empty("tm_name"))
        .selectExpr("sku_id", "tm_name AS brand")
    )
    users, brands = run_concurrently(
        spark,
        lambda: materialize(read_tagged_accounts(tables)),
        lambda: materialize(branded_skus),
    )
    purchases = lookup(order_lines(tables, ["user_id"]), brands, "sku_id", "inner")
    buyers = (
        purchases.selectExpr("brand", "user_id AS uid").distinct().join(users, "uid")
    )
    brand_shares, overall_shares = run_concurrently(
        spark,
        lambda: _compute_tag_shares(buyers, ["brand"]),
        lambda: _compute_tag_shares(users, []),
    )
    baseline = overall_shares.selectExpr("tag", "tag_value", "share AS usual")
    joined = null_safe_join(brand_shares, baseline, ["tag", "tag_value"], "inner")
    return joined.withColumn("affinity", expr("100 * share / usual")).drop("usual")


def compute_audience_overlap(memberships: DataFrame) -> DataFrame:
    """Compute the user overlap of each category pair from rows of ``user_id`` and ``category``.

    Users are pre-aggregated by their set of categories, so pairs are generated once per distinct
    set instead of once per user. A set's size is bounded by the number of categories.
    """
    category_sets = memberships.groupBy("user_id").agg(
        sort_array(collect_set("category")).alias("mix")
    )
    set_counts = materialize(
        category_sets.groupBy("mix").agg(count("*").alias("users"))
    )
    exploded = set_counts.select("*", posexplode("mix").alias("place", "category"))
    category_sizes = exploded.groupBy("category").agg(F.sum("users").alias("users"))
    overlap_counts = (
        exploded.selectExpr(
            "*", "explode(slice(mix, place + 2, size(mix))) AS category_b"
        )
        .groupBy(col("category").alias("category_a"), "category_b")
        .agg(F.sum("users").alias("users_both"))
    )
    pairs = build_comparison_pairs(materialize(category_sizes), "category").selectExpr(
        "a.category AS category_a",
        "b.category AS category_b",
        "a.users AS users_a",
        "b.users AS users_b",
    )
    joined = pairs.join(overlap_counts, ["category_a", "category_b"], "left").fillna(
        0, ["users_both"]
    )
    return joined.withColumn(
        "jaccard", expr("users_both / (users_a + users_b - users_both)")
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer overlap and Jaccard similarity of every pair of top-level categories."""
    lines = build_enriched_lines(InputTables(spark, data_dir), ["user_id"]).filter(
        is_non_empty("user_id")
    )
    return compute_audience_overlap(
        lines.selectExpr("user_id", "b1_name AS category").dropna()
    )


def write_reach_summaries(tables: InputTables, output: str) -> DataFrame:
    """Write an HLL sketch per level-3 ``category`` of the devices that viewed its products."""
    views = page_views(tables.read(LOG_TOPIC), "item", "item_type").filter(
        "item_type = 'sku_id'"
    )
    sku_categories = (
        sku_entries(tables)
        .selectExpr("sku_id AS item", "category3_id AS category")
        .dropna()
    )
    category_views = lookup(views, materialize(sku_categories), "item", "inner")
    summaries = category_views.groupBy("category").agg(
        distinct_sketch("mid").alias("devices")
    )
    return overwrite_table(summaries, output, "reach_summaries")


def estimate_campaign_reach(
    summaries: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return one row with the estimated ``reach`` of a campaign across the given categories."""
    selected = summaries.filter(col("category").isin(*categories))
    return selected.agg(hll_sketch_estimate(hll_union_agg("devices")).alias("reach"))


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the individual and combined reach of every pair of level-3 categories."""
    summaries = write_reach_summaries(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )
    with_reach = summaries.withColumn("reach", hll_sketch_estimate("devices"))
    return build_comparison_pairs(with_reach, "category").selectExpr(
        "a.category AS category_a",
        "b.category AS category_b",
        "a.reach AS reach_a",
        "b.reach AS reach_b",
        "hll_sketch_estimate(hll_union(a.devices, b.devices)) AS reach_either",
    )
