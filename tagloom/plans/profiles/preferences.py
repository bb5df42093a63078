"""Account preferences derived from purchases and searches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tagloom.functions.purchases import price_band, time_slot
from tagloom.functions.scores import build_band_array, to_points, to_scores
from tagloom.functions.values import money_sum, is_non_empty
from tagloom.operators.joins import lookup
from tagloom.operators.ranking import most_frequent
from tagloom.plans.catalog.lookups import load_interests, load_scorecard
from tagloom.plans.trade.orders import build_enriched_lines
from tagloom.session import run_concurrently
from tagloom.sources.log import searches
from tagloom.sources.tables import LOG_TOPIC, InputTables


def purchase_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend and most frequent category, brand, price band and time slot."""
    lines_df = build_enriched_lines(
        InputTables(spark, data_dir),
        ["user_id", "create_time", "original_total_amount"],
        ["split_total_amount"],
    )
    trait_exprs = {
        "fav_category": expr("nullif(b1_name, '')"),
        "fav_brand": expr("nullif(tm_name, '')"),
        "fav_price_band": price_band(col("original_total_amount")),
        "fav_time_slot": time_slot(col("create_time")),
    }
    counts_df = (
        lines_df.filter(is_non_empty("user_id"))
        .withColumns(trait_exprs)
        .unpivot(
            ["user_id", "split_total_amount"], list(trait_exprs), "trait", "choice"
        )
        .groupBy("user_id", "trait", "choice")
        .agg(count("*").alias("lines"), F.sum("split_total_amount").alias("amount"))
    )
    # The unpivot repeats every line once per trait, so sum a single trait to avoid double counting.
    is_category_trait = col("trait") == "fav_category"
    return counts_df.groupBy("user_id").agg(
        F.sum(when(is_category_trait, col("lines"))).alias("line_count"),
        money_sum(when(is_category_trait, col("amount"))).alias("spend"),
        *(
            most_frequent("choice", "lines", f"trait = '{name}'").alias(name)
            for name in trait_exprs
        ),
    )


def search_interest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top interest and mean search scores over its distinct search terms."""
    tables = InputTables(spark, data_dir)
    interests, scorecard = run_concurrently(
        spark, partial(load_interests, tables), partial(load_scorecard, tables)
    )
    terms_df = (
        searches(tables.read(LOG_TOPIC), "uid")
        .filter(is_non_empty("uid"))
        .select("uid", "term")
    )
    counts_df = (
        lookup(terms_df.distinct(), interests, "term")
        .groupBy("uid", "search_category")
        .agg(count("*").alias("terms"), count("search_category").alias("matched"))
    )
    scored_df = scorecard.score(counts_df, search=("search", col("search_category")))
    totals_df = (
        scored_df.withColumn("points", to_points("search"))
        .groupBy("uid")
        .agg(
            F.sum("terms").alias("term_count"),
            F.sum("matched").alias("matched_count"),
            most_frequent("search_category", "terms").alias("top_interest"),
            build_band_array("sum(points[{i}] * matched)").alias("total"),
        )
    )
    return totals_df.withColumns(
        to_scores("total", "search", mean_of="matched_count")
    ).drop("total")
