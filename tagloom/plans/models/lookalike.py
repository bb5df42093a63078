"""Lookalike audiences: rank accounts by their similarity to the buyers of a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tagloom.operators.joins import stack
from tagloom.operators.running import with_row_number
from tagloom.plans.models.classifier import fit_classifier, held_out, with_probabilities
from tagloom.plans.models.features import extract_trait_events, traits, with_tokens
from tagloom.plans.profiles.accounts import TAGS, read_tagged_accounts
from tagloom.session import run_concurrently
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table

BEAUTY_CATEGORY = "个护化妆"


def _build_features_excluding_category(tables: InputTables, category: str) -> DataFrame:
    """Return each account's ``tokens`` excluding the category, with ``member`` marking its buyers.

    Events for items of unknown category are excluded too, since they might belong to this one.
    """
    users, trait_events = run_concurrently(
        tables.spark,
        lambda: materialize(read_tagged_accounts(tables)),
        lambda: materialize(extract_trait_events(tables)),
    )
    category_purchases = trait_events.filter(
        col("bought") & (col("b1_name") == category)
    )
    buyers = category_purchases.select("uid", lit(True).alias("member")).distinct()
    other_events = trait_events.filter(isnull("item") | (col("b1_name") != category))
    profile_traits = users.select(
        "uid", traits(**{tag: tag for tag in TAGS}).alias("traits")
    )
    flagged_users = (
        users.select("uid").join(buyers, "uid", "left").fillna(False, ["member"])
    )
    return materialize(with_tokens(flagged_users, stack(other_events, profile_traits)))


def write_lookalikes(
    tables: InputTables, output: str, category: str = BEAUTY_CATEGORY
) -> DataFrame:
    """Rank all other accounts by their similarity to the known buyers of a top-level category.

    A 20% holdout of the buyers is marked ``hidden`` and ranked with the other accounts. Their ranks
    measure how well the model identifies real buyers.
    """
    is_held_out_buyer = col("member") & held_out(col("uid"))
    users = _build_features_excluding_category(tables, category).withColumns(
        {
            "hidden": is_held_out_buyer,
            "label": (col("member") & ~is_held_out_buyer).cast("int"),
        }
    )
    candidates = users.filter("label = 0")
    if users.filter("label = 1").isEmpty():
        scored = candidates.withColumn("score", lit(0.0))
    else:
        predictions = with_probabilities(fit_classifier(users, classes=2), candidates)
        scored = predictions.withColumn("score", col("probabilities")[1])
    with_sort_key = scored.selectExpr("uid", "hidden", "score", "-score AS falling")
    ranked = with_row_number(
        materialize(with_sort_key), [], ["falling", "uid"], "user_rank"
    ).drop("falling")
    return overwrite_table(ranked, output, "lookalikes")


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts ranked by descending similarity to the buyers of beauty products."""
    return write_lookalikes(InputTables(spark, data_dir), new_scratch_path(spark))
