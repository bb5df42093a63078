"""Campaign audience selection and control group sampling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64

from tagloom.functions.demographics import AGE_BANDS
from tagloom.operators.joins import anti_join
from tagloom.operators.running import WindowFrame, running_sum, with_running_aggregates
from tagloom.plans.profiles.accounts import read_tagged_accounts
from tagloom.plans.profiles.age_bands import infer_age_bands
from tagloom.plans.trade.orders import order_lines
from tagloom.sources.log import parse_cart_adds
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table

YOUNG_BANDS = AGE_BANDS[:3]


def count_unpurchased_cart_items(tables: InputTables) -> DataFrame:
    """Count the distinct SKUs that each account added to its cart but never ordered."""
    cart_items = (
        parse_cart_adds(tables.read(LOG_TOPIC))
        .select("uid", "sku_id")
        .dropna()
        .distinct()
    )
    purchases = order_lines(tables, ["user_id"]).withColumnRenamed("user_id", "uid")
    unpurchased = anti_join(cart_items, purchases, ["uid", "sku_id"])
    return unpurchased.groupBy("uid").agg(count("*").alias("unbought_count"))


def write_cart_audience(
    tables: InputTables, output: str, bands: Sequence[str] = YOUNG_BANDS
) -> DataFrame:
    """Export the accounts in the given inferred age bands with unpurchased cart items as CSV.

    The only contact detail is a SHA-256 hash of the phone number, which ad platforms match on.
    """
    if unknown_bands := set(bands).difference(AGE_BANDS):
        raise ValueError(
            f"unknown age bands {sorted(unknown_bands)}; choose from {AGE_BANDS}"
        )
    eligible_users = infer_age_bands(tables, "phone_num").filter(
        col("age_level").isin(*bands)
    )
    audience = eligible_users.join(
        count_unpurchased_cart_items(tables), "uid"
    ).selectExpr(
        "uid",
        "age_level",
        "unbought_count",
        "sha2(nullif(phone_num, ''), 256) AS phone_hash",
    )
    return overwrite_table(
        audience,
        output,
        "cart_audience",
        "csv",
        header="true",
        escape='"',
        multiLine="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )


def audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the audience of accounts under 35 with unpurchased cart items."""
    return write_cart_audience(InputTables(spark, data_dir), new_scratch_path(spark))


def with_control_group(
    users: DataFrame, strata: Sequence[str], share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add an ``in_control`` flag, true for exactly ``share`` of each stratum, rounded up.

    Accounts are sampled in the order of a seeded hash of their ``uid``, so the sample is
    deterministic and does not depend on row order or partitioning.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    numerator, denominator = Fraction(share).limit_denominator().as_integer_ratio()
    uid_hash = xxhash64(lit(seed), "uid")
    hashed_users = materialize(users).withColumns({"_lot": uid_hash, "_one": lit(1)})
    ranked = with_running_aggregates(
        hashed_users,
        strata,
        ["_lot", "uid"],
        _place=running_sum("_one"),
        _behind=running_sum("_one", WindowFrame.AFTER),
    )
    in_control_expr = f"(_place - 1) * {denominator} < (_place + coalesce(_behind, 0)) * {numerator} AS in_control"
    return ranked.selectExpr(*users.columns, in_control_expr)


def write_control_group(
    tables: InputTables, output: str, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Write a control group stratified by gender and declared age band."""
    strata = ["gender", "band"]
    users = read_tagged_accounts(tables).select("uid", *strata)
    return overwrite_table(
        with_control_group(users, strata, share, seed), output, "control_group"
    )


def audience_control_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account with a flag for membership in the 10% control group."""
    return write_control_group(InputTables(spark, data_dir), new_scratch_path(spark))
