"""Customer value (RFM) tiers and signup cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, lit, trunc

from tagloom.functions.clock import local_ms_to_date, epoch_to_local_date
from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.functions.values import MONEY_TOTAL_TYPE, money_sum, is_non_empty
from tagloom.operators.joins import null_safe_join
from tagloom.operators.ranking import histogram
from tagloom.plans.profiles.accounts import accounts
from tagloom.plans.trade.orders import orders
from tagloom.sources.log import parse_signed_in_events
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize

# Orders in these statuses were cancelled, or are being or have been refunded.
VOID_STATUSES = ("1003", "1005", "1006")

NUM_TIERS = 5

# The ranking metric for each tier column; higher is better.
_TIER_METRICS = {
    "recency_tier": "-recency_days",
    "frequency_tier": "order_count",
    "spend_tier": "spend",
}


def compute_buyer_totals(
    orders_df: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute recency in days, order count and spend per buyer, excluding void or undated orders."""
    is_void = coalesce(col("order_status").isin(*VOID_STATUSES), lit(False))
    valid_orders = orders_df.filter(
        is_non_empty("user_id") & isnotnull("create_time") & ~is_void
    )
    last_order_date = local_ms_to_date(F.max("create_time"))
    return valid_orders.groupBy("user_id").agg(
        datediff(lit(as_of.isoformat()), last_order_date).alias("recency_days"),
        count("*").alias("order_count"),
        money_sum("total_amount").alias("spend"),
    )


def with_value_tiers(buyers: DataFrame) -> DataFrame:
    """Add the three RFM tiers, from 1 to ``NUM_TIERS``, by the exact share of lower-ranked buyers."""
    metrics = {
        name: F.expr(expr).cast(MONEY_TOTAL_TYPE)
        for name, expr in _TIER_METRICS.items()
    }
    buyer_metrics = materialize(buyers).withColumns(metrics)
    buyer_metrics = buyer_metrics.unpivot(
        buyers.columns, list(metrics), "kind", "merit"
    )
    tiers = histogram(buyer_metrics, ["kind"], "merit").selectExpr(
        "kind",
        "merit",
        f"CAST(1 + {NUM_TIERS} * below DIV (below + equal + above) AS int) AS tier",
    )
    return (
        null_safe_join(buyer_metrics, tiers, ["kind", "merit"], "inner")
        .groupBy(*buyers.columns)
        .agg(
            *(
                F.expr(f"max(tier) FILTER (WHERE kind = '{name}') AS {name}")
                for name in metrics
            )
        )
    )


def buyer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and spend, with the quintile for each metric."""
    fields = ("user_id", "order_status", "create_time", "total_amount")
    return with_value_tiers(
        compute_buyer_totals(orders(InputTables(spark, data_dir), *fields))
    )


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort active in its first and every later week.

    Weeks begin on Monday. Weeks in which a cohort has no active accounts are omitted.
    """
    tables = InputTables(spark, data_dir)
    signup_week = trunc(local_ms_to_date(col("create_time")), "week").alias(
        "signup_week"
    )
    cohorts = materialize(
        accounts(tables, "create_time").select("uid", signup_week).dropna()
    )
    cohort_sizes = cohorts.groupBy("signup_week").agg(count("*").alias("account_count"))
    week = trunc(epoch_to_local_date(col("ts")), "week").alias("week")
    active_weeks = (
        parse_signed_in_events(tables.read(LOG_TOPIC))
        .select("uid", week)
        .distinct()
        .join(cohorts, "uid")
    )
    weeks_later = F.expr("CAST(datediff(week, signup_week) / 7 AS int) AS weeks_later")
    return (
        active_weeks.filter("week >= signup_week")
        .groupBy("signup_week", weeks_later)
        .agg(count("*").alias("active_count"))
        .join(cohort_sizes, "signup_week")
        .withColumn("retention", F.expr("active_count / account_count"))
    )
