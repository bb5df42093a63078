"""Top-k, modes, medians and pairwise comparisons, all computed from pre-aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, dense_rank, expr, lit, struct

from tagloom.operators.running import WindowFrame, running_sum, with_running_aggregates
from tagloom.storage.scratch import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the rows in the top ``k`` dense ranks by ``order`` per key, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    every task before the shuffle, so a skewed key is never sent to one partition in full.
    """
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def most_frequent(value_col: str, count_col: str, condition: str = "true") -> Column:
    """Aggregate pre-counted values to their non-null mode. Ties go to the smallest value."""
    candidate = f"IF({value_col} IS NOT NULL AND {condition}, struct(-{count_col}, {value_col} AS value), NULL)"
    return expr(f"min({candidate}).value")


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct non-null value per key."""
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    cumulative = with_running_aggregates(
        materialize(counts),
        keys,
        [value_col],
        below=running_sum("equal", WindowFrame.BEFORE),
        above=running_sum("equal", WindowFrame.AFTER),
    )
    return cumulative.fillna(0, ["below", "above"])


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, averaging two middle values."""
    middle_values = histogram(df, keys, value_col).filter("abs(below - above) <= equal")
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def build_comparison_pairs(summaries: DataFrame, order_col: str) -> DataFrame:
    """Return every pair of summaries as structs ``a`` and ``b``, with ``a`` first by ``order_col``.

    The output is quadratic in size, so use this on a materialized table with one row per category,
    never on a fact table. Each row is exploded to the row numbers after its own and equi-joined.
    """
    numbered = with_running_aggregates(
        summaries.withColumn("_one", lit(1)),
        [],
        [order_col],
        _place=running_sum("_one"),
        _later=running_sum("_one", WindowFrame.AFTER),
    )
    summary = struct(*summaries.columns)
    later_row_numbers = expr(
        "explode(sequence(_place + 1, _place + _later)) AS _partner"
    )
    left = numbered.select(summary.alias("a"), later_row_numbers)
    right = numbered.select(summary.alias("b"), col("_place").alias("_partner"))
    return left.join(right, "_partner").drop("_partner")
