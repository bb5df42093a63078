"""Mix data sources to target weights using hash-based sampling.

Each document gets a deterministic hash, its ``draw``. A source contributes a number of full epochs
plus one extra copy of each document whose hash is below a threshold. The threshold comes from a
histogram of sizes bucketed by the leading hash bits; only the bucket containing the target is
refined. Documents are neither sorted nor shuffled, and a smaller mix is a subset of any larger one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from tagloom.llm.frames import materialize, materialize_result, left_join_as_struct
from tagloom.llm.words import WORD_PATTERN
from tagloom.operators.joins import materialize_hot_keys, null_safe_join, stack

_DRAW_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate a budget by weight, redistributing any excess over a source's cap to the others."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_total, uncapped_weight = (
            sources.filter(weight > 0).agg(*aggregates).first()
        )
        if num_capped <= prev_num_capped:
            return when(weight > 0, least(cap, weight * scale)).otherwise(0.0)
        scale = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        prev_num_capped = num_capped


def _compute_sampling_thresholds(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Per ``source`` and ``budget``, find the hash threshold whose sample size is nearest ``wanted``."""
    results = [targets.selectExpr("source", "budget", "0L AS threshold")]
    pending = materialize_hot_keys(
        targets.filter("wanted > 0").withColumn("prefix", lit(0).cast("long"))
    )
    shift = _DRAW_BITS
    cumulative_window = Window.partitionBy("source", "budget").orderBy("prefix")
    while pending is not None:
        prefixed = draws.withColumn("prefix", shiftright("draw", shift))
        candidates = null_safe_join(prefixed, pending, ["source", "prefix"], "inner")
        shift -= _BUCKET_BITS
        bucket = shiftright("draw", shift).alias("prefix")
        histogram = candidates.groupBy("source", "budget", "wanted", bucket).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = col("wanted") + col("size") - F.sum("size").over(cumulative_window)
        boundary_buckets = materialize(
            histogram.withColumn("wanted", remaining).filter(
                "wanted >= 0 AND wanted < size"
            )
        )
        is_resolved = expr("low = high OR wanted = 0")
        threshold_expr = "low + IF(2 * wanted >= size, 1, 0) AS threshold"
        results.append(
            boundary_buckets.filter(is_resolved).selectExpr(
                "source", "budget", threshold_expr
            )
        )
        pending = materialize_hot_keys(
            boundary_buckets.filter(~is_resolved).drop("size", "low", "high")
        )
    return (
        stack(*results)
        .groupBy("source", "budget")
        .agg(F.max("threshold").alias("threshold"))
    )


def _compute_source_quotas(
    draws: DataFrame, weights: DataFrame, shares: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and its target, epochs and threshold for each share."""
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(col("source").cast("string")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left")
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    allocations = array(
        *(_allocate_budget(sources, share * total_size, max_epochs) for share in shares)
    )
    target_expr = "CAST(round(target) AS long)"
    size_expr = "greatest(source_size, 1)"
    targets = sources.select(
        "*", posexplode(allocations).alias("budget", "target")
    ).selectExpr(
        "*",
        f"{target_expr} div {size_expr} AS epochs",
        f"{target_expr} % {size_expr} AS wanted",
    )
    thresholds = _compute_sampling_thresholds(
        draws, targets.select("source", "budget", "wanted")
    )
    quotas = expr(
        "array_sort(collect_list(struct(budget, target, epochs, threshold))) AS quotas"
    )
    joined = null_safe_join(targets, thresholds, ["source", "budget"], "inner")
    return joined.groupBy("source", "source_size").agg(quotas)


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    shares: Sequence[float],
    max_epochs: float = 4,
    source_column: str = "source",
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> tuple[DataFrame, str, dict[str, Column]]:
    """Return the documents joined to their quotas, the quota column's name and the plan columns."""
    if not shares or min(shares) < 0 or max_epochs <= 0:
        raise ValueError("shares must not be negative, and max_epochs must be positive")
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    source = col(source_column).cast("string")
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    draw = shiftrightunsigned(xxhash64(lit(seed), *identity), 64 - _DRAW_BITS)
    draws = docs.select(source.alias("source"), size.alias("size"), draw.alias("draw"))
    quotas = materialize_result(
        spark,
        lambda: _compute_source_quotas(materialize(draws), weights, shares, max_epochs),
    )
    materialized_quotas = materialize_hot_keys(quotas)
    joined, quota_column = left_join_as_struct(
        docs,
        quotas if materialized_quotas is None else materialized_quotas,
        source=source,
    )
    source_quotas = col(quota_column)["quotas"]
    return (
        joined,
        quota_column,
        {
            "size": size,
            "source_size": col(quota_column)["source_size"],
            "targets": source_quotas["target"],
            "copies": transform(
                source_quotas,
                lambda q: q["epochs"] + (draw < q["threshold"]).cast("long"),
            ),
        },
    )


def plan_mixes(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    shares: Sequence[float],
    **options: object,
) -> DataFrame:
    """Add ``size``, ``source_size`` and, per share, the source's ``targets`` and row's ``copies``.

    A share is the size of a mix as a multiple of the corpus size. It is allocated across sources by
    ``weights`` (a mapping, or a DataFrame of ``source`` and ``weight``), with each source capped at
    ``max_epochs`` times its size. The other options are ``source_column``, ``size`` (word count by
    default), ``identity`` (the columns hashed for sampling) and ``seed``.

    Rows with the same identity are sampled as a group, and a source deviates from its target by at
    most half of such a group. Null is treated as a separate source, and sources without a positive
    weight contribute nothing. Null and empty texts have size 0, and long texts are not truncated.
    Existing columns with the four output names are overwritten and all others are preserved. Empty
    input gives empty output.
    """
    joined, quota_column, plan_columns = _build_mix_plan(
        docs, weights, shares, **options
    )
    return joined.withColumns(plan_columns).drop(quota_column)


def mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    share: float = 1.0,
    copy_column: str | None = None,
    **options: object,
) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies that ``plan_mixes`` assigns to it.

    If set, ``copy_column`` holds a zero-based copy index so downstream steps can distinguish copies.
    """
    joined, temp_column, plan_columns = _build_mix_plan(
        docs, weights, [share], **options
    )
    copies = array_repeat(lit(0), plan_columns["copies"][0].cast("int"))
    exploded = joined.withColumn(
        temp_column, explode(transform(copies, lambda _, index: index))
    )
    return (
        exploded.withColumn(copy_column, col(temp_column)) if copy_column else exploded
    ).drop(temp_column)
