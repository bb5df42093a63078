"""Buyer segmentation by each buyer's distribution of order lines over top-level categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
)
from pyspark.sql.types import StructType

from tagloom.functions.values import is_non_empty
from tagloom.operators.joins import null_safe_join, lookup
from tagloom.operators.running import with_row_number
from tagloom.plans.trade.orders import build_enriched_lines
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table


def compute_category_shares(lines: DataFrame) -> DataFrame:
    """Return each buyer's ``line_count`` and ``mix``, the share of lines per purchased category.

    A category's ``place`` is its zero-based index among all purchased categories.
    """
    valid_lines = lines.filter(is_non_empty("user_id") & isnotnull("b1_name"))
    counts = materialize(
        valid_lines.groupBy("user_id", col("b1_name").alias("category")).count()
    )
    ranks = with_row_number(
        counts.select("category").distinct(), [], ["category"], "rank"
    )
    buyers = (
        lookup(counts, ranks, "category")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("line_count"),
            expr("sort_array(collect_list(struct(rank, category, count))) AS mix"),
        )
    )
    share_expr = (
        "struct(it.rank - 1 AS place, it.category, it.count / line_count AS share)"
    )
    return buyers.withColumn("mix", expr(f"transform(mix, it -> {share_expr})"))


def _to_sparse_vector(size: int) -> Column:
    """Convert ``mix`` to a sparse MLlib vector via JSON, the only way without a Python UDF."""
    vector_expr = (
        f"struct(0 AS type, {size} AS size, mix.place AS indices, mix.share AS values)"
    )
    vector_json = expr(f"to_json(struct({vector_expr} AS point))")
    return from_json(vector_json, StructType().add("point", VectorUDT()))["point"]


def assign_segments(
    buyers: DataFrame, segments: int, seed: int, tasks: int
) -> DataFrame:
    """Add a k-means ``segment`` column to a materialized buyers DataFrame.

    Identical mixes are fitted as one weighted point. Points are hash-partitioned by value into
    ``tasks`` partitions, so the seeded initialization and the result are deterministic.
    """
    points = materialize(buyers.groupBy("mix").agg(count("*").alias("buyers")))
    num_points, num_features = points.agg(
        count("*"), F.max(array_max("mix.place")) + 1
    ).first()
    if num_points < 2:
        return buyers.withColumn("segment", lit(0))
    partitioned = points.repartition(tasks, "mix").sortWithinPartitions("mix")
    kmeans = KMeans(
        k=min(segments, num_points),
        # Spark fails if initialization finds fewer than k centroids, which can happen with the
        # default two steps on small inputs.
        initSteps=segments,
        seed=seed,
        featuresCol="point",
        weightCol="buyers",
        predictionCol="segment",
    )
    model = kmeans.fit(partitioned.withColumn("point", _to_sparse_vector(num_features)))
    return model.transform(
        buyers.withColumn("point", _to_sparse_vector(num_features))
    ).drop("point")


def write_shopper_segments(
    tables: InputTables, output: str, segments: int = 6, seed: int = 42, tasks: int = 16
) -> DataFrame:
    """Write segment sizes and centroids, and each buyer's segment and squared distance to it.

    The summary has one row per segment and category with a non-zero share.
    """
    buyers = materialize(
        compute_category_shares(build_enriched_lines(tables, ["user_id"]))
    )
    assigned = materialize(assign_segments(buyers, segments, seed, tasks))
    shares = assigned.select("user_id", "line_count", "segment", inline("mix"))
    sizes = assigned.groupBy("segment").agg(count("*").alias("buyer_count"))
    totals = shares.groupBy("segment", "category").agg(F.sum("share").alias("total"))
    summary = lookup(totals, sizes, "segment").selectExpr(
        "segment", "buyer_count", "category", "total / buyer_count AS mean_share"
    )
    centroids = overwrite_table(summary, output, "segment_summaries")
    # Squared distance is the centroid's squared norm plus a correction per purchased category.
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS length")
    )
    corrections = (
        null_safe_join(shares, centroids, ["segment", "category"], "inner")
        .groupBy("user_id", "line_count", "segment")
        .agg(expr("sum(share * (share - 2 * mean_share)) AS correction"))
    )
    distances = lookup(corrections, squared_norms, "segment").selectExpr(
        "user_id",
        "line_count",
        "segment",
        "greatest(length + correction, 0D) AS distance",
    )
    return overwrite_table(distances, output, "shopper_segments")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of six segments, with the squared distance to its centroid."""
    return write_shopper_segments(InputTables(spark, data_dir), new_scratch_path(spark))
