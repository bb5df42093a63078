"""Catalog lookups, published as tables for downstream applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tagloom.plans.catalog.lookups import build_category_tree, sku_entries
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import new_scratch_path
from tagloom.storage.sinks import overwrite_table


def rename_columns_to_camel_case(df: DataFrame) -> DataFrame:
    """Rename every column from ``snake_case`` to ``lowerCamelCase``."""
    name_parts = (name.split("_") for name in df.columns)
    return df.toDF(
        *(head + "".join(map(str.capitalize, tail)) for head, *tail in name_parts)
    )


def write_sku_catalog(tables: InputTables, output: str) -> DataFrame:
    """Write each SKU with its product and brand, using camelCase column names."""
    return overwrite_table(
        rename_columns_to_camel_case(sku_entries(tables)), output, "sku_catalog"
    )


def write_category_hierarchy(tables: InputTables, output: str) -> DataFrame:
    """Write each level-3 category whose ancestors exist, with all three names and its SKU count."""
    sku_counts = (
        sku_entries(tables).groupBy("category3_id").agg(count("*").alias("sku_count"))
    )
    categories_with_counts = build_category_tree(tables).join(
        sku_counts, "category3_id", "left"
    )
    hierarchy = categories_with_counts.selectExpr(
        "category3_id AS id",
        "category3_name AS b3name",
        "category2_name AS b2name",
        "category1_name AS b1name",
        "coalesce(sku_count, 0) AS sku_count",
    )
    return overwrite_table(hierarchy, output, "category_hierarchy")


def sku_catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SKU catalog to a scratch path and return it."""
    return write_sku_catalog(InputTables(spark, data_dir), new_scratch_path(spark))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened category hierarchy to a scratch path and return it."""
    return write_category_hierarchy(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )
