"""Lookup tables built from the catalog tables.

The ``load_*`` functions materialize their result. A running job therefore keeps the catalog
snapshot it started with, and Spark has size statistics to choose a broadcast or a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.functions.values import is_non_empty
from tagloom.operators.dedupe import get_first_per_key, get_last_per_key
from tagloom.operators.scorecard import Scorecard
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize


def read_skus(tables: InputTables) -> DataFrame:
    """Read the SKUs. Brand and category are omitted because the product's values take precedence."""
    return tables.read("sku_info").selectExpr("id AS sku_id", "sku_name", "spu_id")


def read_products(tables: InputTables) -> DataFrame:
    """Read the products (SPUs) with their category and brand IDs."""
    return tables.read("spu_info").selectExpr(
        "id AS spu_id", "spu_name", "category3_id", "tm_id"
    )


def read_brands(tables: InputTables) -> DataFrame:
    """Read the brands as ``tm_id`` and ``tm_name``."""
    return tables.read("base_trademark").withColumnRenamed("id", "tm_id")


def read_categories(tables: InputTables, level: int) -> DataFrame:
    """Read one category level, renaming columns so that it shares a join key with its child level."""
    renames = {"id": f"category{level}_id", "name": f"category{level}_name"}
    return tables.read(f"base_category{level}").withColumnsRenamed(renames)


def build_category_tree(tables: InputTables) -> DataFrame:
    """Return the IDs and names at all levels for each level-3 category whose ancestors exist."""
    return (
        read_categories(tables, 3)
        .join(read_categories(tables, 2), "category2_id")
        .join(read_categories(tables, 1), "category1_id")
    )


def sku_entries(tables: InputTables) -> DataFrame:
    """Inner-join SKUs to their product and brand."""
    joined = (
        read_skus(tables)
        .join(read_products(tables), "spu_id")
        .join(read_brands(tables), "tm_id")
    )
    return joined.select(
        "sku_id", "sku_name", "spu_id", "spu_name", "category3_id", "tm_id", "tm_name"
    )


def _build_top_category_lookup(tables: InputTables) -> DataFrame:
    return build_category_tree(tables).selectExpr(
        "category3_id", "category2_id", "category1_id", "category1_name AS b1_name"
    )


def load_top_categories(tables: InputTables) -> DataFrame:
    """Materialize a lookup from ``category3_id`` to ancestor IDs and top-level name (``b1_name``)."""
    return materialize(_build_top_category_lookup(tables))


def build_sku_catalog(tables: InputTables) -> DataFrame:
    """Map each ``sku_id`` to its brand, category IDs and top-level category name (``b1_name``)."""
    skus = sku_entries(tables).select("sku_id", "tm_id", "tm_name", "category3_id")
    return skus.join(_build_top_category_lookup(tables), "category3_id", "left")


def load_catalogue(tables: InputTables) -> DataFrame:
    """Materialize the result of ``build_sku_catalog``."""
    return materialize(build_sku_catalog(tables))


def build_term_category_lookup(tables: InputTables) -> DataFrame:
    """Map each search ``term`` (a level-3 category name) to its top-level ``b1_category``.

    If several categories share a name, the one with the highest ID is used.
    """
    named_categories = build_category_tree(tables).filter(
        is_non_empty("category3_name")
    )
    terms = named_categories.selectExpr(
        "category3_name AS term", "category1_name AS b1_category", "category3_id"
    )
    return get_last_per_key(terms, ["term"], ["category3_id"]).drop("category3_id")


def load_interests(tables: InputTables) -> DataFrame:
    """Materialize a lookup from search ``term`` to ``b1_category`` and interest (``search_category``).

    If a top-level category maps to several interests, the one with the lowest ID is used.
    """
    mappings = tables.read("category_compare_dic").withColumnRenamed(
        "category_name", "b1_category"
    )
    interests = get_first_per_key(mappings, ["b1_category"], ["id"]).drop("id")
    return materialize(
        build_term_category_lookup(tables).join(interests, "b1_category", "left")
    )


def load_scorecard(tables: InputTables) -> Scorecard:
    """Load the weights of the age model."""
    return Scorecard.load(tables.read("score_weight"))
