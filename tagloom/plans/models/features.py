"""Model features: a bag of categorical *traits* per account, such as a purchased brand."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    pmod,
    substring_index,
    when,
)

from tagloom.functions.clock import epoch_to_local_ms
from tagloom.functions.purchases import price_band, time_slot
from tagloom.functions.values import is_non_empty
from tagloom.operators.joins import null_safe_join, lookup, stack
from tagloom.plans.catalog.lookups import (
    build_category_tree,
    load_catalogue,
    build_term_category_lookup,
)
from tagloom.plans.trade.orders import order_lines
from tagloom.session import run_concurrently
from tagloom.sources.log import parse_signed_in_events
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize

# Traits are hashed into this many buckets, which bounds the distinct tokens of any account.
NUM_TOKEN_BUCKETS = 1 << 16


def traits(**values: Column | str) -> Column:
    """Hash each named value to a token and return them as an array. Null values give null tokens."""
    tokens = (
        when(isnotnull(value), pmod(F.hash(lit(name), value), lit(NUM_TOKEN_BUCKETS)))
        for name, value in values.items()
    )
    return array(*tokens)


def _load_browsed_categories(tables: InputTables) -> DataFrame:
    categories = build_category_tree(tables).selectExpr(
        "'category3_id' AS item_type",
        "category3_id AS item",
        "category1_name AS b1_name",
    )
    search_terms = build_term_category_lookup(tables).selectExpr(
        "'keyword' AS item_type", "term AS item", "b1_category AS b1_name"
    )
    return materialize(stack(categories, search_terms))


def extract_trait_events(tables: InputTables) -> DataFrame:
    """Return one row per signed-in event and per order line, with its ``uid`` and ``traits``.

    ``item`` is the row's sku, category or search term, if any, ``b1_name`` is that item's top-level
    category, and ``bought`` marks order lines. No account field is used.
    """
    catalogue, browsed_categories = run_concurrently(
        tables.spark,
        partial(load_catalogue, tables),
        partial(_load_browsed_categories, tables),
    )
    products = catalogue.selectExpr(
        "'sku_id' AS item_type", "sku_id AS item", "b1_name", "tm_name"
    )
    log_events = parse_signed_in_events(
        tables.read(LOG_TOPIC), "os", "ba", "ch", "item", "item_type"
    )
    enriched_events = null_safe_join(
        log_events, stack(products, browsed_categories), ["item_type", "item"], "left"
    )
    browsing_traits = traits(
        system=substring_index("os", " ", 1),
        maker="ba",
        channel="ch",
        active_at=time_slot(epoch_to_local_ms(col("ts"))),
        looked_at=concat("item_type", lit(":"), "b1_name"),
        looked_at_brand="tm_name",
    )
    lines = order_lines(tables, ["user_id", "create_time"], ["split_total_amount"])
    purchases = lookup(lines.filter(is_non_empty("user_id")), catalogue, "sku_id")
    purchase_traits = traits(
        bought="b1_name",
        bought_brand="tm_name",
        bought_at=time_slot(col("create_time")),
        paid=price_band(col("split_total_amount")),
    )
    event_dfs = (
        enriched_events.withColumns({"traits": browsing_traits, "bought": lit(False)}),
        purchases.withColumns(
            {"traits": purchase_traits, "bought": lit(True)}
        ).withColumnsRenamed({"user_id": "uid", "sku_id": "item"}),
    )
    return stack(
        *(df.select("uid", "traits", "item", "b1_name", "bought") for df in event_dfs)
    )


def with_tokens(users: DataFrame, trait_events: DataFrame) -> DataFrame:
    """Add each account's bag of hashed traits, ``tokens``, from rows of ``uid`` and ``traits``.

    A trait that occurs n times is repeated about log2(n) times, so that frequent traits weigh more
    without dominating. An account without traits gets an empty array.
    """
    occurrences = trait_events.select("uid", explode("traits").alias("token")).dropna()
    token_counts = occurrences.groupBy("uid", "token").count()
    repeated_tokens = expr("array_repeat(token, CAST(log2(count) AS int) + 1)")
    user_tokens = token_counts.groupBy("uid").agg(
        flatten(collect_list(repeated_tokens)).alias("tokens")
    )
    return users.join(user_tokens, "uid", "left").withColumn(
        "tokens", coalesce("tokens", array())
    )
