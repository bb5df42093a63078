"""Sales reports by SKU, province and category."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
)

from tagloom.functions.clock import HOUR_MS, floor_to_window, window_columns
from tagloom.functions.values import MONEY_TOTAL_TYPE, money_sum
from tagloom.operators.joins import lookup, stack
from tagloom.plans.catalog import lookups
from tagloom.plans.trade.orders import build_enriched_lines, orders
from tagloom.session import run_concurrently
from tagloom.sources.changes import (
    VERSION_ORDER,
    FieldsByTable,
    get_current_snapshot,
    last_versions,
    parse_multi_table_versions,
    filter_by_table,
    exclude_deletes,
)
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.scratch import materialize
from tagloom.storage.sinks import read_latest_version, publish_version
from tagloom.streaming.incremental import StateChange, lookup_history
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import State, Store
from tagloom.streaming.totals import WINDOW_KEYS, AdditiveReport

_SKU_AMOUNTS = {
    "original_amount": "order_price * sku_num",
    "activity_reduce_amount": "split_activity_amount",
    "coupon_reduce_amount": "split_coupon_amount",
    "order_amount": "split_total_amount",
}
_SKU_FIELDS = {
    "order_info": ("create_time",),
    "order_detail": (
        "order_id",
        "sku_id",
        "sku_num",
        "order_price",
        "split_activity_amount",
        "split_coupon_amount",
        "split_total_amount",
    ),
}
SKU_SALES = AdditiveReport(
    "sku_sales",
    {**WINDOW_KEYS, "sku_id": "string"},
    {"line_count": "bigint", **dict.fromkeys(_SKU_AMOUNTS, MONEY_TOTAL_TYPE)},
)
_SKU_DESCRIPTIONS = "sku_descriptions"

_PROVINCE_FIELDS = {
    "order_info": ("create_time", "province_id"),
    "order_detail": ("order_id", "split_total_amount"),
    "base_province": ("name",),
}
PROVINCE_SALES = AdditiveReport(
    "province_sales",
    {**WINDOW_KEYS, "province_id": "string"},
    {"order_count": "bigint", "order_amount": MONEY_TOTAL_TYPE},
)
PROVINCES = Store(
    "provinces",
    "id string, op string, ts_ms bigint, seq bigint, name string",
    merge=last_versions,
)

_VERSION_STATES = {
    "order_info": State("orders", key="id", merge=last_versions),
    "order_detail": State("details", key="id", merge=last_versions),
    "base_province": PROVINCES,
}
# Secondary index of every detail that ever referenced an order, used to fetch its details by ID.
_DETAILS_BY_ORDER_STATE = State(
    "details_by_order", key="order_id", merge=lambda df: df.distinct()
)


def _join_dated_lines(
    order_versions: DataFrame, detail_versions: DataFrame
) -> DataFrame:
    cdc_columns = ("op", *VERSION_ORDER)
    dated_orders = (
        exclude_deletes(order_versions)
        .dropna(subset=["create_time"])
        .drop(*cdc_columns)
    )
    details = exclude_deletes(detail_versions).drop("id", *cdc_columns)
    return lookup(
        details, dated_orders.withColumnRenamed("id", "order_id"), "order_id", "inner"
    )


def _compute_line_revision(
    batch: Batch, new_orders: DataFrame, new_details: DataFrame
) -> StateChange:
    """Return all lines of the affected orders, before and after applying the batch.

    An order is affected if it changes, or if a detail that currently or previously referenced it
    changes.
    """
    if batch.id == 0:
        lines = _join_dated_lines(new_orders, new_details)
        return StateChange(lines.limit(0), lines)

    def load_previous_versions(table: str, keys: DataFrame) -> DataFrame:
        return materialize(
            last_versions(lookup_history(batch, _VERSION_STATES[table], keys, ["id"]))
        )

    replaced_details = load_previous_versions("order_detail", new_details)
    referenced_order_ids = (
        stack(replaced_details, new_details).selectExpr("order_id AS id").dropna()
    )
    affected_order_ids = stack(referenced_order_ids, new_orders.select("id"))
    detail_ids = lookup_history(
        batch,
        _DETAILS_BY_ORDER_STATE,
        affected_order_ids.toDF("order_id"),
        ["order_id"],
    )
    old_orders, old_details = run_concurrently(
        batch.spark,
        lambda: load_previous_versions("order_info", affected_order_ids),
        lambda: load_previous_versions(
            "order_detail", stack(materialize(detail_ids), replaced_details)
        ),
    )
    return StateChange(
        _join_dated_lines(old_orders, old_details),
        _join_dated_lines(
            last_versions(stack(old_orders, new_orders)),
            last_versions(stack(old_details, new_details)),
        ),
    )


def _start_line_report(
    tables: InputTables,
    job: Job,
    fields_by_table: FieldsByTable,
    report: AdditiveReport,
    compute_measures: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally maintain a report to which each order contributes independently."""

    def process_batch(batch: Batch, changes: DataFrame) -> None:
        versions = materialize(changes)

        def write_state(table: str) -> DataFrame:
            table_versions = filter_by_table(versions, table).select(
                "id", "op", *VERSION_ORDER, *fields_by_table[table]
            )
            return batch.write(_VERSION_STATES[table], last_versions(table_versions))

        index_entries = (
            filter_by_table(versions, "order_detail").select("order_id", "id").dropna()
        )
        write_index = partial(
            batch.write, _DETAILS_BY_ORDER_STATE, index_entries.distinct()
        )
        _, *written = run_concurrently(
            batch.spark,
            write_index,
            *(partial(write_state, table) for table in fields_by_table),
        )
        new_versions = dict(zip(fields_by_table, written, strict=True))
        line_revision = _compute_line_revision(
            batch, new_versions["order_info"], new_versions["order_detail"]
        )
        report.correct(batch, *map(compute_measures, line_revision))

    job.for_each_batch(
        parse_multi_table_versions(tables.stream(CHANGES_TOPIC), fields_by_table),
        process_batch,
    )


def _build_order_window_columns(window_ms: int) -> list[Column]:
    return window_columns(floor_to_window(col("create_time"), window_ms), window_ms)


def _build_sku_descriptions(tables: InputTables) -> DataFrame:
    """Left-join each SKU to its product, brand and categories."""
    descriptions = (
        lookups.read_skus(tables)
        .join(lookups.read_products(tables), "spu_id", "left")
        .join(lookups.read_brands(tables), "tm_id", "left")
    )
    for level in (3, 2, 1):
        descriptions = descriptions.join(
            lookups.read_categories(tables, level), f"category{level}_id", "left"
        )
    return descriptions


def start_sku_sales(tables: InputTables, job: Job, window_ms: int = HOUR_MS) -> None:
    """Maintain gross amount, discounts and charged amount per SKU and order-time window."""

    def compute_measures(lines: DataFrame) -> DataFrame:
        amounts = (
            expr(expression).alias(name) for name, expression in _SKU_AMOUNTS.items()
        )
        return lines.dropna(subset=["sku_id"]).select(
            *_build_order_window_columns(window_ms),
            "sku_id",
            expr("1 AS line_count"),
            *amounts,
        )

    _start_line_report(tables, job, _SKU_FIELDS, SKU_SALES, compute_measures)
    publish_version(_build_sku_descriptions(tables), job.output, _SKU_DESCRIPTIONS)


def read_sku_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the SKU report, enriched with the catalog snapshot from the job's latest start."""
    descriptions = read_latest_version(spark, output, _SKU_DESCRIPTIONS)
    return lookup(SKU_SALES.read(spark, output), descriptions, "sku_id").selectExpr(
        *WINDOW_KEYS,
        "sku_id",
        "sku_name",
        "spu_id",
        "spu_name",
        "tm_id AS trademark_id",
        "tm_name AS trademark_name",
        *(
            f"category{level}_{suffix}"
            for level in (1, 2, 3)
            for suffix in ("id", "name")
        ),
        *_SKU_AMOUNTS,
    )


def start_province_sales(
    tables: InputTables, job: Job, window_ms: int = HOUR_MS
) -> None:
    """Maintain distinct order count and charged amount per province and order-time window."""

    def compute_measures(lines: DataFrame) -> DataFrame:
        order_totals = lines.groupBy("order_id", "create_time", "province_id").agg(
            F.sum("split_total_amount").alias("order_amount")
        )
        return order_totals.select(
            "*", *_build_order_window_columns(window_ms), expr("1 AS order_count")
        )

    _start_line_report(tables, job, _PROVINCE_FIELDS, PROVINCE_SALES, compute_measures)


def _with_province_name(df: DataFrame, provinces: DataFrame) -> DataFrame:
    province_names = provinces.selectExpr("id AS province_id", "name AS province_name")
    return lookup(df, province_names, "province_id").fillna("", ["province_name"])


def read_province_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the province report, enriched with each province's current name."""
    provinces = exclude_deletes(PROVINCES.read(spark, output))
    enriched = _with_province_name(PROVINCE_SALES.read(spark, output), provinces)
    return enriched.select(
        *PROVINCE_SALES.keys, "province_name", *PROVINCE_SALES.measures
    )


def sku_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all changes and return the hourly SKU report."""
    return read_sku_sales(spark, run_once(start_sku_sales, spark, data_dir))


def province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all changes and return the hourly province report."""
    return read_province_sales(spark, run_once(start_province_sales, spark, data_dir))


def province_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current order amounts by province name, grouping unknown provinces under ''."""
    tables = InputTables(spark, data_dir)
    province_totals = (
        orders(tables, "province_id", "total_amount")
        .groupBy("province_id")
        .agg(F.sum("total_amount").alias("amount"))
    )
    enriched = _with_province_name(
        province_totals,
        get_current_snapshot(tables.read(CHANGES_TOPIC), "base_province", "name"),
    )
    return enriched.groupBy("province_name").agg(
        money_sum("amount").alias("order_amount")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, orders, buyers and sales by category; ``depth`` 0 is the grand total."""
    levels = ["category1_id", "category2_id", "category3_id"]
    lines = build_enriched_lines(
        InputTables(spark, data_dir), ["user_id"], ["split_total_amount"]
    )
    normalized_lines = lines.withColumn(
        "category3_id", expr("IF(category1_id IS NULL, NULL, category3_id)")
    )
    totals = normalized_lines.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        expr("count(DISTINCT nullif(user_id, '')) AS buyer_count"),
        money_sum("split_total_amount").alias("order_amount"),
    )
    return totals.select(
        "depth", *levels, "line_count", "order_count", "buyer_count", "order_amount"
    )
