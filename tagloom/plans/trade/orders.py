"""Current snapshots of orders and order lines, and a CDC replica of the order table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.joins import lookup
from tagloom.plans.catalog.lookups import build_sku_catalog
from tagloom.session import run_concurrently
from tagloom.sources.changes import (
    validate_changes,
    get_current_snapshot,
    last_versions,
    exclude_deletes,
)
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.rejects import set_aside
from tagloom.streaming.store import Store

_MIRRORED_FIELDS = (
    "user_id",
    "order_status",
    "payment_way",
    "total_amount",
    "original_total_amount",
    "create_time",
    "province_id",
)
ORDER_TABLE = Store(
    "orders",
    "id string, user_id string, order_status string, payment_way string, "
    "total_amount decimal(16,2), original_total_amount decimal(16,2), create_time bigint, "
    "province_id string, ts_ms bigint, seq bigint, op string",
    merge=last_versions,
)


def orders(tables: InputTables, *fields: str) -> DataFrame:
    """Return ``order_id`` and the requested fields for all current orders, regardless of status."""
    return get_current_snapshot(
        tables.read(CHANGES_TOPIC), "order_info", *fields
    ).withColumnRenamed("id", "order_id")


def order_lines(
    tables: InputTables, order_fields: Sequence[str], detail_fields: Sequence[str] = ()
) -> DataFrame:
    """Inner-join current order details to current orders.

    The result contains ``order_id``, ``sku_id`` and the requested fields.
    """
    details = get_current_snapshot(
        tables.read(CHANGES_TOPIC), "order_detail", "order_id", "sku_id", *detail_fields
    )
    return lookup(
        details.drop("id"), orders(tables, *order_fields), "order_id", "inner"
    )


def build_enriched_lines(
    tables: InputTables, order_fields: Sequence[str], detail_fields: Sequence[str] = ()
) -> DataFrame:
    """Return order lines enriched with brand and categories, which are null for unknown SKUs."""
    lines = order_lines(tables, order_fields, detail_fields)
    return lookup(lines, build_sku_catalog(tables), "sku_id")


def _merge_orders(batch: Batch, changes: DataFrame) -> None:
    validated_changes = materialize(changes)
    run_concurrently(
        batch.spark,
        partial(set_aside, batch, ORDER_TABLE, validated_changes),
        partial(
            batch.write, ORDER_TABLE, last_versions(filter_accepted(validated_changes))
        ),
    )


def start_order_table(tables: InputTables, job: Job) -> None:
    """Merge inserts, updates and deletes into a typed order table, in version order."""
    validated_changes = validate_changes(
        tables.stream(CHANGES_TOPIC), {"order_info": _MIRRORED_FIELDS}
    )
    job.for_each_batch(validated_changes.drop("table_name"), _merge_orders)


def read_order_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the order table, excluding the tombstones that stop deleted orders from reappearing."""
    return exclude_deletes(ORDER_TABLE.read(spark, output)).drop("seq", "op")


def order_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes and return the resulting order table."""
    return read_order_table(spark, run_once(start_order_table, spark, data_dir))
