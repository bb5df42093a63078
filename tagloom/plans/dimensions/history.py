"""Dimension history: stale version filtering, SCD Type 2 periods and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tagloom.operators.dedupe import get_first_per_key, drop_stale_records
from tagloom.operators.joins import lookup
from tagloom.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tagloom.operators.time_joins import asof_join
from tagloom.sources.changes import (
    VERSION_ORDER,
    images,
    exclude_deletes,
    parse_table_versions,
)
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import share_across_branches, get_previous_max
from tagloom.streaming.store import Store

TRACKED_FIELDS = ("name", "user_level", "gender", "phone_num", "email")

NEWER_ACCOUNTS = Store(
    "newer_accounts",
    "seq bigint, uid string, ts_ms bigint, op string, user_level string, phone_num string, "
    "email string",
)


def _write_newer_accounts(batch: Batch, accounts: DataFrame, newest: DataFrame) -> None:
    candidates = lookup(accounts, newest, "uid").filter(
        "before IS NULL OR ts_ms > before"
    )
    batch.write(
        NEWER_ACCOUNTS, drop_stale_records(candidates, ["uid"], ["seq"], "ts_ms")
    )


def start_newer_accounts(tables: InputTables, job: Job) -> None:
    """Emit an account's row image only if it is newer than all those received for that account."""
    accounts = images(
        tables.stream(CHANGES_TOPIC), "user_info", "user_level", "phone_num", "email"
    )
    accounts = share_across_branches(accounts.withColumnRenamed("id", "uid"))
    previous_max_ts = get_previous_max(accounts, ["uid"], "ts_ms")
    job.for_each_update(
        _write_newer_accounts, accounts=accounts, newest=previous_max_ts
    )


def user_newer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account row images that were neither duplicates nor stale on arrival."""
    return NEWER_ACCOUNTS.read(spark, run_once(start_newer_accounts, spark, data_dir))


def build_validity_periods(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collapse row versions into numbered SCD Type 2 periods in which ``fields`` are unchanged.

    A period runs from ``valid_from`` to ``valid_to``, the time of the next field change or delete.
    """
    content = when(col("op") != "d", struct(*fields)).alias("content")
    versions = df.select(
        "id", "op", *VERSION_ORDER, struct(*VERSION_ORDER, content).alias("at")
    )
    with_previous = with_running_aggregates(
        materialize(versions),
        ["id"],
        VERSION_ORDER,
        last=running_max("at", WindowFrame.BEFORE),
    )
    change_points = with_previous.filter(
        "NOT (at.content <=> last.content)"
    ).selectExpr(
        "id", "op", *VERSION_ORDER, "at.content.*", "IF(op = 'd', 0, 1) AS opens"
    )
    periods = with_running_aggregates(
        materialize(change_points),
        ["id"],
        VERSION_ORDER,
        version=running_sum("opens"),
        valid_to=running_min("ts_ms", WindowFrame.AFTER),
    )
    return exclude_deletes(periods).selectExpr(
        "id",
        "CAST(version AS int) AS version",
        *fields,
        "ts_ms AS valid_from",
        "valid_to",
    )


def write_user_history(tables: InputTables, output: str) -> DataFrame:
    """Write the SCD Type 2 history of each account's tracked fields."""
    accounts = parse_table_versions(
        tables.read(CHANGES_TOPIC), "user_info", *TRACKED_FIELDS
    )
    periods = build_validity_periods(accounts, TRACKED_FIELDS).withColumnRenamed(
        "id", "uid"
    )
    return overwrite_table(periods, output, "user_history")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account history to a scratch path and return it."""
    return write_user_history(InputTables(spark, data_dir), new_scratch_path(spark))


def with_fields_as_of(
    df: DataFrame, envelopes: DataFrame, table: str, join_key: str, *fields: str
) -> DataFrame:
    """Add ``fields`` from ``table`` by ``join_key`` as of each ``ts_ms``; null if no row existed."""
    content = when(col("op") != "d", struct(*fields)).alias("content")
    history = parse_table_versions(envelopes, table, *fields).select(
        col("id").alias(join_key),
        "ts_ms",
        struct(*VERSION_ORDER, content).alias("held"),
    )
    joined = asof_join(df, history, join_key, "ts_ms", latest=["held"])
    return joined.select(*df.columns, "held.content.*")


def line_sku_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order detail with its SKU and brand values as of its first capture time."""
    envelopes = InputTables(spark, data_dir).read(CHANGES_TOPIC)
    details = get_first_per_key(
        images(envelopes, "order_detail", "sku_id"), ["id"], VERSION_ORDER
    )
    order_lines = details.selectExpr("id AS detail_id", "sku_id", "ts_ms")
    sku_fields = ("price", "category3_id", "tm_id")
    with_sku = with_fields_as_of(
        order_lines, envelopes, "sku_info", "sku_id", *sku_fields
    )
    with_brand = with_fields_as_of(
        with_sku, envelopes, "base_trademark", "tm_id", "tm_name"
    )
    return with_brand.withColumnRenamed("price", "list_price")
