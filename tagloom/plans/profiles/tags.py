"""Maintain one current row of demographic, activity and spending tags per account.

Every tag can be merged incrementally without rereading history: user-declared fields by latest
version, the last visit by max, and counts and spend by sum. Each batch upserts one row per
changed account.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tagloom.functions.demographics import DEFAULT_AS_OF, age, gender_tag
from tagloom.functions.values import money_sum, is_non_empty
from tagloom.operators.joins import stack
from tagloom.plans.labels.demographics import BODY_FIELDS
from tagloom.sources.changes import (
    VERSION_ORDER,
    last_versions,
    parse_multi_table_versions,
    filter_by_table,
    exclude_deletes,
)
from tagloom.sources.log import parse_signed_in_events
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.streaming.incremental import upsert_state
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import deduplicate_stream, share_across_branches
from tagloom.streaming.store import State, Store

_REQUIRED_FIELDS = {
    "user_info": ("gender", "user_level", "birthday"),
    "user_info_sup_msg": BODY_FIELDS,
    "order_info": ("user_id", "total_amount"),
}


def _merge_tags(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(
        F.max("account").alias("account"),
        F.max("body").alias("body"),
        F.max("last_seen_ts").alias("last_seen_ts"),
        expr("coalesce(sum(device_count), 0) AS device_count"),
        expr("coalesce(sum(order_count), 0) AS order_count"),
        money_sum("spend").alias("spend"),
    )


_VERSION_SCHEMA = "ts_ms bigint, seq bigint, op string"
USER_TAGS = Store(
    "user_tags",
    f"uid string, account struct<{_VERSION_SCHEMA}, gender string, user_level string, birthday date>, "
    f"body struct<{_VERSION_SCHEMA}, height string, unit_height string, weight string, "
    "unit_weight string>, last_seen_ts bigint, device_count bigint, order_count bigint, "
    "spend decimal(26,2)",
    merge=_merge_tags,
)

_ORDERS_STATE = State("orders", key="id", merge=last_versions)


def _pack_versions(arrivals: DataFrame, table: str, struct_name: str) -> DataFrame:
    """Pack each of a table's row versions into a struct, nulling the field values for deletes."""
    value_cols = (
        expr(f"IF(op = 'd', NULL, {field}) AS {field}")
        for field in _REQUIRED_FIELDS[table]
    )
    version_struct = struct(*VERSION_ORDER, "op", *value_cols)
    return filter_by_table(arrivals, table).select(
        expr("id AS uid"), version_struct.alias(struct_name)
    )


def _compute_spend_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    user_orders_df = exclude_deletes(orders_df).filter(is_non_empty("user_id"))
    return user_orders_df.selectExpr(
        "user_id AS uid", f"{sign} AS order_count", f"{sign} * total_amount AS spend"
    )


def _upsert_tags(
    batch: Batch, arrivals: DataFrame, visits: DataFrame, new_devices: DataFrame
) -> None:
    order_versions_df = filter_by_table(arrivals, "order_info").select(
        "id", "op", *VERSION_ORDER, *_REQUIRED_FIELDS["order_info"]
    )
    order_changes = upsert_state(batch, _ORDERS_STATE, order_versions_df, ["id"])
    updates_df = stack(
        _pack_versions(arrivals, "user_info", "account"),
        _pack_versions(arrivals, "user_info_sup_msg", "body"),
        visits.groupBy("uid").agg(F.max("ts").alias("last_seen_ts")),
        new_devices.selectExpr("uid", "1 AS device_count"),
        _compute_spend_deltas(order_changes.after, 1),
        _compute_spend_deltas(order_changes.before, -1),
    )
    batch.write(USER_TAGS, _merge_tags(updates_df))


def start_user_tags(tables: InputTables, job: Job) -> None:
    """Keep the tag table in sync with the event log and the CDC stream."""
    visits_df = share_across_branches(parse_signed_in_events(tables.stream(LOG_TOPIC)))
    job.for_each_update(
        _upsert_tags,
        arrivals=parse_multi_table_versions(
            tables.stream(CHANGES_TOPIC), _REQUIRED_FIELDS
        ),
        visits=visits_df.select("uid", "ts"),
        new_devices=deduplicate_stream(visits_df.select("uid", "mid"), ["uid", "mid"]),
    )


def read_user_tags(
    spark: SparkSession, output: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the tags of accounts that exist and have not been deleted."""
    active_df = USER_TAGS.read(spark, output).filter("account.op != 'd'")
    return active_df.select(
        "uid",
        gender_tag(col("account.gender")).alias("gender"),
        "account.user_level",
        age(col("account.birthday"), as_of).alias("age"),
        *(f"body.{field}" for field in BODY_FIELDS),
        "last_seen_ts",
        "device_count",
        "order_count",
        "spend",
    )


def user_tag_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics and return the resulting tag table."""
    return read_user_tags(spark, run_once(start_user_tags, spark, data_dir))
