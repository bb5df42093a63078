"""Product comments enriched with rating names and order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from tagloom.functions.clock import DAY_MS, MINUTE_MS
from tagloom.operators.joins import lookup
from tagloom.operators.time_joins import RangeJoinSpec
from tagloom.sources.changes import images, filter_by_table
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.streaming.incremental import IncrementalTable, new_matches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.matching import MatchedOutput, start_matching
from tagloom.streaming.store import FileSinkOutput, Store

UNKNOWN_RATING = "N/A"

RATED_COMMENTS = FileSinkOutput(
    "rated_comments",
    "seq bigint, id string, user_id string, sku_id string, appraise string, comment_txt string, "
    "dic_name string",
)

_COMMENT_FIELDS = ("order_id", "sku_id", "appraise", "comment_txt")
_ORDER_FIELDS = (
    "user_id",
    "total_amount",
    "original_total_amount",
    "create_time",
    "order_status",
    "payment_way",
    "consignee",
    "trade_body",
    "province_id",
    "operate_time",
)
COMMENT_ORDERS = Store(
    "comment_orders",
    "seq bigint, id string, order_id string, sku_id string, appraise string, comment_txt string, "
    "ts_ms bigint, info_seq bigint, info_id string, info_user_id string, "
    "info_total_amount decimal(16,2), info_original_total_amount decimal(16,2), "
    "info_create_time bigint, info_order_status string, info_payment_way string, "
    "info_consignee string, info_trade_body string, info_province_id string, "
    "info_operate_time string, info_ts_ms bigint",
)


def with_rating_name(comments: DataFrame, rating_lookup: DataFrame) -> DataFrame:
    """Add ``dic_name`` from a lookup table keyed by the MD5 hash of the rating code."""
    keyed_comments = comments.withColumn("row_key", md5("appraise"))
    return (
        lookup(keyed_comments, rating_lookup, "row_key")
        .drop("row_key")
        .fillna(UNKNOWN_RATING, ["dic_name"])
    )


def start_comment_ratings(tables: InputTables, job: Job) -> None:
    """Start a stream that appends each comment with its rating name."""
    comments = images(
        tables.stream(CHANGES_TOPIC),
        "comment_info",
        "user_id",
        "sku_id",
        "appraise",
        "comment_txt",
    )
    job.append(with_rating_name(comments, tables.read("dim_base_dic")), RATED_COMMENTS)


def start_comment_orders(
    tables: InputTables,
    job: Job,
    comment_key: str = "order_id",
    order_key: str = "id",
    before_ms: int = 5 * DAY_MS,
    after_ms: int = 5 * MINUTE_MS,
) -> None:
    """Start an interval join of each comment to the order versions captured in its time range.

    ``comment_key`` and ``order_key`` name the join keys; empty keys never match. Order columns
    are prefixed with ``info_``.
    """
    join_spec = RangeJoinSpec("_on", "ts_ms", "info_ts_ms", -before_ms, after_ms)

    def select_comments(changes: DataFrame) -> DataFrame:
        columns = ("seq", "id", *_COMMENT_FIELDS, "ts_ms")
        return filter_by_table(changes, "comment_info").selectExpr(
            *columns, f"nullif({comment_key}, '') AS _on"
        )

    def select_orders(changes: DataFrame) -> DataFrame:
        prefixed_columns = (
            f"{name} AS info_{name}" for name in ("seq", "id", *_ORDER_FIELDS, "ts_ms")
        )
        return filter_by_table(changes, "order_info").selectExpr(
            *prefixed_columns, f"{order_key} AS _on"
        )

    def find_new_matches(_batch: Batch, changes: IncrementalTable) -> DataFrame:
        return new_matches(
            changes.map(select_comments), changes.map(select_orders), join_spec
        )

    fields_by_table = {
        "comment_info": (*_COMMENT_FIELDS, comment_key),
        "order_info": (*_ORDER_FIELDS, order_key),
    }
    start_matching(
        tables, job, MatchedOutput(COMMENT_ORDERS, fields_by_table, find_new_matches)
    )


def comment_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments with their rating names."""
    return RATED_COMMENTS.read(spark, run_once(start_comment_ratings, spark, data_dir))


def comment_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments joined to order versions from five days before to five minutes after."""
    return COMMENT_ORDERS.read(spark, run_once(start_comment_orders, spark, data_dir))
