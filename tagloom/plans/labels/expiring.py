"""New-visitor flag repair and deduplication with a state TTL, to bound state size.

State expiry affects the output: a device whose first-visit date has expired may be flagged as new
again, and an order line or account that is resent after its state has expired is emitted again.
``remembered`` indicates whether the row's key was still in state.

All state is in Spark's state store. Change records reach it through ``clocked_changes`` and
``order_pairs``, which need a retention policy like any topic.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
    unix_date,
    unix_millis,
)

from tagloom.functions.clock import DAY_MS, HOUR_MS, SECOND_MS
from tagloom.operators.joins import stack
from tagloom.operators.time_joins import RangeJoinSpec, interval_join
from tagloom.plans.ingest.new_visitors import infer_first_day, compute_new_flag
from tagloom.plans.labels.line_matching import (
    DETAIL_JOIN_STEP,
    JoinChain,
    with_arrival_clocks,
    with_line_version,
)
from tagloom.sources.changes import parse_multi_table_images, filter_by_table
from tagloom.sources.log import events
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.streaming.clocks import TopicClock
from tagloom.streaming.expiry import TtlState, filter_newer_values
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import share_across_branches
from tagloom.streaming.store import Store
from tagloom.streaming.watermarks import interval_join_streams

_BASE_SCHEMA = "key string, seq bigint, ts_ms bigint, remembered boolean"
FLAGGED_EVENTS = Store("visitor_flag", f"{_BASE_SCHEMA}, is_new string")
DEDUPLICATED_LINES = Store("order_line", f"{_BASE_SCHEMA}, partner_seq bigint")
DEDUPLICATED_ACCOUNTS = Store("account", _BASE_SCHEMA)

_REQUIRED_FIELDS = {
    "order_info": ["create_time"],
    "order_detail": ["order_id"],
    "user_info": [],
}
_DETAIL_KEYS = {"order_id": "order_id", "detail_seq": "seq", "order_detail_id": "id"}
_CLOCKED_LINE_CHAIN = with_arrival_clocks(
    JoinChain(["create_time"], [replace(DETAIL_JOIN_STEP, columns=_DETAIL_KEYS)])
)


def _build_first_day_candidates(log_events: DataFrame) -> DataFrame:
    return log_events.withColumns(
        {
            "key": col("mid"),
            "clock_ms": unix_millis("arrived_at"),
            "offer": unix_date(infer_first_day()).cast("bigint"),
        }
    ).drop("mid", "arrived_at")


def _repair_flags(batch: Batch, recalled: DataFrame) -> None:
    repaired = recalled.withColumns(
        {
            "is_new": compute_new_flag(date_from_unix_date(col("settled").cast("int"))),
            "ts_ms": col("ts"),
            "remembered": expr("held IS NOT NULL OR seq > first_seq"),
        }
    )
    batch.write(FLAGGED_EVENTS, repaired)


def _write_newer_rows(
    store: Store, order: list[str], batch: Batch, recalled: DataFrame
) -> None:
    batch.write(
        store,
        filter_newer_values(recalled, order).withColumn(
            "remembered", isnotnull("held")
        ),
    )


def _build_line_candidates(images: DataFrame, horizon_ms: int | None) -> DataFrame:
    """Join orders to their details in a stream of row images that carry ``clock_ms``."""
    (step,) = _CLOCKED_LINE_CHAIN.hops
    join_inputs = _CLOCKED_LINE_CHAIN.orders(images), step.side(images)
    if horizon_ms is None:
        pairs = interval_join(*join_inputs, step.match)
    else:
        arrival_spec = RangeJoinSpec.within(
            step.key, "clock_ms", "detail_clock_ms", horizon_ms
        )
        in_capture_window = expr("change_ms - matched_ms").between(
            -step.before, step.after
        )
        pairs = interval_join_streams(*join_inputs, arrival_spec, allowance=0).filter(
            in_capture_window
        )
    return with_line_version(pairs).selectExpr(
        "order_detail_id AS key",
        "later_seq AS seq",
        "earlier_seq AS partner_seq",
        "ts_ms",
        "placed_ms AS offer",
        "greatest(clock_ms, detail_clock_ms) AS clock_ms",
    )


def start_expiring_labels(
    tables: InputTables,
    job: Job,
    flag_ttl_ms: int = 10 * SECOND_MS,
    line_ttl_ms: int = HOUR_MS,
    account_ttl_ms: int = DAY_MS,
    match_horizon_ms: int | None = None,
) -> None:
    """Repair new-visitor flags and deduplicate order lines and accounts, using state with a TTL.

    TTLs use broker time for the log and the maximum capture time so far for the change stream.
    Orders and details stay in join state indefinitely, or for ``match_horizon_ms`` if it is set.
    """
    candidates = share_across_branches(
        _build_first_day_candidates(
            events(tables.stream(LOG_TOPIC), "is_new", "arrived_at")
        )
    )
    TtlState(flag_ttl_ms, keeps_greatest=False).start(
        job.stage("log"), candidates, _repair_flags
    )

    changes = parse_multi_table_images(tables.stream(CHANGES_TOPIC), _REQUIRED_FIELDS)
    clocked_store = Store(
        "clocked_changes", f"{changes.schema.toNullable().toDDL()}, clock_ms bigint"
    )
    TopicClock().start(
        job.stage("clock"),
        changes,
        "ts_ms",
        lambda batch, df: batch.write(clocked_store, df),
    )
    job.catch_up()

    images = clocked_store.stream(tables.spark, job.output)
    accounts = filter_by_table(images, "user_info").selectExpr(
        "id AS key", "seq", "ts_ms", "ts_ms AS offer", "clock_ms"
    )
    TtlState(account_ttl_ms, keeps_greatest=True).start(
        job.stage("accounts"),
        accounts,
        partial(_write_newer_rows, DEDUPLICATED_ACCOUNTS, ["seq"]),
    )
    lines = job.hand_on("order_pairs", _build_line_candidates(images, match_horizon_ms))
    TtlState(line_ttl_ms, keeps_greatest=True).start(
        job.stage("lines"),
        lines,
        partial(_write_newer_rows, DEDUPLICATED_LINES, ["seq", "partner_seq"]),
    )


def read_expiring_labels(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of all three outputs, with ``kind`` identifying each row's source."""
    return stack(
        *(
            store.read(spark, output).select(lit(store.name).alias("kind"), "*")
            for store in (FLAGGED_EVENTS, DEDUPLICATED_LINES, DEDUPLICATED_ACCOUNTS)
        )
    )


def labels_with_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired events and deduplicated lines and accounts (TTLs of 10 s, 1 h and 1 day)."""
    return read_expiring_labels(spark, run_once(start_expiring_labels, spark, data_dir))
