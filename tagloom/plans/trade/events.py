"""Business events derived from raw CDC records and deduplicated before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tagloom.sources.changes import parse_multi_table_versions, with_parsed_row
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.streaming.incremental import deduplicate_across_batches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import State, read_topics

REGISTRATION_EVENT = "user_register"

# Event type emitted when an order transitions to each status.
STATUS_EVENTS = {
    "1002": "payment_success",
    "1003": "order_cancel",
    "1005": "order_refund",
    "1006": "refund_success",
}

_MESSAGE_SCHEMA = (
    "id string, seq bigint, ts_ms bigint, user_id string, total_amount decimal(16,2)"
)
_PUBLISHED_EVENTS_STATE = State("events", key="id")


def trade_events(envelopes: DataFrame) -> DataFrame:
    """Extract business events and their ``kind`` from CDC envelopes, without deduplicating."""
    candidates = envelopes.filter(
        "(source.table = 'user_info' AND op = 'c') OR (source.table = 'order_info' AND op = 'u')"
    )
    fields_by_table = {
        "user_info": (),
        "order_info": ("user_id", "total_amount", "order_status"),
    }
    versions = parse_multi_table_versions(candidates, fields_by_table, keep=["before"])
    with_previous = with_parsed_row(
        versions, ["order_status"], name="previous", text="before"
    )
    is_registration = col("table_name") == "user_info"
    event_type = when(is_registration, REGISTRATION_EVENT).when(
        expr("order_status <=> previous.order_status"), None
    )
    for status, event_name in STATUS_EVENTS.items():
        event_type = event_type.when(col("order_status") == status, event_name)
    return with_previous.select(
        event_type.alias("kind"),
        "id",
        "seq",
        "ts_ms",
        when(is_registration, col("id")).otherwise(col("user_id")).alias("user_id"),
        when(~is_registration, col("total_amount")).alias("total_amount"),
    ).dropna(subset=["kind"])


def _publish_new_events(batch: Batch, events: DataFrame) -> None:
    new_events = deduplicate_across_batches(
        batch, _PUBLISHED_EVENTS_STATE, events, ["kind", "id"]
    )
    batch.route(
        new_events.selectExpr(
            "kind AS topic", "to_json(struct(* EXCEPT (kind))) AS value"
        )
    )


def start_trade_events(tables: InputTables, job: Job) -> None:
    """Route registrations, payments, cancellations and refunds to separate topic directories."""
    job.for_each_batch(trade_events(tables.stream(CHANGES_TOPIC)), _publish_new_events)


def read_trade_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events from all of the job's output topics."""
    return read_topics(spark, output, _MESSAGE_SCHEMA).selectExpr(
        "topic AS kind", "* EXCEPT (topic)"
    )


def trade_event_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CDC stream and return all published business events."""
    return read_trade_events(spark, run_once(start_trade_events, spark, data_dir))
