"""Split the raw app log into the page, start, err, display, action and dirty topics.

An event with an error is written to ``err`` in full, then routed on without its error section.
Launch events go to ``start``. All other events go to ``page`` without their displays and actions,
which are exploded into separate records that include the event's ``common`` and ``page``.

Records are assembled from fragments of the raw JSON text, so fields added by new app versions
reach consumers and values are never re-serialized. Only ``common.is_new`` may change, and ``seq``
and ``pos`` are added.
"""

from __future__ import annotations

from concurrent.futures import Future
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tagloom.functions import raw_json
from tagloom.functions.values import epoch_ms
from tagloom.plans.ingest.new_visitors import compute_device_first_days, repair_new_flag
from tagloom.session import submit_async
from tagloom.sources import log
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted, filter_rejected
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import read_topics

_OVERVIEW_SCHEMA = (
    "seq bigint, common struct<mid string, uid string, is_new string>, "
    "page struct<page_id string, item string>, display struct<item string>, "
    "action struct<item string>, pos int, ts string, raw string"
)


def _build_topic_record(topic: str, *members: Column) -> Column:
    payload = raw_json.build_json_object(raw_json.member("seq", col("seq")), *members)
    return struct(lit(topic).alias("topic"), payload.alias("value"))


def _build_event_records(event: Column) -> Column:
    """Build an array of ``topic`` and ``value`` records from an event's JSON members."""

    def build_single_record(topic: str, *excluded_fields: str) -> Column:
        return array(
            _build_topic_record(
                topic, raw_json.drop_members(event, "seq", "pos", *excluded_fields)
            )
        )

    def build_element_records(
        topic: str, array_field: str, *context_fields: str
    ) -> Column:
        def build_records(context: Column) -> Column:
            return transform(
                raw_json.elements(raw_json.get_member_value(event, array_field)),
                lambda element, pos: _build_topic_record(
                    topic,
                    raw_json.member("pos", pos),
                    raw_json.member(topic, element),
                    context,
                ),
            )

        context_members = (
            raw_json.member(name, raw_json.get_member_value(event, name))
            for name in context_fields
        )
        records = transform(array(concat_ws(",", *context_members)), build_records)[0]
        return when(array_contains(event["name"], array_field), records).otherwise(
            array()
        )

    def has_section(name: str) -> Column:
        return raw_json.get_member_value(event, name).startswith("{")

    page_view_records = concat(
        build_single_record("page", "err", "displays", "actions"),
        build_element_records("display", "displays", "common", "page", "ts"),
        build_element_records("action", "actions", "common", "page"),
    )
    return concat(
        when(has_section("err"), build_single_record("err")).otherwise(array()),
        when(has_section("start"), build_single_record("start", "err")).otherwise(
            page_view_records
        ),
    )


def _clear_new_flag(event: Column) -> Column:
    def reset_is_new(common: Column) -> Column:
        updated = raw_json.update_member_value(
            raw_json.parse_members(common), "is_new", lambda _: lit('"0"')
        )
        return raw_json.build_json_object(raw_json.drop_members(updated))

    return raw_json.update_member_value(event, "common", reset_is_new)


def event_records() -> Column:
    """Explode each event into ``topic`` and ``value`` rows, using ``seq``, ``value`` and ``wrongly_new``."""

    def repair_event(event: Column) -> Column:
        return when(col("wrongly_new"), _clear_new_flag(event)).otherwise(event)

    # Wrap in a single-element array so each step is evaluated once, however often it is referenced.
    event = transform(
        array(raw_json.parse_members(raw_json.normalize_json_whitespace(col("value")))),
        repair_event,
    )
    return inline(flatten(transform(event, _build_event_records)))


def _split_batch(
    routes: Future[Column], batch: Batch, checked: DataFrame, first_days: DataFrame
) -> None:
    repaired = repair_new_flag(
        filter_accepted(checked).withColumn("claimed", col("is_new")), first_days
    )
    records = repaired.withColumn("wrongly_new", expr("claimed != is_new")).select(
        routes.result()
    )
    dirty_records = filter_rejected(checked).selectExpr(
        "'dirty' AS topic", "to_json(struct(seq, verdict, raw)) AS value"
    )
    batch.route(records.unionByName(dirty_records))


def start_log_split(tables: InputTables, job: Job) -> None:
    """Validate the log, repair the new-visitor flag and write the six topics."""
    messages = tables.stream(LOG_TOPIC).dropna(subset=["value"])
    validated = log.validate_events(messages, "is_new", "value")
    # Re-parsing four fields is cheaper than shuffling the full messages.
    first_days = compute_device_first_days(log.events(messages, "is_new"))
    # The expression is large, so build it once in the background while the first batch is parsed.
    routes = submit_async(tables.spark, event_records)
    job.for_each_update(
        partial(_split_batch, routes), checked=validated, first_days=first_days
    )


def read_log_split(spark: SparkSession, output: str) -> DataFrame:
    """Read all topics as one row per record, with its identifying fields."""
    records = read_topics(spark, output, _OVERVIEW_SCHEMA).withColumn(
        "ts", epoch_ms(col("ts"))
    )
    return records.selectExpr(
        "topic AS route",
        "seq",
        "coalesce(pos, 0) AS pos",
        "common.mid",
        "common.uid",
        "common.is_new",
        "page.page_id",
        "CASE topic WHEN 'display' THEN display.item WHEN 'action' THEN action.item "
        "ELSE page.item END AS item",
        "ts",
        "IF(topic = 'dirty', raw, NULL) AS raw",
    )


def log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log split once and return an overview of all output records."""
    return read_log_split(spark, run_once(start_log_split, spark, data_dir))
