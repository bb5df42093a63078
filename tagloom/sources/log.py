"""Validation and parsing of the app log's JSON messages.

Parsing dominates the cost of every log job, so callers request the fields they need and the parser
skips the rest. All functions are stateless and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    transform,
    when,
)

from tagloom.functions.strict_json import with_json_object
from tagloom.functions.values import epoch_ms, is_non_empty, whole_number
from tagloom.sources.verdicts import filter_accepted, raw_if_rejected

# Leaf fields are parsed as strings and cast later, because apps quote numbers inconsistently.
COMMON_FIELDS = ("mid", "uid", "sid", "is_new", "os", "ba", "md", "ch", "ar", "vc")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type", "during_time")
LIST_ELEMENTS = {
    "displays": "struct<item string, item_type string, pos_id string>",
    "actions": "struct<action_id string, item string, item_type string, ts string>",
}
SECTION_SCHEMAS = {
    "start": "struct<entry string, loading_time string>",
    "err": "struct<error_code string, msg string>",
    **{name: f"array<{element_type}>" for name, element_type in LIST_ELEMENTS.items()},
}

GUEST_UID = "-1"

_VERDICT_SQL = """
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN message IS NULL THEN 'not_object'
         WHEN common IS NULL THEN 'no_common'
         WHEN common.mid IS NULL THEN 'no_mid'
         WHEN common.os IS NULL THEN 'no_os'
         WHEN ts IS NULL THEN 'no_time'
         ELSE 'ok' END
"""


def _build_message_schema(fields: Collection[str]) -> str:
    selected = {"mid", "os", *fields}
    ddl_parts = []
    for section, section_fields in (("common", COMMON_FIELDS), ("page", PAGE_FIELDS)):
        if field_ddls := [
            f"{field} string" for field in section_fields if field in selected
        ]:
            ddl_parts.append(f"{section} struct<{', '.join(field_ddls)}>")
    ddl_parts += [
        f"{section} {schema}"
        for section, schema in SECTION_SCHEMAS.items()
        if section in selected
    ]
    return ", ".join([*ddl_parts, "ts string"])


def _parse_list_with_fallback(name: str) -> Column:
    """Return an array field, parsing it per element if a non-object element made the first parse fail."""
    raw_elements = from_json("value", f"{name} array<string>")[name]
    parsed_elements = transform(
        raw_elements, lambda element: from_json(element, LIST_ELEMENTS[name])
    )
    return coalesce(name, when(col("value").contains(f'"{name}"'), parsed_elements))


def check_messages(messages: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Validate each message, adding ``ts``, the sections containing ``fields``, and a ``verdict``.

    The verdict is ``ok`` for a valid event; otherwise it names the first failed check.
    """
    parsed = with_json_object(
        messages, "message", col("value"), _build_message_schema(fields)
    )
    array_columns = {
        name: _parse_list_with_fallback(name)
        for name in LIST_ELEMENTS
        if name in fields
    }
    return (
        parsed.select("*", "message.*")
        .withColumns({"ts": epoch_ms(col("ts")), **array_columns})
        .withColumn("verdict", expr(_VERDICT_SQL))
        .drop("message")
    )


def _resolve_field(name: str) -> Column | str:
    if name == "during_time":
        return whole_number(col("page.during_time")).alias(name)
    if name in PAGE_FIELDS:
        return f"page.{name}"
    return f"common.{name}" if name in COMMON_FIELDS else name


def validate_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Validate each message and select ``seq``, ``mid``, ``ts``, ``fields``, ``verdict`` and ``raw``.

    Each field may be a leaf field of ``common`` or ``page``, another section, or a topic column.
    """
    return check_messages(messages, fields).select(
        "seq",
        "common.mid",
        "ts",
        *map(_resolve_field, fields),
        "verdict",
        raw_if_rejected(col("value")),
    )


def events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return valid events: messages with a device id, an OS and a timestamp."""
    return filter_accepted(validate_events(messages, *fields))


def parse_signed_in_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return events with a non-empty ``uid``, including that column."""
    return events(messages, "uid", *fields).filter(is_non_empty("uid"))


def page_views(messages: DataFrame, *fields: str) -> DataFrame:
    """Return page views: all events except app launches."""
    return events(messages, "start", *fields).filter("start IS NULL").drop("start")


def _prefilter_by_word(messages: DataFrame, word: str) -> DataFrame:
    """Before parsing, drop messages that cannot contain the ASCII ``word``, literally or escaped."""
    payload = col("value")
    return messages.filter(payload.contains(word) | payload.contains("\\u00"))


def search_term() -> Column:
    """Return the search term from ``item`` and ``item_type``, or null for non-search events."""
    return expr("IF(item_type = 'keyword', item, NULL)")


def searches(messages: DataFrame, *fields: str) -> DataFrame:
    """Return page views with a non-empty search ``term``."""
    views = page_views(
        _prefilter_by_word(messages, "keyword"), "item", "item_type", *fields
    )
    terms = views.withColumn("term", search_term()).drop("item", "item_type")
    return terms.filter(is_non_empty("term"))


def parse_cart_adds(messages: DataFrame) -> DataFrame:
    """Parse signed-in users' add-to-cart actions into ``uid``, ``sku_id`` and ``ts``.

    Actions without a timestamp fall back to the page view's timestamp.
    """
    views = page_views(
        _prefilter_by_word(messages, "cart_add"), "uid", "actions"
    ).filter(is_non_empty("uid"))
    actions = views.select("uid", "ts", explode("actions").alias("action"))
    return actions.filter("action.action_id = 'cart_add'").select(
        "uid",
        col("action.item").alias("sku_id"),
        coalesce(epoch_ms(col("action.ts")), "ts").alias("ts"),
    )
