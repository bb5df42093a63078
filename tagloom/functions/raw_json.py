"""Split and rebuild valid JSON strings while preserving keys and values verbatim.

An object is represented by its *members*: an array of structs holding the decoded key (``name``),
the raw key with its colon (``label``) and the raw ``value``. For duplicate keys, the last one wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    concat,
    concat_ws,
    expr,
    json_object_keys,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from tagloom.functions.strict_json import (
    SPLIT_MARKER,
    JSON_STRING_PATTERN,
    build_nested_json_pattern,
)

# A regex cannot match arbitrarily nested brackets. Values up to three levels deep match as a
# single token; deeper ones are split into several.
_TOKEN_PATTERN = rf'(?:[^"\[\]{{}},]++|{JSON_STRING_PATTERN}|{build_nested_json_pattern(3)})++|[\[\]{{}},]'


def normalize_json_whitespace(json_str: Column) -> Column:
    """Replace newlines, carriage returns and tabs with spaces, and trim the result."""
    return trim(regexp_replace(json_str, r"[\n\r\t]", " "))


def _split_json_items(json_str: Column) -> Column:
    """Split a single-line JSON object or array on its top-level commas."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        fragment = when((token == ",") & (acc["depth"] == 0), SPLIT_MARKER).otherwise(
            token
        )
        text = concat(acc["text"], fragment).alias("text")
        return struct((acc["depth"] + depth_delta).alias("depth"), text)

    def group_tokens(tokens: Column) -> Column:
        initial = expr("struct(0 AS depth, '' AS text)")
        items = aggregate(
            tokens, initial, append_token, lambda acc: split(acc["text"], SPLIT_MARKER)
        )
        is_deeply_nested = array_contains(tokens, "[") | array_contains(tokens, "{")
        return when(is_deeply_nested, items).otherwise(array_remove(tokens, ","))

    def tokenize(container: Column) -> Column:
        body = trim(substring(container, 2, length(container) - 2))
        return regexp_extract_all(body, lit(_TOKEN_PATTERN), 0)

    return transform(transform(array(json_str), tokenize), group_tokens)[0]


def elements(json_str: Column) -> Column:
    """Return the raw elements of a JSON array, or an empty array for any other input."""
    trimmed = transform(_split_json_items(json_str), lambda item: trim(item))
    return when(json_str.startswith("["), trimmed).otherwise(array())


def parse_members(json_str: Column) -> Column:
    """Parse a JSON object into an array of member structs."""

    def extract_raw_key(item: Column) -> Column:
        raw_key = regexp_extract(item, rf"\A *+{JSON_STRING_PATTERN} *+:", 0)
        return struct(raw_key.alias("label"), item.alias("item"))

    def build_member(keyed_item: Column) -> Column:
        raw_key = keyed_item["label"]
        decoded_key = json_object_keys(concat(lit("{"), raw_key, lit("0}")))[0]
        unquoted_key = substring_index(substring_index(raw_key, '"', 2), '"', -1)
        return struct(
            when(raw_key.contains("\\"), decoded_key)
            .otherwise(unquoted_key)
            .alias("name"),
            raw_key.alias("label"),
            trim(substr(keyed_item["item"], length(raw_key) + 1)).alias("value"),
        )

    return transform(
        transform(_split_json_items(json_str), extract_raw_key), build_member
    )


def deduplicate_members(members: Column) -> Column:
    """Deduplicate members by key, keeping the last occurrence."""

    def keep_last(entries: Column) -> Column:
        reversed_keys = reverse(entries["name"])
        deduped = F.filter(
            entries,
            lambda m, i: array_position(reversed_keys, m["name"]) == size(entries) - i,
        )
        return when(
            size(array_distinct(reversed_keys)) == size(entries), entries
        ).otherwise(deduped)

    return transform(array(members), keep_last)[0]


def get_member_value(members: Column, key: str) -> Column:
    """Return the raw JSON value for ``key``, or null if the key is missing."""
    return try_element_at(F.filter(members, lambda m: m["name"] == key), lit(-1))[
        "value"
    ]


def update_member_value(
    members: Column, key: str, update_fn: Callable[[Column], Column]
) -> Column:
    """Return the members with ``update_fn`` applied to the last value for ``key``."""

    def update_last(entries: Column) -> Column:
        last_index = size(entries) - array_position(reverse(entries["name"]), key)

        def update_if_target(m: Column, index: Column) -> Column:
            is_target = (m["name"] == key) & (index == last_index)
            return when(
                is_target, m.withField("value", update_fn(m["value"]))
            ).otherwise(m)

        return transform(entries, update_if_target)

    # Bind ``members`` once; referencing it in the inner lambda would re-evaluate it per element.
    return transform(array(members), update_last)[0]


def drop_members(members: Column, *keys: str) -> Column:
    """Drop the members with the given keys and return the rest as raw ``"key":value`` strings."""
    remaining = F.filter(members, lambda m: ~m["name"].isin(list(keys)))
    return transform(remaining, lambda m: concat(m["label"], m["value"]))


def member(key: str, value: Column) -> Column:
    """Build a raw ``"key":value`` string, or null if ``value`` is null."""
    return concat(lit(f'"{key}":'), value.cast("string"))


def build_json_object(*raw_members: Column) -> Column:
    """Build a JSON object from raw member strings or arrays of them, skipping nulls."""
    return concat(lit("{"), concat_ws(",", *raw_members), lit("}"))
