"""Strict JSON parsing on top of ``from_json``, which is too permissive in two ways.

First, it ignores trailing content and returns partially parsed objects. To detect this, the input
is parsed as ``[text, sentinel]`` and accepted only if the second element is the sentinel: an object
with a random field name that the input cannot forge.

Second, it reads decimals into string fields via a double, which turns ``45.90`` into ``45.9`` and
loses precision on large amounts, and it re-serializes objects and arrays read into string fields.
The few affected rows are parsed again with those values quoted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    concat,
    explode,
    from_json,
    isnotnull,
    lit,
    locate,
    map_keys,
    map_values,
    regexp_replace,
    size,
    split,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{uuid4().hex}"

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_LOSSY_NUMBER_PATTERN = r"\s*+(?:-0|-?\d++[.eE])"
_NEXT_NUMBER_PATTERN = rf'\G((?:{JSON_STRING_PATTERN}|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'
# Safe as a delimiter because valid JSON cannot contain this character unescaped.
SPLIT_MARKER = "\x01"
# Values nested deeper than this are still parsed, but are not preserved verbatim.
_MAX_VERBATIM_DEPTH = 64


def build_nested_json_pattern(max_depth: int) -> str:
    """Build a regex that matches a JSON object or array nested up to ``max_depth`` levels."""
    inner_pattern = (
        f"|{build_nested_json_pattern(max_depth - 1)}" if max_depth > 1 else ""
    )
    return rf'[\[{{](?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN}{inner_pattern})*+[\]}}]'


def _parse_json_object(text: Column, fields: str | None) -> Column:
    """Parse a JSON object into a single-element array, whose element is null for invalid input.

    The element is a struct of ``fields`` (DDL), or a map of strings if ``fields`` is None.
    """
    schema = (
        "map<string, string>"
        if fields is None
        else f"struct<{fields}, {_END_SENTINEL} string>"
    )
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]'))

    def unwrap(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & isnotnull(pair[1][_END_SENTINEL])
        return when(
            is_valid, pair[0] if fields is None else pair[0].dropFields(_END_SENTINEL)
        )

    return transform(
        array(from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)), unwrap
    )


def _quote_numbers(text: Column) -> Column:
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def _quote_nested_values(
    text: Column, key_pattern: str = JSON_STRING_PATTERN
) -> Column:
    """Convert valid objects and arrays under keys matching ``key_pattern`` to JSON strings."""
    prefix = rf"{key_pattern}\s*+:\s*+(?=[\[{{])"
    pattern = rf'\G((?:(?!{prefix}){JSON_STRING_PATTERN}|[^"]++)*+{prefix})({build_nested_json_pattern(_MAX_VERBATIM_DEPTH)})'
    segments = split(
        regexp_replace(text, pattern, f"$1{SPLIT_MARKER}$2{SPLIT_MARKER}"), SPLIT_MARKER
    )

    def quote_segment(segment: Column, index: Column) -> Column:
        quoted = btrim(to_json(array(segment)), lit("[]"))
        should_quote = (index % 2 == 1) & isnotnull(try_parse_json(segment))
        return when(should_quote, quoted).otherwise(segment)

    rejoined = array_join(transform(segments, quote_segment), "")
    has_nesting = text.contains("[") | (locate("{", text, 2) > 0)
    return when(has_nesting & ~text.contains(SPLIT_MARKER), rejoined).otherwise(text)


def _iter_leaf_fields(dtype: DataType, name: str = "") -> Iterator[str]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(field.dataType, field.name)
    else:
        yield from (
            _iter_leaf_fields(dtype.elementType, name)
            if isinstance(dtype, ArrayType)
            else [name]
        )


def _with_parsed_column(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    # The explode blocks predicate pushdown, so downstream filters do not each repeat the parse.
    return rows.select("*", explode(parsed).alias(name))


def with_json_object(
    rows: DataFrame, name: str, text: Column, fields: str
) -> DataFrame:
    """Parse ``text`` into a struct column ``name`` with the DDL schema ``fields``.

    The column is null unless ``text`` is exactly one JSON object. Leaf fields must be declared as
    strings, and non-string JSON values are preserved verbatim in them. A nested field of the wrong
    type becomes null without affecting the others.
    """
    leaf_pattern = '"(?:{})"'.format(
        "|".join(_iter_leaf_fields(StructType.fromDDL(fields)))
    )
    needs_quoting = text.rlike(
        rf":(?:{_LOSSY_NUMBER_PATTERN}|(?=\s*+[\[{{])(?<={leaf_pattern}:|\s:))"
    )
    quoted_json = when(
        needs_quoting, _quote_numbers(_quote_nested_values(text, leaf_pattern))
    ).otherwise(text)
    return _with_parsed_column(rows, name, _parse_json_object(quoted_json, fields))


def with_json_string_fields(
    rows: DataFrame, name: str, text: Column, fields: Sequence[str] | None = None
) -> DataFrame:
    """Like ``with_json_object``, but for flat objects that often contain decimals.

    The column is a struct of the given string fields, or a map of all fields if ``fields`` is None.
    """
    schema = (
        None if fields is None else ", ".join(f"{field} string" for field in fields)
    )

    def may_be_reformatted(field: Column, value: Column) -> Column:
        prefix = concat(lit('"'), field, lit('":'))
        is_verbatim = (
            text.contains(concat(prefix, value, lit(",")))
            | text.contains(concat(prefix, lit('"')))
            | text.endswith(concat(prefix, value, lit("}")))
        )
        is_nested = value.startswith("{") | value.startswith("[")
        # AND does not short-circuit on null; this guard avoids a text scan for every missing field.
        return when(value.isNotNull(), is_nested | (value.contains(".") & ~is_verbatim))

    def reparse_if_lossy(row: Column) -> Column:
        if fields is None:
            keys, values = map_keys(row), map_values(row)
        else:
            keys = lit(list(fields))
            values = array(*(row[field] for field in fields))
        needs_reparse = array_contains(zip_with(keys, values, may_be_reformatted), True)
        reparsed = _parse_json_object(
            _quote_numbers(_quote_nested_values(text)), schema
        )[0]
        return when(needs_reparse, reparsed).otherwise(row)

    return _with_parsed_column(
        rows, name, transform(_parse_json_object(text, schema), reparse_if_lossy)
    )
