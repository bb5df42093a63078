"""Inventory the split log's fields to expose schema drift: added, removed or retyped fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from tagloom.functions import raw_json
from tagloom.functions.strict_json import JSON_STRING_PATTERN, with_json_object
from tagloom.operators.joins import stack
from tagloom.plans.ingest.log_split import start_log_split
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import run_once
from tagloom.streaming.store import read_topics

# Typical records nest no deeper than this and take one pass. Deeper nesting needs extra passes.
_LEVELS_PER_PASS = 3

_FIELD_KEY = ("route", "vc", "path", "json_type")
_JSON_TYPE_SQL = """
    CASE left(value, 1) WHEN '"' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
                        WHEN '{' THEN NULL WHEN '[' THEN NULL ELSE 'number' END
"""

# Matches the app version key, written literally or with Unicode escapes.
_VERSION_KEY_PATTERN = r'"(?:v|\\u0076)(?:c|\\u0063)" *+: *+'
_SCALAR_PATTERN = r'(?:(")(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+)'
# Matches the next string or number to mask, capturing the preserved text before it. If the app
# version is an object or array, the rest of the record is preserved too.
_NEXT_SCALAR_PATTERN = rf'\G((?:[^"\d-]++|{_VERSION_KEY_PATTERN}(?:{JSON_STRING_PATTERN}|[-+.\w]++|(?s:.*+))|{JSON_STRING_PATTERN} *+:)*+){_SCALAR_PATTERN}'


def _count_record_shapes(records_df: DataFrame) -> DataFrame:
    """Count records by route and shape, masking strings to "" and numbers to 0.

    The app version is not masked. Relies on the log split writing ``seq`` as a record's first field.
    """
    seq = substring_index(substring_index("value", ",", 1), ":", -1).cast("bigint")
    # One replacement masks both strings and numbers. It leaves a 0 after each string, which is
    # safe to strip later because it never occurs in valid JSON.
    masked_value = regexp_replace("value", _NEXT_SCALAR_PATTERN, r"$1$2$2\0")
    shapes_df = records_df.select("topic", masked_value, seq).toDF(
        "route", "value", "seq"
    )
    counts_df = shapes_df.groupBy("route", "value").agg(
        count("*").alias("value_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return counts_df.withColumn("value", replace("value", lit('""0'), lit('""')))


def _expand_json_children() -> Column:
    """Return the ``path`` and ``value`` of each child of an object or array. Leaves pass through."""
    path, value = col("path"), col("value")

    def make_node(node_path: Column, node_value: Column) -> Column:
        return struct(node_path.alias("path"), node_value.alias("value"))

    def is_payload_field(member: Column) -> Column:
        return path.isNotNull() | ~member["name"].isin("seq", "pos")

    members = F.filter(
        raw_json.deduplicate_members(raw_json.parse_members(value)), is_payload_field
    )
    object_children = transform(
        members, lambda x: make_node(concat_ws(".", path, x["name"]), x["value"])
    )
    array_children = transform(
        raw_json.elements(value), lambda x: make_node(concat(path, lit("[]")), x)
    )
    children = when(value.startswith("{"), object_children).when(
        value.startswith("["), array_children
    )
    return children.otherwise(array(make_node(path, value)))


def _aggregate_field_stats(nodes_df: DataFrame, *extra_keys: str) -> DataFrame:
    return nodes_df.groupBy(*_FIELD_KEY, *extra_keys).agg(
        F.sum("value_count").alias("value_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def read_field_inventory(spark: SparkSession, output: str) -> DataFrame:
    """Count the leaf fields of a log split's records by route, app version, path and JSON type.

    Records that differ only in their values share a shape, so each shape is flattened only once.
    """
    records_df = read_topics(spark, output, "value string", "text").filter(
        "topic != 'dirty'"
    )
    parsed_df = with_json_object(
        _count_record_shapes(records_df),
        "head",
        col("value"),
        "common struct<vc string>",
    )
    nodes_df = parsed_df.selectExpr("*", "head.common.vc", "string(NULL) path").drop(
        "head"
    )
    passthrough_cols = nodes_df.drop("path", "value").columns
    children = _expand_json_children()
    leaf_dfs = []
    while not leaf_dfs or not nodes_df.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = nodes_df.select(*passthrough_cols, inline(children))
        typed_df = nodes_df.filter("value != 'null'").withColumn(
            "json_type", expr(_JSON_TYPE_SQL)
        )
        nested_value = when(isnull("json_type"), col("value"))
        stats_df = materialize(
            _aggregate_field_stats(typed_df.withColumn("value", nested_value), "value")
        )
        leaf_dfs.append(stats_df.filter("value IS NULL"))
        nodes_df = stats_df.filter("value IS NOT NULL")
    return _aggregate_field_stats(stack(*leaf_dfs))


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full log and return the field inventory of the five resulting event topics."""
    return read_field_inventory(spark, run_once(start_log_split, spark, data_dir))
