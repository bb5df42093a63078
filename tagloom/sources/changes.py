"""Validation and parsing of the CDC stream, which carries all tables' envelopes in one topic.

A *change* is an envelope from the shop database with a table, an operation and a capture time.
An *image* is an insert, update or snapshot read with a parseable row; a *version* is an image or a
delete. Versions are ordered by capture time, then arrival order, so late data sorts correctly.
Except for ``get_current_snapshot``, all functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, to_json, when

from tagloom.functions import values
from tagloom.functions.strict_json import with_json_string_fields
from tagloom.operators.dedupe import get_last_per_key
from tagloom.sources.verdicts import filter_accepted, raw_if_rejected

DATABASE_KEY = "spark.tagloom.database"
DEFAULT_DATABASE = "shop"

VERSION_ORDER = ("ts_ms", "seq")

# Parsers for non-string fields. A field name has the same type in every table that uses it.
FIELD_PARSERS = {
    "birthday": values.epoch_date,
    "create_time": values.epoch_ms,
    "create_ts": values.epoch_ms,
    "sku_num": values.whole_number,
    "price": values.money,
    "total_amount": values.money,
    "original_total_amount": values.money,
    "order_price": values.money,
    "split_total_amount": values.money,
    "split_activity_amount": values.money,
    "split_coupon_amount": values.money,
}

# The fields to read from each table. ``id`` and ``seq`` are always included.
FieldsByTable = Mapping[str, Sequence[str]]

_HAS_VALID_OP = "op IN ('c', 'u', 'd', 'r')"
_HAS_VALID_TS = f"ts_ms BETWEEN 0 AND {values.MAX_EPOCH_MS}"
_ROW_JSON = "IF(op = 'd', before, after)"
_ROW_ID = "IF(source.table = 'user_info_sup_msg', row['uid'], row['id'])"


def get_shop_database(envelopes: DataFrame) -> str:
    """Return the configured shop database name. The topic may also carry other databases."""
    return envelopes.sparkSession.conf.get(DATABASE_KEY, DEFAULT_DATABASE)


def _is_from_shop_database(envelopes: DataFrame) -> Column:
    return (col("source.db") == get_shop_database(envelopes)) & expr(
        "source.table IS NOT NULL"
    )


def row_changes(envelopes: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Return row-level change events from the shop database, optionally limited to ``tables``."""
    shop_changes = envelopes.filter(
        _is_from_shop_database(envelopes) & expr(_HAS_VALID_OP)
    )
    return (
        shop_changes
        if tables is None
        else shop_changes.filter(col("source.table").isin(*tables))
    )


def changes(envelopes: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Return unparsed row changes that have a valid capture time, adding ``table_name``."""
    timestamped = row_changes(envelopes, tables).filter(_HAS_VALID_TS)
    return timestamped.withColumn("table_name", col("source.table"))


def with_parsed_row(
    envelopes: DataFrame,
    fields: Iterable[str] | None,
    name: str = "row",
    text: str = _ROW_JSON,
) -> DataFrame:
    """Add the changed row as a struct of string fields, or a map of all fields if ``fields`` is None.

    By default the row is parsed from ``after``, or from ``before`` for a delete.
    """
    field_names = (
        None if fields is None else list(dict.fromkeys(["id", "uid", *fields]))
    )
    return with_json_string_fields(envelopes, name, expr(text), field_names)


def typed_field(field: str, row: str = "row") -> Column:
    """Return a field of a parsed row, converted with its ``FIELD_PARSERS`` entry if it has one."""
    raw_value = expr(f"{row}.{field}")
    return (
        FIELD_PARSERS[field](raw_value).alias(field)
        if field in FIELD_PARSERS
        else raw_value
    )


def check_envelopes(
    envelopes: DataFrame, fields: Iterable[str] | None = ()
) -> DataFrame:
    """Validate each envelope, adding the parsed ``row``, its ``id`` and a ``verdict``.

    The verdict is ``ok`` for a valid version; otherwise it names the first failed check.
    """
    verdict = (
        when(expr(f"({_HAS_VALID_OP}) IS NOT TRUE"), "no_op")
        .when(~_is_from_shop_database(envelopes).eqNullSafe(True), "foreign")
        .when(expr(f"({_HAS_VALID_TS}) IS NOT TRUE"), "no_time")
        .when(isnull("row"), "not_object")
        .when(~values.is_non_empty("id"), "no_id")
        .otherwise("ok")
    )
    parsed = with_parsed_row(envelopes, fields).withColumn("id", expr(_ROW_ID))
    return parsed.withColumn("verdict", verdict)


def validate_changes(
    envelopes: DataFrame, fields_by_table: FieldsByTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate the row changes of the given tables in a single pass.

    The output has ``seq``, ``table_name``, ``op``, ``ts_ms``, ``id``, the requested fields of all
    tables, the envelope columns in ``keep`` and ``verdict``. ``raw`` holds a rejected envelope as JSON.
    """
    requested_fields = dict.fromkeys(
        field for table_fields in fields_by_table.values() for field in table_fields
    )
    fields = [field for field in requested_fields if field not in ("id", "seq")]
    return check_envelopes(row_changes(envelopes, fields_by_table), fields).select(
        "seq",
        expr("source.table AS table_name"),
        "op",
        "ts_ms",
        "id",
        *map(typed_field, fields),
        *keep,
        "verdict",
        raw_if_rejected(to_json(struct(*envelopes.columns))),
    )


def exclude_deletes(rows: DataFrame) -> DataFrame:
    """Filter out delete events."""
    return rows.filter("op != 'd'")


def filter_by_table(rows: DataFrame, table: str) -> DataFrame:
    """Filter multi-table versions to a single table."""
    return rows.filter(col("table_name") == table)


def parse_multi_table_versions(
    envelopes: DataFrame, fields_by_table: FieldsByTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the versions of multiple tables, identified by ``table_name``."""
    # Spark does not prune nested fields across the parse, so drop the unused ones first.
    pruned = envelopes.withColumn("source", struct("source.db", "source.table"))
    return filter_accepted(validate_changes(pruned, fields_by_table, keep))


def parse_multi_table_images(
    envelopes: DataFrame, fields_by_table: FieldsByTable
) -> DataFrame:
    """Parse the images of multiple tables. Deletes are excluded, so ``before`` need not be read."""
    null_string = lit(None).cast("string")
    return parse_multi_table_versions(
        exclude_deletes(envelopes).withColumn("before", null_string), fields_by_table
    )


def parse_table_versions(envelopes: DataFrame, table: str, *fields: str) -> DataFrame:
    """Parse a table's images and deletes into ``seq``, ``op``, ``ts_ms``, ``id`` and ``fields``."""
    return parse_multi_table_versions(envelopes, {table: fields}).drop("table_name")


def images(envelopes: DataFrame, table: str, *fields: str) -> DataFrame:
    """Parse a table's images, keeping updates and redelivered duplicates as separate rows."""
    return parse_multi_table_images(envelopes, {table: fields}).drop("table_name")


def last_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version per id. Deletes are kept so that a late image cannot undo them."""
    return get_last_per_key(rows, ["id"], VERSION_ORDER)


def get_current_snapshot(envelopes: DataFrame, table: str, *fields: str) -> DataFrame:
    """Return ``id`` and ``fields`` for the table's current rows, after applying all changes."""
    return exclude_deletes(
        last_versions(parse_table_versions(envelopes, table, *fields))
    ).select("id", *fields)
