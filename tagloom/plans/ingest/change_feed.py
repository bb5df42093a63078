"""JSON feeds of CDC envelopes, for a whole database or for one table starting from a snapshot.

While a snapshot is being read, the log advances from a low watermark to a high watermark. Changes
up to the low watermark are in the snapshot; those between the two may or may not be. Applying the
latter to the snapshot gives the exact table state at the high watermark, and the feed continues
from there (Andreakis and Papapanagiotou 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform_values,
    when,
)

from tagloom.functions.values import money
from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import anti_join, lookup
from tagloom.sources.changes import (
    FIELD_PARSERS,
    check_envelopes,
    exclude_deletes,
    get_shop_database,
    with_parsed_row,
)
from tagloom.sources.positions import LogPosition, log_position
from tagloom.sources.tables import CHANGES_TOPIC, SCHEMAS, InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import FileSinkOutput, State, read_topics

CHANGE_TOPIC = FileSinkOutput(CHANGES_TOPIC, SCHEMAS[CHANGES_TOPIC], "json")

NOTICE_TOPIC = "schema_notices"
UNPOSITIONED_TOPIC = "unplaced_changes"

_SNAPSHOT_BATCH_ID = -1
_COMPACTED_CHANGES_STATE = State("folded_changes")
_MONEY_FIELDS = [field for field, parser in FIELD_PARSERS.items() if parser is money]


def start_change_ingest(
    tables: InputTables,
    job: Job,
    database: str | None = None,
    table_pattern: str | None = None,
) -> None:
    """Forward one database's row changes, unmodified, to the JSON topic that downstream jobs read.

    ``table_pattern`` is a regex that must match the full table name. By default, all tables match.
    """
    envelopes = tables.stream(CHANGES_TOPIC)
    condition = (
        col("source.db") == (database or get_shop_database(envelopes))
    ) & isnotnull("op")
    if table_pattern is not None:
        condition &= col("source.table").rlike(rf"\A(?:{table_pattern})\z")
    job.append(envelopes.filter(condition), CHANGE_TOPIC)


def read_change_topic(spark: SparkSession, output: str) -> DataFrame:
    """Read the forwarded topic as one flattened row per message."""
    return CHANGE_TOPIC.read(spark, output).selectExpr(
        "seq",
        "op",
        "source.table AS table_name",
        "source.ts_ms AS source_ts_ms",
        "source.file AS source_file",
        "source.pos AS source_pos",
        "before AS row_before",
        "after AS row_after",
        "ts_ms",
    )


def change_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all row changes of the shop's database and return the forwarded messages."""
    return read_change_topic(spark, run_once(start_change_ingest, spark, data_dir))


def _to_json_with_decimal_strings(row_col: str) -> Column:
    """Serialize a row map to JSON, formatting monetary amounts as strings with two decimals."""

    def format_value(field: Column, value: Column) -> Column:
        return when(field.isin(_MONEY_FIELDS), money(value).cast("string")).otherwise(
            value
        )

    return to_json(transform_values(row_col, format_value))


def _read_snapshot_rows(tables: InputTables, table: str) -> DataFrame:
    """Read a table as ``id`` (its first column) and ``after`` (the row as JSON)."""
    df = tables.read(table)
    string_cols = [col(name).cast("string") for name in df.columns]
    row_map = map_from_arrays(lit(df.columns), array(*string_cols))
    keyed_rows = df.select(string_cols[0], row_map).toDF("id", "row")
    return keyed_rows.select("id", _to_json_with_decimal_strings("row").alias("after"))


def _build_snapshot_messages(df: DataFrame, table: str) -> DataFrame:
    source_fields = {
        "db": get_shop_database(df),
        "table": table,
        "ts_ms": 0,
        "snapshot": "true",
    }
    position_cols = ["position.*"] if "position" in df.columns else []
    source = struct(
        *(lit(value).alias(name) for name, value in source_fields.items()),
        *position_cols,
    )
    envelope = struct(lit("r").alias("op"), "after", source.alias("source"))
    return df.select(lit(table).alias("topic"), to_json(envelope).alias("value"))


def _filter_table_changes(envelopes: DataFrame, table: str) -> DataFrame:
    """Return a table's schema notices and valid inserts, updates and deletes, with ``position``."""
    table_envelopes = envelopes.filter(
        (col("source.db") == get_shop_database(envelopes))
        & (col("source.table") == table)
    )
    valid_envelopes = check_envelopes(
        table_envelopes.filter("op IS DISTINCT FROM 'r'")
    ).filter("op IS NULL OR verdict = 'ok'")
    is_notice = isnull("op")
    for image_col in ("before", "after"):
        parsed = with_parsed_row(
            valid_envelopes, None, name=f"{image_col}_row", text=image_col
        )
        formatted = when(is_notice, col(image_col)).otherwise(
            _to_json_with_decimal_strings(f"{image_col}_row")
        )
        valid_envelopes = parsed.withColumn(image_col, formatted)
    return valid_envelopes.select(
        when(is_notice, NOTICE_TOPIC).otherwise(table).alias("topic"),
        to_json(struct(*envelopes.columns)).alias("value"),
        "id",
        "op",
        "after",
        log_position().alias("position"),
    )


def _get_latest_changes_between(
    tables: InputTables, table: str, low: LogPosition, high: LogPosition
) -> DataFrame:
    """Return the latest change per ``id`` in the log position range ``(low, high]``."""
    in_range = (col("position") > low.column()) & (col("position") <= high.column())
    changes = _filter_table_changes(tables.read(CHANGES_TOPIC), table).filter(
        in_range & isnotnull("op")
    )
    return get_last_per_key(
        changes.select("id", "op", "after", "position"), ["id"], ["position"]
    )


def _write_initial_snapshot(
    tables: InputTables, job: Job, table: str, low: LogPosition, high: LogPosition
) -> DataFrame:
    """Write the table as of the high watermark, on the first run only.

    Return the last log position the snapshot includes (``covered``) for each changed ``id``.
    """
    if high < low:
        raise ValueError("the high mark lies before the low mark")
    is_first_run = not job.has_run(tables.spark)
    if is_first_run and high > low:
        reached_high_mark = log_position() >= high._replace(row=0).column()
        if tables.read(CHANGES_TOPIC).filter(reached_high_mark).isEmpty():
            raise ValueError("the change topic has not reached the high mark yet")
    latest_changes = _get_latest_changes_between(tables, table, low, high)
    compacted = _COMPACTED_CHANGES_STATE.append(
        f"{job.checkpoint}/state", 0, latest_changes
    )
    if is_first_run:
        snapshot_rows = _read_snapshot_rows(tables, table).withColumn(
            "position", low.column()
        )
        snapshot_rows = anti_join(snapshot_rows, compacted, ["id"]).unionByName(
            exclude_deletes(compacted).drop("op")
        )
        Batch(tables.spark, job, _SNAPSHOT_BATCH_ID).route(
            _build_snapshot_messages(snapshot_rows, table)
        )
    return compacted.selectExpr("id", "position AS covered")


def start_table_feed(
    tables: InputTables,
    job: Job,
    table: str,
    snapshot: bool = True,
    low_mark: str | None = None,
    high_mark: str | None = None,
) -> None:
    """Write one table's change feed: an optional initial snapshot, then subsequent changes.

    Monetary amounts are written as strings. Schema notices are routed to a separate topic.

    The watermarks, FILE:POS[:ROW], are the last log positions before and after the snapshot was
    read. When given, changes already reflected in a row's snapshot read are dropped, however late
    they arrive, and changes without a position are routed to ``UNPOSITIONED_TOPIC``. Without a
    snapshot, the feed starts after the low watermark.
    """
    messages = _filter_table_changes(tables.stream(CHANGES_TOPIC), table)
    if low_mark or high_mark:
        marks = low_mark or high_mark, high_mark or low_mark
        low, high = (LogPosition.parse(mark, whole_event=True) for mark in marks)
        covered_position = low.column()
        if snapshot:
            messages = lookup(
                messages, _write_initial_snapshot(tables, job, table, low, high), "id"
            )
            covered_position = coalesce("covered", covered_position)
        topic = (
            when(isnull("op") | (col("position") > covered_position), col("topic"))
            .when(isnull("position"), UNPOSITIONED_TOPIC)
            .alias("topic")
        )
        messages = messages.select(topic, "value").dropna(subset=["topic"])
    elif snapshot and not job.has_run(tables.spark):
        snapshot_rows = _read_snapshot_rows(tables, table)
        Batch(tables.spark, job, _SNAPSHOT_BATCH_ID).route(
            _build_snapshot_messages(snapshot_rows, table)
        )
    job.for_each_batch(messages, Batch.route)


def replay_table_feed(
    spark: SparkSession, output: str, table: str, *fields: str
) -> DataFrame:
    """Reconstruct a table by replaying, in log order, a feed that was written with watermarks."""
    feed = read_topics(spark, output, SCHEMAS[CHANGES_TOPIC]).filter(
        col("topic") == table
    )
    versions = with_parsed_row(feed, fields).select(
        "row.*", "op", log_position().alias("position")
    )
    return exclude_deletes(get_last_per_key(versions, ["id"], ["position"])).select(
        "id", *fields
    )


def read_table_feed(
    spark: SparkSession, output: str, table: str, *fields: str
) -> DataFrame:
    """Read a table's feed as one row per envelope, with the ID and ``fields`` as strings."""
    feed = read_topics(spark, output, SCHEMAS[CHANGES_TOPIC]).filter(
        col("topic") == table
    )
    return with_parsed_row(feed, fields).selectExpr(
        "IF(op = 'r', 'snapshot', 'change') AS phase",
        "row.id",
        "seq",
        "op",
        "ts_ms",
        *(f"row.{field}" for field in fields),
    )


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU feed: a catalog snapshot followed by inserts, updates and deletes."""
    output = run_once(start_table_feed, spark, data_dir, table="sku_info")
    fields = ("spu_id", "tm_id", "category3_id", "sku_name", "price")
    return read_table_feed(spark, output, "sku_info", *fields)
