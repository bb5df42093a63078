"""Sync keyed dimension tables from the change stream according to the routing rules.

Tables are stored as versioned cells. A delete is a tombstone: a cell with a null column name. It
removes the older cells of its row and is retained so that late row images cannot restore them.

With live rules, each cell also records its rule version. A rule change rebuilds the table alongside
the old one, and readers switch over once the rebuild is complete.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct, when

from tagloom.functions.values import is_non_empty
from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import semi_join
from tagloom.operators.ranking import top_k
from tagloom.plans.ingest.rules import Router, read_active_rules
from tagloom.sources.changes import VERSION_ORDER
from tagloom.sources.tables import InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import Store

DIM_ROUTER = Router("dim", ("rule_seq",))

_ROW_KEY = ("row_key", "sink_table", "rule_seq")


def merge_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, dropping cells older than their row's tombstone."""
    latest = get_last_per_key(cells, [*_ROW_KEY, "column_name"], VERSION_ORDER)
    version = struct(*VERSION_ORDER)
    # After deduplication, each window partition is bounded by the number of columns in its rule.
    tombstone_version = F.max(when(isnull("column_name"), version)).over(
        Window.partitionBy(*_ROW_KEY)
    )
    with_tombstone = latest.withColumn("_cleared", tombstone_version)
    return with_tombstone.filter(
        isnull("_cleared") | (version >= col("_cleared"))
    ).drop("_cleared")


DIMENSIONS = Store(
    "dimensions",
    "sink_table string, row_key string, column_name string, family string, cell string, "
    "ts_ms bigint, seq bigint, rule_seq bigint",
    merge=merge_cells,
    split_by="sink_table",
    announced=True,
    partition_key="row_key",
)


def extract_cell_changes(routed: DataFrame) -> DataFrame:
    """Explode routed changes into cell updates and tombstones, skipping null and empty values."""
    cells = routed.selectExpr(
        "*", "explode(IF(op = 'd', array(NULL), columns)) AS column_name"
    ).selectExpr(
        "sink_table",
        "row[sink_row_key] AS row_key",
        "column_name",
        "sink_family AS family",
        "row[column_name] AS cell",
        *VERSION_ORDER,
        "rule_seq",
    )
    return cells.filter(
        is_non_empty("row_key") & (isnull("column_name") | is_non_empty("cell"))
    )


def _upsert_dimensions(batch: Batch, routed: DataFrame) -> None:
    def merge_without_retired(cells: DataFrame) -> DataFrame:
        return merge_cells(DIM_ROUTER.without_retired(cells, batch.job.output))

    batch.write(
        replace(DIMENSIONS, merge=merge_without_retired),
        merge_cells(extract_cell_changes(routed)),
    )


def start_dimension_sync(
    tables: InputTables, job: Job, live_rules: bool = False
) -> None:
    """Maintain one keyed table per dimension rule, applying column-level upserts and deletes.

    With ``live_rules``, the batch that reads a rule change creates, rebuilds or drops its table.
    """
    DIM_ROUTER.start(tables, job, _upsert_dimensions, live_rules)


def _filter_visible_cells(cells: DataFrame, rules: DataFrame | None) -> DataFrame:
    active_cells = cells if rules is None else semi_join(cells, rules, ["rule_seq"])
    return active_cells.dropna(subset=["column_name"]).drop(*VERSION_ORDER, "rule_seq")


def read_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read the current cells of all dimension tables."""
    rules = DIM_ROUTER.applied_rules(spark, output)
    return _filter_visible_cells(DIMENSIONS.read(spark, output), rules)


def read_rows_by_key(
    spark: SparkSession, output: str, table: str, keys: DataFrame
) -> DataFrame:
    """Read one table's cells for the ``row_key`` values in ``keys``, scanning only their partitions."""
    rules = DIM_ROUTER.applied_rules(spark, output)
    return _filter_visible_cells(
        DIMENSIONS.read_keys(spark, output, table, keys), rules
    )


def limit_by_row_key(cells: DataFrame, limit: int) -> DataFrame:
    """Return the cells of each table's first ``limit`` row keys in byte order ('10' before '2')."""
    return top_k(cells, ["sink_table"], ["row_key"], limit, "key_rank")


def dim_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension tables after applying all changes, one row per cell."""
    return read_cells(spark, run_once(start_dimension_sync, spark, data_dir))


def dim_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells of every dimension table, including empty tables."""
    counts = (
        dim_sync_job(spark, data_dir)
        .groupBy("sink_table")
        .agg(
            count_distinct("row_key").alias("row_count"), count("*").alias("cell_count")
        )
    )
    expected_tables = read_active_rules(InputTables(spark, data_dir), "dim").select(
        "sink_table"
    )
    return expected_tables.join(counts, "sink_table", "left").fillna(0)


def dim_scan_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the first 100 rows of every dimension table."""
    return limit_by_row_key(dim_sync_job(spark, data_dir).drop("family"), 100)
