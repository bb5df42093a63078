"""Drift detection between the catalog snapshot, which jobs load once, and the CDC stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import null_safe_join, stack
from tagloom.sources.changes import VERSION_ORDER, parse_multi_table_versions
from tagloom.sources.tables import CHANGES_TOPIC, InputTables

CATALOG_TABLES = (
    "sku_info",
    "spu_info",
    "base_trademark",
    "base_category3",
    "base_category2",
    "base_category1",
)

_ROW_KEY = ("table_name", "id")
_DRIFT_SQL = """
    inline(CAST(
        CASE WHEN loaded IS NULL AND op != 'd' THEN array(named_struct(
                 'name', 'id', 'drift', 'added', 'was', string(NULL), 'is', id))
             WHEN loaded IS NOT NULL AND op = 'd' THEN array(named_struct(
                 'name', 'id', 'drift', 'removed', 'was', id, 'is', string(NULL)))
             ELSE transform(
                 filter(map_entries(loaded), cell -> NOT cell.value <=> latest[cell.key]),
                 cell -> named_struct(
                     'name', cell.key, 'drift', 'changed',
                     'was', cell.value, 'is', latest[cell.key]))
        END AS array<struct<
            column_name string, drift string, loaded_value string, current_value string>>))
"""


def _cells(columns: Iterable[str]) -> Column:
    return create_map(*(expr for name in columns for expr in (lit(name), col(name))))


def catalog_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog rows added or removed and the column values changed since the snapshot."""
    tables = InputTables(spark, data_dir)
    snapshots = {name: tables.read(name) for name in CATALOG_TABLES}
    columns_by_table = {name: df.columns for name, df in snapshots.items()}
    snapshot_rows = stack(
        *(
            df.select(
                lit(name).alias("table_name"), "id", _cells(df.columns).alias("loaded")
            )
            for name, df in snapshots.items()
        )
    )
    latest_versions = get_last_per_key(
        parse_multi_table_versions(tables.read(CHANGES_TOPIC), columns_by_table),
        _ROW_KEY,
        VERSION_ORDER,
    )
    all_columns = sorted(set().union(*columns_by_table.values()))
    latest_rows = latest_versions.select(
        *_ROW_KEY, "op", _cells(all_columns).alias("latest")
    )
    return null_safe_join(latest_rows, snapshot_rows, _ROW_KEY, "left").selectExpr(
        *_ROW_KEY, _DRIFT_SQL
    )
