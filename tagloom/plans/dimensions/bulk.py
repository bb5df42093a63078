"""Bulk maintenance of keyed tables: overwriting upserts and deletes by key.

Each run publishes a new numbered table version, so an interrupted run leaves the previous version
current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import anti_join
from tagloom.sources.changes import (
    VERSION_ORDER,
    check_envelopes,
    exclude_deletes,
    row_changes,
    parse_table_versions,
)
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import new_scratch_path
from tagloom.storage.sinks import read_latest_version, publish_version

NULL_TEXT = "null"


def explode_versioned_cells(envelopes: DataFrame, table: str) -> DataFrame:
    """Explode row images into one versioned cell per field. JSON nulls become the string ``null``."""
    valid_rows = filter_accepted(
        check_envelopes(exclude_deletes(row_changes(envelopes, [table])), None)
    )
    cells = valid_rows.select(
        col("id").alias("row_key"),
        explode("row").alias("column_name", "cell"),
        *VERSION_ORDER,
    )
    return cells.fillna(NULL_TEXT, ["cell"])


def write_overwriting_load(
    tables: InputTables, output: str, table: str = "user_info"
) -> DataFrame:
    """Upsert a table's row images into ``output/<table>_cells``. Nulls overwrite existing values.

    Cells are versioned, so loads are idempotent and may overlap or run in any order.
    """
    target_table = f"{table}_cells"
    cells = explode_versioned_cells(tables.read(CHANGES_TOPIC), table)
    existing = read_latest_version(tables.spark, output, target_table)
    if existing is not None:
        cells = cells.unionByName(existing)
    return publish_version(
        get_last_per_key(cells, ["row_key", "column_name"], VERSION_ORDER),
        output,
        target_table,
    )


def write_purged_table(
    tables: InputTables, output: str, table: str = "sku_info"
) -> DataFrame:
    """Remove from ``output/<table>`` every ID that has a delete anywhere in the change stream.

    The first run initializes the table from the catalog.
    """
    existing = read_latest_version(tables.spark, output, table)
    df = tables.read(table) if existing is None else existing
    deletes = parse_table_versions(tables.read(CHANGES_TOPIC).filter("op = 'd'"), table)
    return publish_version(anti_join(df, deletes, ["id"]), output, table)


def dim_overwrite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the account table after upserting all row images."""
    cells = write_overwriting_load(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )
    return cells.drop(*VERSION_ORDER)


def dim_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU table, excluding SKUs that were ever deleted."""
    return write_purged_table(InputTables(spark, data_dir), new_scratch_path(spark))
