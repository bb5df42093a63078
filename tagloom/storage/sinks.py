"""Sinks that publish the results of batch jobs.

Output is written to a staging directory and then renamed into place, so an interrupted run leaves
no partial writes. Replaced data is archived under ``_replaced``, which readers ignore, so a bad
run can be rolled back. A table derived from its own previous contents must always exist, even
between two renames, so it is published as numbered versions instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagloom.storage.files import Folder, create_staging_folder

DAY_COLUMN = "ds"
ARCHIVE_DIR = "_replaced"

_VERSION_PREFIX = "version-"


def _archive(parent: Folder, name: str) -> None:
    current = parent / name
    if current.exists():
        current.move_to(
            parent / f"{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}/{name}"
        )


@contextmanager
def replacing(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces ``output/name`` if the block succeeds."""
    parent = Folder(spark, output)
    with create_staging_folder(parent) as staging:
        yield staging.path
        _archive(parent, name)
        staging.move_to(parent / name)


def _get_latest_version_number(table: Folder) -> int:
    version_dirs = (name for name in table.names() if name.startswith(_VERSION_PREFIX))
    return max(
        (int(name.removeprefix(_VERSION_PREFIX)) for name in version_dirs), default=0
    )


def read_latest_version(
    spark: SparkSession, output: str, name: str
) -> DataFrame | None:
    """Read the latest version committed by ``publish_version``, or return None if there is none."""
    table = Folder(spark, output) / name
    version = _get_latest_version_number(table)
    return (
        spark.read.parquet(f"{table.path}/{_VERSION_PREFIX}{version}")
        if version
        else None
    )


def publish_version(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Commit the rows as the next version of ``output/name`` in one rename and read them back."""
    table = Folder(rows.sparkSession, output) / name
    version_dir = table / f"{_VERSION_PREFIX}{_get_latest_version_number(table) + 1}"
    with create_staging_folder(table) as staging:
        rows.write.parquet(staging.path)
        staging.move_to(version_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir.path)


def overwrite_table(
    rows: DataFrame,
    output: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Overwrite ``output/name`` with the rows and read them back."""
    spark = rows.sparkSession
    with replacing(spark, output, name) as path:
        rows.write.save(path, file_format, **options)
    return spark.read.load(f"{output}/{name}", file_format, rows.schema, **options)


def overwrite_day_partitions(
    rows: DataFrame, output: str, name: str, covers: Callable[[str], bool] | None = None
) -> DataFrame:
    """Write the rows to ``output/name``, partitioned by ``ds``, and return the whole table.

    Partitions present in ``rows`` are overwritten. An existing partition with no new rows is kept,
    unless ``covers`` reports that its day is in this run's scope, in which case it is archived.
    """
    spark = rows.sparkSession
    table = Folder(spark, output) / name
    prefix = f"{DAY_COLUMN}="
    with create_staging_folder(table) as staging:
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rows.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(
            staging.path
        )
        new_partitions = [day for day in staging.names() if day.startswith(prefix)]
        existing_partitions = {day for day in table.names() if day.startswith(prefix)}
        for day in new_partitions:
            if day in existing_partitions:
                _archive(table, day)
            (staging / day).move_to(table / day)
    for day in existing_partitions.difference(new_partitions):
        if covers is not None and covers(day.removeprefix(prefix)):
            _archive(table, day)
    return spark.read.schema(rows.schema).parquet(table.path).select(*rows.columns)
