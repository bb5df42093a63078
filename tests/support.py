"""Shared test helpers for comparing results and building small shop datasets."""

from __future__ import annotations

import json
import math
import os
import shutil
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.plans.statements import build_statement
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, SCHEMAS
from tagloom.streaming.job import Job

TOPICS = (LOG_TOPIC, CHANGES_TOPIC)

# 2025-04-20 00:00 in the shop's time zone.
MIDNIGHT_MS = 1_745_078_400_000


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected(input_dir: str | Path, name: str) -> pa.Table:
    """Return the result of the named reference SQL statement for the tables in a directory."""
    return run_sql(input_dir, build_statement(name))


def query_expected_columns(
    input_dir: str | Path, name: str, *columns: str
) -> list[tuple]:
    """Return the selected columns of the named reference SQL statement as row tuples."""
    table = run_sql(
        input_dir, f"SELECT {', '.join(columns)} FROM ({build_statement(name)})"
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(result, key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-15)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match as multisets, and that column names match if both have them."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(reference, pa.Table):
        assert actual.column_names == reference.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(reference)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes Hadoop has read from the local filesystem in this JVM."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def delete_last_commits(job: Job) -> None:
    """Delete the latest checkpoint commits to simulate a crash between batch write and commit."""
    for commits_dir in Path(job.checkpoint).rglob("commits"):
        if batch_ids := [
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        ]:
            for filename in (f"{max(batch_ids)}", f".{max(batch_ids)}.crc"):
                (commits_dir / filename).unlink(missing_ok=True)


class ShopFixture:
    """A test dataset with copied catalog tables and topics that tests populate file by file."""

    def __init__(self, root_dir: Path, catalog_dir: str):
        self.folder = str(root_dir)
        self._schemas = {}
        self._pending: dict[str, list[dict]] = {topic: [] for topic in TOPICS}
        self._seq = self._files = 0
        for name in SCHEMAS:
            source = Path(catalog_dir, f"{name}.parquet")
            target = root_dir / f"{name}.parquet"
            self._schemas[name] = pq.read_schema(source)
            target.mkdir(parents=True)
            if name not in TOPICS:
                shutil.copyfile(source, target / "rows.parquet")

    def _queue(self, topic: str, **row: object) -> int:
        self._seq += 10
        self._pending[topic].append({"seq": self._seq, **row})
        return self._seq

    def message(self, value: str | None, arrived_ms: int = MIDNIGHT_MS) -> int:
        """Queue a raw log message and return its ``seq``."""
        arrived_at = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            milliseconds=arrived_ms
        )
        return self._queue(LOG_TOPIC, arrived_at=arrived_at, value=value)

    def event(self, ts: int, arrived_ms: int | None = None, **parts: object) -> int:
        """Queue a log event. Dicts and lists become top-level sections; scalars go in ``common``."""
        sections = {
            key: part for key, part in parts.items() if isinstance(part, dict | list)
        }
        scalars = {key: part for key, part in parts.items() if key not in sections}
        common = {"mid": "m1", "os": "iOS 17", **scalars}
        return self.message(
            json.dumps({"common": common, **sections, "ts": ts}), arrived_ms or ts
        )

    def envelope(
        self,
        table: str | None,
        db: str = "shop",
        position: tuple | None = None,
        **columns: object,
    ) -> int:
        """Queue a raw CDC envelope and return its ``seq``."""
        binlog_position = dict(zip(("file", "pos", "row"), position or ()))
        return self._queue(
            CHANGES_TOPIC,
            source={"db": db, "table": table, **binlog_position},
            **columns,
        )

    def change(
        self, table: str, ts_ms: int | None, op: str = "c", **fields: object
    ) -> int:
        """Queue a CDC event with ``fields`` as its after image (before image if ``op`` is "d")."""
        image_column = "before" if op == "d" else "after"
        return self.envelope(
            table, op=op, ts_ms=ts_ms, **{image_column: json.dumps(fields)}
        )

    def add_file(self, topic: str, rows: pa.Table) -> None:
        """Append a file to a topic, with a later modification time than the previous files."""
        self._files += 1
        staging_path = Path(
            self.folder, f"{topic}.parquet", f".{self._files:04}.parquet"
        )
        pq.write_table(rows, staging_path)
        os.utime(staging_path, (MIDNIGHT_MS / 1000 + self._files,) * 2)
        staging_path.rename(staging_path.with_name(staging_path.name[1:]))

    def deliver(self) -> str:
        """Flush queued rows to one file per topic and return the dataset directory."""
        for topic, rows in self._pending.items():
            self.add_file(topic, pa.Table.from_pylist(rows[::-1], self._schemas[topic]))
            rows.clear()
        return self.folder

    def _table(self, name: str, rows: Iterable[tuple]) -> pa.Table:
        schema = self._schemas[name]
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return pa.Table.from_pylist(records, schema)

    def set_table(self, name: str, rows: Iterable[tuple]) -> None:
        """Overwrite a catalog table."""
        target = Path(self.folder, f"{name}.parquet", "rows.parquet")
        pq.write_table(self._table(name, rows), target)
        os.utime(target, (MIDNIGHT_MS / 1000,) * 2)

    def add_rows(self, name: str, rows: Iterable[tuple]) -> None:
        """Append rows to a catalog table as a new file."""
        self.add_file(name, self._table(name, rows))
