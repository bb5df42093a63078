"""DataFrame utilities shared by the operators.

An operator that adds columns overwrites input columns with the same names and preserves all other
columns, regardless of their names.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tagloom.llm.arrays import from_binary_array, from_list_array, iter_batch_slices
from tagloom.storage.scratch import new_scratch_path, scratch_scope

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    With Spark's default of 64 MB, each task holds several copies of a batch, all off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    configure_arrow_batch_size(rows.sparkSession)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(f"{path}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write to shared scratch storage and read back. Shuffle files are cleaned up immediately."""
    return _write_table(rows, new_scratch_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_table(compute(), path)


def materialize_parts(
    spark: SparkSession, num_parts: int, compute: Callable[[int], DataFrame]
) -> DataFrame:
    """Like ``materialize_result``, but compute and write one or more parts sequentially."""
    path = new_scratch_path(spark)
    for part in range(num_parts):
        with scratch_scope(spark):
            schema = _write_table(compute(part), f"{path}/{part}").schema
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def bounded_sample(
    rows: DataFrame, total_rows: int, limit: int, *hash_columns: str
) -> DataFrame:
    """Sample at most ``limit`` of ``total_rows`` rows by hashing ``hash_columns``.

    The pre-filter leaves about twice the limit to sort, regardless of the number of input tasks.
    """
    row_hash = xxhash64(*hash_columns)
    return (
        rows.filter(pmod(row_hash, lit(max(total_rows, 1))) < 2 * limit)
        .orderBy(row_hash)
        .limit(limit)
    )


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter that gives each task its own copy."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def make_batched_udf(
    spark: SparkSession,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    schema: str,
    batch_size: int = 1 << 19,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that initializes once per task and takes about ``batch_size`` values per call.

    Its input must be a string, binary or array column, or a struct whose first field is one.
    """
    configure_arrow_batch_size(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            payload = batch.field(0) if isinstance(batch, pa.StructArray) else batch
            _, offsets = (
                from_list_array(payload)
                if isinstance(payload, pa.ListArray)
                else from_binary_array(payload)
            )
            for batch_slice in iter_batch_slices(offsets, batch_size):
                yield batch_fn(batch[batch_slice])
        # The Python worker outlives the task and would otherwise retain its memory, even when idle.
        del batch_fn
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_column = temp_column_name(rows)
    struct_df = rows.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def left_join_as_struct(
    rows: DataFrame, table: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``table`` as a struct column and return the result and that column's name.

    ``keys`` maps columns of ``table`` to expressions over ``rows``. The join is null-safe. As in
    ``operators.joins``, adaptive query execution can split a skewed key.
    """
    left_struct = temp_column_name(rows)
    keyed_df = rows.withColumn(
        left_struct, F.struct(*(key.alias(name) for name, key in keys.items()))
    )
    right_struct = temp_column_name(keyed_df)
    left_keys, right_keys = (
        [col(side)[name] for name in keys] for side in (left_struct, right_struct)
    )
    keys_equal = [
        left.eqNullSafe(right)
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    condition = [xxhash64(*left_keys) == xxhash64(*right_keys), *keys_equal]
    return (
        keyed_df.join(
            table.select(F.struct("*").alias(right_struct)), condition, "left"
        ).drop(left_struct),
        right_struct,
    )
