"""Equi-joins that stay eligible for adaptive query execution (AQE) skew handling.

Spark splits a skewed join partition only if both sides come straight from a shuffle and nothing
downstream relies on the join's partitioning. A side that was just grouped by the join key, as
every latest-record table is, silently disables the optimization. These joins match on a hash of
the keys as well as on the keys, a partitioning that no adjacent operator shares. They leave it to
Spark to broadcast a side that it has measured as small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tagloom.session import get_rows_per_task, get_shuffle_partitions
from tagloom.storage.scratch import materialize

MAX_BROADCAST_KEYS = 20_000


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that null keys match each other."""
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    aliases = {key: f"_their_{key}" for key in keys}
    same_hash = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    on = " AND ".join(
        [same_hash, *(f"{key} <=> {alias}" for key, alias in aliases.items())]
    )
    return rows.join(other.withColumnsRenamed(aliases), expr(on), how).drop(
        *aliases.values()
    )


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Enrich rows with the columns of a lookup table, joined on ``key``. Null keys never match."""
    return null_safe_join(rows, table.filter(f"{key} IS NOT NULL"), [key], how)


def materialize_hot_keys(found: DataFrame) -> DataFrame | None:
    """Materialize a table of hot keys, or return None if it is empty.

    Joining to it should not shuffle the other side by the skewed keys, so it is broadcast if it
    has at most ``MAX_BROADCAST_KEYS`` rows. A larger table is stored and joined as usual.
    """
    collected = found.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows > MAX_BROADCAST_KEYS:
        return materialize(found)
    return broadcast(found.sparkSession.createDataFrame(collected, found.schema))


def compute_salt_count(spark: SparkSession, rows: Column) -> Column:
    """Return the number of salts for a key, given its row count.

    The result is capped, since a few salts per shuffle partition are enough to use them all.
    """
    return least(
        ceil(rows / get_rows_per_task(spark)), lit(4 * get_shuffle_partitions(spark))
    )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task with their ``_tasks`` count, or None if none are."""
    salt_count = compute_salt_count(rows.sparkSession, count("*")).alias("_tasks")
    return materialize_hot_keys(
        rows.groupBy(*keys).agg(salt_count).filter("_tasks > 1")
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    skewed_keys: DataFrame | None,
    spread_by: str,
) -> DataFrame:
    """Run a left ``lookup``, salting the rows of ``skewed_keys`` by a hash of ``spread_by``.

    ``skewed_keys`` is the result of ``find_skewed_keys``. AQE only splits partitions of a few
    hundred megabytes or more. Use this for joins followed by expensive per-row work, where a much
    smaller partition already causes a straggler task.
    """
    if skewed_keys is None:
        return lookup(rows, table, key)
    salt_count = coalesce("_tasks", lit(1))
    salted = lookup(rows, skewed_keys, key).withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_count)
    )
    all_salts = explode(sequence(lit(0), salt_count - 1))
    replicated = lookup(table.dropna(subset=[key]), skewed_keys, key).withColumn(
        "_salt", all_salts
    )
    # An explicit partition count stops AQE from coalescing the small partitions again.
    left, right = (
        side.drop("_tasks").repartition(
            get_shuffle_partitions(rows.sparkSession), key, "_salt"
        )
        for side in (salted, replicated)
    )
    lookup_columns = [name for name in table.columns if name != key]
    return left.join(right, [key, "_salt"], "left").select(
        *rows.columns, *lookup_columns
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def stack(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
