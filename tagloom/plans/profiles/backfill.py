"""Batch backfill of the profile history into a table partitioned by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tagloom.functions.clock import (
    DAY_MS,
    date_partition_key,
    day_start_epoch_ms,
    epoch_to_local_date,
)
from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.plans.profiles.merge import (
    DEFAULT_JOIN_WINDOW,
    merge_profiles,
    materialize_profile_inputs,
)
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import new_scratch_path
from tagloom.storage.sinks import DAY_COLUMN, overwrite_day_partitions


def write_profile_history(
    tables: InputTables,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    reach_ms: int = DEFAULT_JOIN_WINDOW,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the profile partitions for snapshots from ``first_day`` through ``last_day``.

    The rows match those of a full rebuild, but only input within the join window of these days is
    materialized and joined.
    """
    first_key, last_key = (
        day.isoformat().replace("-", "") for day in (first_day, last_day)
    )
    partition_key = date_partition_key(epoch_to_local_date(col("snapshot_ts_ms")))
    inputs = materialize_profile_inputs(
        tables,
        day_start_epoch_ms(first_day),
        day_start_epoch_ms(last_day) + DAY_MS,
        reach_ms,
        as_of,
    )
    profiles = merge_profiles(*inputs, reach_ms)
    return overwrite_day_partitions(
        profiles.withColumn(DAY_COLUMN, partition_key),
        output,
        "profile_history",
        covers=lambda key: first_key <= key <= last_key,
    )


def profile_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history and count its rows and accounts per day and band."""
    history = write_profile_history(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )
    return history.groupBy(DAY_COLUMN, "age_level").agg(
        count("*").alias("row_count"), count_distinct("uid").alias("user_count")
    )
