"""Repair the new-visitor flag, which apps set again after a reinstall or a cleared cache.

A device's first event to arrive determines its first day: the event date if it is flagged as new,
otherwise the day before. The flag is invalid on any other day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, min_by, when

from tagloom.functions.clock import epoch_to_local_date
from tagloom.operators.joins import find_skewed_keys, salted_lookup


def infer_first_day() -> Column:
    """Infer a device's first day from an event's ``ts`` and ``is_new``."""
    event_date = epoch_to_local_date(col("ts"))
    return when(col("is_new") == "1", event_date).otherwise(date_sub(event_date, 1))


def compute_new_flag(first_day: Column) -> Column:
    """Return an event's corrected ``is_new``, given its device's first day."""
    is_invalid = (col("is_new") == "1") & (epoch_to_local_date(col("ts")) != first_day)
    return when(is_invalid, "0").otherwise(col("is_new"))


def compute_device_first_days(events: DataFrame) -> DataFrame:
    """Compute ``first_day`` per ``mid``. On a stream, Spark keeps one state entry per device."""
    return events.groupBy("mid").agg(
        min_by(infer_first_day(), "seq").alias("first_day")
    )


def repair_new_flag(events: DataFrame, first_days: DataFrame) -> DataFrame:
    """Repair ``is_new`` in materialized events.

    ``first_days`` must be a ``compute_device_first_days`` result that includes these events.
    Only events flagged as new are joined, so most of the log is never shuffled.
    """
    is_flagged_new = col("is_new").eqNullSafe("1")
    flagged = events.filter(is_flagged_new)
    joined = salted_lookup(
        flagged, first_days, "mid", find_skewed_keys(flagged, ["mid"]), spread_by="seq"
    )
    repaired = joined.withColumn("is_new", compute_new_flag(col("first_day"))).drop(
        "first_day"
    )
    return repaired.unionByName(events.filter(~is_flagged_new))
