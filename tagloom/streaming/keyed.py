"""Keyed state in Spark's state store, for jobs that never drop late rows.

These operators are streaming aggregations in update mode, to be run by ``Job.for_each_update``.
Each task pre-aggregates its rows, so a hot key reaches the state store as one row per task. Only
the keys in the current batch are read and written, regardless of the total state size.

An aggregation emits only a key's value after the batch, so a batch timestamp is stored with the
value to detect what the batch changed. Emitting only those changes makes it safe to chain
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    current_timestamp,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    unix_millis,
    when,
    xxhash64,
)

_BATCH_STAMP_RANGE = 10**14


def batch_stamp() -> Column:
    """Return the micro-batch's timestamp in ms. Spark logs it, so it is stable across retries."""
    return unix_millis(current_timestamp())


def stamped(stream: DataFrame) -> DataFrame:
    """Add ``batch_stamp`` as a ``stamp`` column, so that it can be used in aggregates."""
    return stream.withColumn("stamp", batch_stamp())


def share_across_branches(stream: DataFrame) -> DataFrame:
    """Repartition a stream by ``seq`` so that it is read and parsed once for all of its branches.

    The branches reuse one shuffle. The generator blocks pushdown of their filters and projections.
    """
    return stream.repartition(xxhash64("seq")).select(inline(array(struct("*"))))


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Emit the first row of each key once, in the batch in which the key first appears.

    Unlike ``dropDuplicates``, this respects ``order`` and drops duplicates before the shuffle.
    """
    first_values = (
        min_by(name, order).alias(name) for name in stream.columns if name not in keys
    )
    is_new_key = (F.min("stamp") == F.max("stamp")).alias("only_now")
    aggregated = stamped(stream).groupBy(*keys).agg(is_new_key, *first_values)
    return aggregated.filter("only_now").select(stream.columns)


def earliest(stream: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the minimum ``time`` so far per key in the batch, with ``moved`` set if it changed."""
    # Pack time and stamp into one number: ties keep the older stamp, and no struct sort is needed.
    packed_min = F.min(
        col(time).cast("decimal(19)") * _BATCH_STAMP_RANGE + col("stamp")
    )
    is_updated = (pmod(packed_min, lit(_BATCH_STAMP_RANGE)) == batch_stamp()).alias(
        "moved"
    )
    return stamped(stream).groupBy(*keys).agg(F.min(time).alias(time), is_updated)


def with_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch's rows, flagged as ``new``, plus all earlier rows with the same keys.

    All rows of a key share one state entry, so use this only when each key has few changes.
    """
    value_columns = [name for name in changes.columns if name not in keys]
    changelog = collect_list(struct(*value_columns, "stamp")).alias("log")
    history = (
        stamped(changes).groupBy(*keys).agg(changelog).select(*keys, inline("log"))
    )
    return history.select(
        *changes.columns, (col("stamp") == batch_stamp()).alias("new")
    )


def get_previous_max(stream: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the column's maximum ``before`` this batch for each key in it, or null if it had none.

    Batches that update a key write its maximum to two alternating slots. The slot with the smaller
    value is the one that the current batch did not write.
    """
    max_value = F.max(column).alias(column)
    updates = stream.groupBy(*keys).agg(max_value)
    with_slot = updates.groupBy(*keys).agg(max_value, (count("*") % 2).alias("_slot"))
    even, odd = (F.max(when(col("_slot") == slot, col(column))) for slot in (0, 1))
    previous_max = when(even < odd, even).when(odd <= even, odd)
    return with_slot.groupBy(*keys).agg(previous_max.alias("before"))
