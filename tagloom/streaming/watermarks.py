"""Watermark helpers for jobs that drop late rows to keep state bounded.

Spark advances its watermark only between micro-batches, so the rows it drops depend on batch
boundaries. ``with_stream_clock`` instead tags each row with the stream's event time as of its
arrival. That clock determines lateness, and Spark's watermark is used only to evict state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, timestamp_millis

from tagloom.functions.clock import SECOND_MS
from tagloom.operators.running import running_max, with_running_aggregates
from tagloom.operators.time_joins import RangeJoinSpec
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch
from tagloom.streaming.store import State, Store

SOURCE_WATERMARK_DELAY_MS = 3 * SECOND_MS


def _newest(clocks: DataFrame) -> DataFrame:
    return clocks.agg(*(F.max(name).alias(name) for name in clocks.columns))


def get_previous_clock(batch: Batch, name: str) -> int | None:
    """Return the value of the named clock before this batch.

    A clock that tracks multiple streams takes their minimum. It is None until each has had a row.
    """
    clocks_df = batch.earlier(State(name))
    max_times = [None] if clocks_df is None else list(_newest(clocks_df).first())
    return None if None in max_times else min(max_times)


def advance_clock(
    batch: Batch, name: str, df: DataFrame, *time_cols: str
) -> int | None:
    """Store the batch's maximum of each time column (one per stream); return the previous clock."""
    batch.write(State(name, merge=_newest), _newest(df.select(*time_cols)))
    return get_previous_clock(batch, name)


def with_stream_clock(
    batch: Batch, df: DataFrame, time_col: str, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``clock_ms``, the running maximum of ``time_col`` in arrival order across batches."""
    df = materialize(df)
    previous_clock_ms = advance_clock(batch, "clock", df, time_col)
    running_max_df = with_running_aggregates(
        df, [], order_by, clock_ms=running_max(time_col)
    )
    return running_max_df.withColumn(
        "clock_ms", greatest("clock_ms", lit(previous_clock_ms).cast("bigint"))
    )


def with_retention(
    store: Store, time_col: str, clock_ms: int | None, retention_ms: int = 0
) -> Store:
    """Return a store that expires rows more than ``retention_ms`` behind ``clock_ms``, if set.

    Expired rows are filtered out of subsequent reads and dropped at the next compaction.
    """
    return (
        store
        if clock_ms is None
        else replace(store, alive=f"{time_col} >= {clock_ms - retention_ms}")
    )


def with_watermark(stream_df: DataFrame, time_col: str, allowance: int) -> DataFrame:
    """Add the event-time timestamp column ``<time_col>_at`` and set a watermark on it."""
    timestamped_df = stream_df.withColumn(f"{time_col}_at", timestamp_millis(time_col))
    # Add 1 ms: Spark drops rows exactly on the watermark, but they are within the allowed lateness.
    return timestamped_df.withWatermark(
        f"{time_col}_at", f"{allowance + 1} milliseconds"
    )


def interval_join_streams(
    left: DataFrame, right: DataFrame, spec: RangeJoinSpec, allowance: int
) -> DataFrame:
    """Interval-join two streams, keeping each row in state only while it can still match."""
    left, right = spec.bucketed(
        with_watermark(left, spec.left_time, allowance),
        with_watermark(right, spec.right_time, allowance),
    )
    left_ts_col = f"{spec.left_time}_at"
    right_ts_col = f"{spec.right_time}_at"
    join_condition = expr(
        f"{spec.key} = _key AND _bucket = _its_bucket "
        f"AND {right_ts_col} >= {left_ts_col} + INTERVAL {spec.lower} MILLISECONDS "
        f"AND {right_ts_col} <= {left_ts_col} + INTERVAL {spec.upper} MILLISECONDS"
    )
    renamed_right = right.withColumnsRenamed(
        {spec.key: "_key", "_bucket": "_its_bucket"}
    )
    return left.join(renamed_right, join_condition).drop(
        "_key", "_bucket", "_its_bucket", left_ts_col, right_ts_col
    )
