"""Deduplicate rows by key. The ``order_by`` columns must not be null."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from tagloom.operators.running import WindowFrame, running_max, with_running_aggregates
from tagloom.storage.scratch import materialize


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Numeric columns allow hash aggregation, whereas a struct forces a sort-based aggregation.
        agg_exprs = (
            agg_func(col(name), col(order_by[0])).alias(name) for name in value_columns
        )
        return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("_picked")
    output_columns = [
        name if name in keys else f"_picked.{name}" for name in df.columns
    ]
    return df.groupBy(*keys).agg(selected_row).select(*output_columns)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles one row per key, even for hot keys."""
    return _select_row_per_key(df, keys, order_by, min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Each task shuffles one row per key, even for hot keys."""
    return _select_row_per_key(df, keys, order_by, max_by)


def drop_stale_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], time_column: str
) -> DataFrame:
    """Keep the rows whose ``time_column`` is greater than in all preceding rows with the same key.

    For example, given the times 5, 3, 5, 9, only the first 5 and the 9 are kept.
    """
    with_previous_max = with_running_aggregates(
        materialize(df),
        keys,
        order_by,
        _newest=running_max(time_column, WindowFrame.BEFORE),
    )
    return with_previous_max.filter(f"_newest IS NULL OR {time_column} > _newest").drop(
        "_newest"
    )
