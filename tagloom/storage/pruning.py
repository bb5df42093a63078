"""Range filters that prune a large table before it is joined with a small set of rows.

Unlike a join, a filter lets a scan skip data. The lookup values are summarized as a few ranges,
which Spark pushes down to Parquet's file, row group and page statistics. The ranges can produce
false positives but never false negatives, so an exact join must still follow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    log2,
    regexp_extract,
    shiftrightunsigned,
    signum,
    xxhash64,
)

MAX_RANGES = 128
SORT_KEY_COLUMN = "_place"

# Write options for tables sorted for range pruning. A lookup reads whole pages and dictionaries.
FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(8 << 10),
    "parquet.columnindex.truncate.length": "12",
}

_MAX_EXACT_VALUES = 8192
_BUCKETS_PER_DOUBLING = 128


def to_sort_key(key: str) -> Column:
    """Map a string key to a numeric sort key. Serial IDs keep their order, so recent IDs cluster."""
    serial_id = regexp_extract(key, r"\A\D*+(\d{1,15})\z", 1).try_cast("bigint")
    return coalesce(serial_id, shiftrightunsigned(xxhash64(key), 2))


def _cells(values_df: DataFrame) -> pa.Table:
    """Return a bounded number of ``low``/``high`` ranges that cover all values.

    High-cardinality input is grouped into log-scale buckets around the median, so an outlier
    neither shares a bucket with the bulk of the values nor widens the buckets near them.
    """
    bounds = F.min("at").alias("low"), F.max("at").alias("high")
    buckets = (
        values_df.groupBy("at").agg(*bounds).limit(_MAX_EXACT_VALUES + 1).toArrow()
    )
    if len(buckets) > _MAX_EXACT_VALUES:
        offset = col("at") - int(np.median(buckets["low"]))
        bucket_id = signum(offset) * ceil(
            log2(F.abs(offset) + 1) * _BUCKETS_PER_DOUBLING
        )
        buckets = values_df.groupBy(bucket_id).agg(*bounds).toArrow()
    return buckets.sort_by("low")


def _join_with_or(conditions: Sequence[str]) -> str:
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({_join_with_or(conditions[:mid])} OR {_join_with_or(conditions[mid:])})"


def _build_range_filter(
    cells: pa.Table, column: str, lower: int = 0, upper: int = 0
) -> Column:
    if not len(cells):
        return lit(False)
    low = cells["low"].to_numpy() + lower
    high = cells["high"].to_numpy() + upper
    gaps = low[1:] - high[:-1]
    widest_gaps = np.argsort(-gaps)[: MAX_RANGES - 1]
    starts = np.append(0, np.sort(widest_gaps[gaps[widest_gaps] > 1]) + 1)
    template = f"{column} >= {{}}L AND {column} <= {{}}L"
    conditions = map(template.format, low[starts], np.maximum.reduceat(high, starts))
    return expr(_join_with_or(list(conditions)))


def near(values_df: DataFrame) -> Callable[..., Column]:
    """Return a builder of filters for a ``column`` in ``[value + lower, value + upper]``.

    ``values_df`` must have a single column. It is evaluated eagerly and reused for every filter.
    """
    return partial(_build_range_filter, _cells(values_df.toDF("at").dropna()))


def prune_by_time_range(
    history: DataFrame,
    time: str,
    new: DataFrame,
    new_time: str,
    lower: int = 0,
    upper: int = 0,
) -> DataFrame:
    """Prune the history to rows from ``lower`` to ``upper`` after any new row's timestamp.

    A late row adds only its own range. Rows with a null timestamp cannot be ruled out and are kept.
    """
    build_filter = near(new.select(new_time))
    return history.filter(build_filter(time, lower, upper) | isnull(time))


def build_sort_key_filter(df: DataFrame, key: str) -> Column:
    """Build a filter on ``SORT_KEY_COLUMN`` that covers the keys in ``df``."""
    return near(df.select(to_sort_key(key)))(SORT_KEY_COLUMN)
