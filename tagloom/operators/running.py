"""Running aggregates that distribute skewed keys across tasks.

A window function sorts and scans all rows of a key in a single task. ``with_running_aggregates``
counts the rows per key first. It range-partitions skewed keys into chunks of about equal size,
scans the chunks in parallel and combines each with the aggregate of the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tagloom.operators.joins import null_safe_join, find_skewed_keys
from tagloom.session import get_shuffle_partitions
from tagloom.storage.scratch import materialize

_SAMPLES_PER_CHUNK = 200


class WindowFrame(Enum):
    """The rows of a key that a running aggregate covers, relative to the current row."""

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. ``AFTER`` uses a reverse scan, which Spark runs in linear time."""
        direction = desc if self is WindowFrame.AFTER else asc
        frame_end = Window.currentRow if self is WindowFrame.THROUGH else -1
        ordered = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return ordered.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class RunningAggregate:
    """A column aggregate whose partial results can be combined across chunks."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    frame: WindowFrame


def running_sum(
    column: str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a sum over the frame, which is null if the frame has no non-null values."""
    return RunningAggregate(column, F.sum, lambda a, b: coalesce(a + b, a, b), frame)


def running_max(
    column: str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a maximum over the frame. For timestamp-first structs, this is the latest row."""
    return RunningAggregate(column, F.max, greatest, frame)


def running_min(
    column: str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a minimum over the frame."""
    return RunningAggregate(column, F.min, least, frame)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key in ascending ``order``.

    Without keys the aggregates run over the whole table. The input is read several times, so it
    should be materialized.
    """
    if not keys:
        keyed = rows.withColumn("_whole", lit(True))
        return with_chunked_running_aggregates(
            keyed, ["_whole"], order, aggregates
        ).drop("_whole")
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return _scan(rows, keys, order, aggregates)
    unskewed = _scan(
        null_safe_join(rows, skewed_keys, keys, "left_anti"), keys, order, aggregates
    )
    skewed = with_chunked_running_aggregates(
        null_safe_join(rows, skewed_keys, keys, "left_semi"), keys, order, aggregates
    )
    return unskewed.unionByName(skewed)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order``. The input should be materialized."""
    with_ones = rows.withColumn("_one", lit(1))
    return with_running_aggregates(
        with_ones, keys, order, **{output_col: running_sum("_one")}
    ).drop("_one")


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.aggregate(agg.column).over(agg.frame.window(keys, order))
            for name, agg in aggregates.items()
        }
    )


def with_chunked_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to materialized rows whose keys are all known to be skewed."""
    num_chunks = get_shuffle_partitions(rows.sparkSession)
    chunked = _with_chunk_id(rows, [*keys, *order], num_chunks)
    chunk_keys = [*keys, "_chunk"]
    partitioned = chunked.repartitionById(num_chunks, "_chunk")
    scanned = _scan(partitioned, chunk_keys, order, aggregates).withColumn(
        "_piece", struct(*chunk_keys)
    )
    # Safe to broadcast: only keys that cross a chunk boundary have a carry, at most two per chunk.
    carries = broadcast(_compute_chunk_carries(chunked, keys, aggregates))
    combined = {
        name: agg.combine(col(f"_carried.{name}"), col(name))
        for name, agg in aggregates.items()
    }
    joined = scanned.join(carries, "_piece", "left")
    return joined.withColumns(combined).drop("_piece", "_chunk", "_carried")


def _with_chunk_id(rows: DataFrame, order: Sequence[str], num_chunks: int) -> DataFrame:
    """Assign ``_chunk`` IDs to ranges of about equal size in ``order``, without shuffling the rows.

    Sampling only determines the range boundaries, which become literals in the plan. A row's chunk
    ID is therefore the same on every read, and IDs never decrease along ``order``.
    """
    sort_key = struct(*(col(name).alias(f"_{i}") for i, name in enumerate(order)))
    sort_keys = rows.select(sort_key.alias("place"))
    fraction = min(1.0, _SAMPLES_PER_CHUNK * num_chunks / max(rows.count(), 1))
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("place")).alias("sample")
    )
    bound_expr = f"get(sample, int(chunk * size(sample) DIV {num_chunks}))"
    bounds_expr = f"transform(sequence(0L, {num_chunks - 1}), chunk -> {bound_expr})"
    bounds_json = sample.selectExpr(f"to_json({bounds_expr})").first()[0]
    lower_bounds = from_json(
        lit(bounds_json), ArrayType(sort_keys.schema["place"].dataType)
    )
    chunked = rows.withColumns({"_place": sort_key, "_chunk": lit(0)})
    for bit in reversed(range((num_chunks - 1).bit_length())):
        candidate = col("_chunk") + (1 << bit)
        meets_bound = col("_place") >= get(lower_bounds, candidate)
        chunked = chunked.withColumn(
            "_chunk", when(meets_bound, candidate).otherwise(col("_chunk"))
        )
    return chunked.drop("_place")


def _compute_chunk_carries(
    chunked: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each chunk of a multi-chunk key, aggregate its preceding (``AFTER``: later) chunks."""
    partial_aggregates = chunked.groupBy(*keys, "_chunk").agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    carries = []
    for name, agg in aggregates.items():
        frame = (
            WindowFrame.AFTER if agg.frame is WindowFrame.AFTER else WindowFrame.BEFORE
        )
        carries.append(
            agg.aggregate(name).over(frame.window(keys, ["_chunk"])).alias(name)
        )
    return (
        materialize(partial_aggregates)
        .select(
            struct(*keys, "_chunk").alias("_piece"),
            struct(*carries).alias("_carried"),
            count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
        )
        .filter("_pieces > 1")
        .drop("_pieces")
    )
