"""Range joins and as-of joins on a key and a timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagloom.operators.joins import (
    semi_join,
    materialize_hot_keys,
    null_safe_join,
    stack,
    compute_salt_count,
)
from tagloom.operators.running import (
    WindowFrame,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tagloom.session import get_rows_per_task, get_shuffle_partitions
from tagloom.storage.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20
# Caps broadcast join fan-out: it must take at least this many left rows to fill a task with pairs.
_MIN_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class RangeJoinSpec:
    """A join condition: equal ``key`` and ``right_time - left_time`` in ``[lower, upper]``.

    The key column has the same name on both sides. All other column names, including the two
    timestamps, must differ.
    """

    key: str
    left_time: str
    right_time: str
    lower: int
    upper: int

    def __post_init__(self) -> None:
        if self.lower > self.upper:
            raise ValueError(f"empty time range from {self.lower} to {self.upper} ms")

    @classmethod
    def within(
        cls, key: str, left_time: str, right_time: str, tolerance_ms: int
    ) -> RangeJoinSpec:
        """Create a spec that matches rows at most ``tolerance_ms`` apart in either direction."""
        return cls(key, left_time, right_time, -tolerance_ms, tolerance_ms)

    def in_range(self) -> Column:
        """Return a predicate that checks whether a pair's time difference is within the range."""
        return expr(
            f"{self.right_time} - {self.left_time} BETWEEN {self.lower} AND {self.upper}"
        )

    def bucketed(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add a time ``_bucket`` to both sides so that every matching pair shares exactly one.

        Buckets are as wide as the range. A left row falls in one bucket, and a right row is
        replicated to the one or two in which it can match. Rows with a null key are dropped.
        """
        bucket_expr = f"floor({self.left_time} / {self._width}) AS _bucket"
        return left.filter(isnotnull(self.key)).selectExpr(
            "*", bucket_expr
        ), self.reaching(right)

    def reaching(self, right: DataFrame) -> DataFrame:
        """Replicate each right row to the buckets in which it can match, as in ``bucketed``."""
        first_bucket = f"floor(({self.right_time} - ({self.upper})) / {self._width})"
        last_bucket = f"floor(({self.right_time} - ({self.lower})) / {self._width})"
        buckets_expr = f"explode(sequence({first_bucket}, {last_bucket})) AS _bucket"
        return right.filter(isnotnull(self.key)).selectExpr("*", buckets_expr)

    @property
    def _width(self) -> int:
        return self.upper - self.lower + 1


def interval_join(left: DataFrame, right: DataFrame, match: RangeJoinSpec) -> DataFrame:
    """Return every pair of rows that satisfies ``match``.

    Joining on key and time bucket spreads a hot key across partitions, and compares a row only
    with rows close in time instead of with the key's whole history.
    """
    left, right = match.bucketed(left, right)
    return (
        left.join(right, [match.key, "_bucket"])
        .filter(match.in_range())
        .drop("_bucket")
    )


def fan_out_join(left: DataFrame, right: DataFrame, match: RangeJoinSpec) -> DataFrame:
    """Run a salted ``interval_join`` for keys that can have many rows on both sides.

    Adaptive query execution (AQE) detects skew by input size, so it misses a task that reads
    thousands of rows and writes millions. This join counts the pairs per key and bucket first. In
    a skewed bucket it salts the larger side and replicates the smaller side to every salt. Both
    inputs are read more than once, so they should be materialized.
    """
    spark = left.sparkSession
    join_keys = [match.key, "_bucket"]
    sides = match.bucketed(left, right)
    skewed_buckets = materialize_hot_keys(_find_skewed_buckets(*sides, join_keys))
    if skewed_buckets is None:
        return interval_join(left, right, match)

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        salt_count = coalesce("_tasks", lit(1))
        hashed_salt = array(pmod(xxhash64(*df.columns), salt_count))
        all_salts = sequence(lit(0), salt_count - 1)
        salts = when(col("_left_is_larger") == is_left, hashed_salt).otherwise(
            all_salts
        )
        with_skew_info = null_safe_join(df, skewed_buckets, join_keys, "left")
        salted = with_skew_info.select(*df.columns, explode(salts).alias("_salt"))
        # An explicit partition count stops AQE from coalescing the small partitions again.
        return salted.repartition(get_shuffle_partitions(spark), *join_keys, "_salt")

    pairs = add_salt(sides[0], True).join(
        add_salt(sides[1], False), [*join_keys, "_salt"]
    )
    return pairs.filter(match.in_range()).drop("_bucket", "_salt")


def _find_skewed_buckets(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    row_counts = (
        stack(
            left.selectExpr(*join_keys, "1 AS _left"),
            right.selectExpr(*join_keys, "1 AS _right"),
        )
        .groupBy(*join_keys)
        .agg(count("_left").alias("_left"), count("_right").alias("_right"))
    )
    salt_count = compute_salt_count(
        left.sparkSession, expr("greatest(_left, 1D) * greatest(_right, 1D)")
    )
    bucket_stats = row_counts.select(
        *join_keys,
        salt_count.alias("_tasks"),
        expr("_left >= _right AS _left_is_larger"),
    )
    return bucket_stats.filter("_tasks > 1")


def find_broadcastable_sides(
    sides: Mapping[str, tuple[DataFrame, RangeJoinSpec]],
) -> set[str]:
    """Return the names of the materialized right sides that qualify for ``broadcast_join``.

    A side qualifies if it has at most ``MAX_BROADCAST_BYTES`` and a low fan-out per left row. All
    sides are measured in one job. Neither check depends on the left side, so a chain of joins can
    be planned before its input exists.
    """
    if not sides:
        return set()
    row_bytes = octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    row_sizes = stack(
        *(
            match.reaching(right)
            .select(lit(name), xxhash64(match.key, "_bucket"), row_bytes)
            .toDF("side", "cell", "bytes")
            for name, (right, match) in sides.items()
        )
    )
    bucket_stats = row_sizes.groupBy("side", "cell").agg(
        count("*").alias("partners"), F.sum("bytes").alias("bytes")
    )
    has_high_fan_out = F.max("partners") * _MIN_ROWS_PER_TASK > get_rows_per_task(
        row_sizes.sparkSession
    )
    exceeds_limits = (has_high_fan_out | (F.sum("bytes") > MAX_BROADCAST_BYTES)).alias(
        "heavy"
    )
    exceeds_limits_by_side = dict(
        bucket_stats.groupBy("side").agg(exceeds_limits).collect()
    )
    return {name for name in sides if not exceeds_limits_by_side.get(name)}


def broadcast_join(
    left: DataFrame, right: DataFrame, match: RangeJoinSpec
) -> DataFrame:
    """Run an ``interval_join``, broadcasting a right side chosen by ``find_broadcastable_sides``.

    The left side is not shuffled, so hot keys cause no skew and need not be counted.
    """
    return interval_join(left, broadcast(right), match)


def prefilter_by_range(
    right: DataFrame, left: DataFrame, match: RangeJoinSpec
) -> DataFrame:
    """Drop most right rows that match no left row, using a semi join that generates no pairs."""
    reversed_match = RangeJoinSpec(
        match.key, match.right_time, match.left_time, -match.upper, -match.lower
    )
    bucketed_right, bucketed_left = reversed_match.bucketed(right, left)
    return semi_join(bucketed_right, bucketed_left, [match.key, "_bucket"]).drop(
        "_bucket"
    )


def _walk(
    timeline: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates over the union of both sides.

    A unique tie-breaker allows even duplicate rows to be split across chunks.
    """
    with_tie_breaker = materialize(
        timeline.withColumn("_tie", monotonically_increasing_id())
    )
    return with_running_aggregates(
        with_tie_breaker, keys, [*order, "_tie"], **aggregates
    )


def sum_over_range(
    left: DataFrame,
    right: DataFrame,
    match: RangeJoinSpec,
    sum_cols: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Sum ``sum_cols`` over the right rows that match each left row, without generating pairs.

    A right row is added to a running total at the first left time that it matches and subtracted
    after the last. ``also_on`` lists additional equi-join keys.
    """
    keys = [match.key, *also_on]
    range_start = f"{match.right_time} - ({match.upper})"
    range_end = f"{match.right_time} - ({match.lower}) + 1"
    signed_values = [f"_sign * {name} AS _{name}" for name in sum_cols]
    deltas = (
        right.dropna(subset=[match.key, match.right_time])
        .selectExpr("*", f"stack(2, {range_start}, 1, {range_end}, -1) AS (_at, _sign)")
        .selectExpr(*keys, "_at", "false AS _asks", *signed_values)
    )
    timeline = stack(
        left.selectExpr("*", f"{match.left_time} AS _at", "true AS _asks"), deltas
    )
    aggregates = {name: running_sum(f"_{name}") for name in sum_cols}
    scanned = _walk(timeline, keys, ["_at", "_asks"], aggregates)
    return (
        scanned.filter("_asks")
        .select(*left.columns, *sum_cols)
        .fillna(0, list(sum_cols))
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    *,
    latest: Sequence[str] = (),
    earliest: Sequence[str] = (),
    ties_are_earlier: bool = True,
) -> DataFrame:
    """Add values from the nearest right rows of each left row's key, without generating pairs.

    Both sides must have ``key`` and ``time_col``. Each right column in ``latest`` contributes its
    maximum over the earlier right rows, and each in ``earliest`` its minimum over the later ones;
    make them structs that start with the timestamp and a tie-breaker. Right rows with the same
    timestamp as the left row count as earlier, unless ``ties_are_earlier`` is false.
    """
    aggregates = {f"_{name}": running_max(name, WindowFrame.BEFORE) for name in latest}
    aggregates |= {
        f"_{name}": running_min(name, WindowFrame.AFTER) for name in earliest
    }
    value_cols = [*latest, *earliest]
    timeline = stack(
        left.withColumn("_side", lit(0)),
        right.dropna(subset=[key, time_col]).select(
            key,
            time_col,
            *value_cols,
            lit(-1 if ties_are_earlier else 1).alias("_side"),
        ),
    )
    scanned = _walk(timeline, [key], [time_col, "_side"], aggregates)
    value_exprs = (
        f"IF({time_col} IS NULL, NULL, _{name}) AS {name}" for name in value_cols
    )
    return scanned.filter("_side = 0").selectExpr(*left.columns, *value_exprs)
