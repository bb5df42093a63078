"""Tracking of a topic's event-time progress as of each row's arrival.

Topic partitions are consumed at different rates. Measured against the topic-wide maximum event
time, every row of a lagging partition would be late. Each partition therefore has its own clock,
and the topic clock follows the slowest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tagloom.operators.running import (
    WindowFrame,
    running_max,
    running_min,
    with_running_aggregates,
)
from tagloom.sources.kafka import partition_from_seq
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.store import State

_UNSET_TIME = -1


def _newest(times: DataFrame) -> DataFrame:
    return times.groupBy("partition").agg(F.max("time").alias("time"))


_PARTITION_CLOCKS = State(
    "partition_clocks", "partition bigint, time bigint", merge=_newest
)


@dataclass(frozen=True)
class TopicClock:
    """The latest event time reached by all ``partitions``, at most ``max_lag_ms`` behind the fastest.

    The lag bound prevents an idle partition from stalling the clock and blocking state expiry.
    A multi-partition topic must be read as Kafka records.
    """

    partitions: int = 1
    max_lag_ms: int = 0

    @property
    def spread_ms(self) -> int:
        """The maximum time by which a row can be ahead of the clock."""
        return self.max_lag_ms if self.partitions > 1 else 0

    def start(
        self,
        job: Job,
        stream: DataFrame,
        time: str,
        step: Callable[[Batch, DataFrame], object],
    ) -> None:
        """Run ``step`` on each batch, adding ``clock_ms``: the clock just after each row's arrival.

        The value is independent of batch boundaries. Rows with a null ``time`` advance no clock.
        """

        def process_batch(batch: Batch, batch_df: DataFrame) -> None:
            df = materialize(batch_df)
            previous_clocks = self._by_partition(batch.earlier(_PARTITION_CLOCKS))
            times = df.select("partition", col(time).alias("time"))
            max_times = batch.write(_PARTITION_CLOCKS, _newest(times))
            step(
                batch,
                self._stamped(df, time, previous_clocks, max_times).drop("partition"),
            )

        partition = partition_from_seq(col("seq")) if self.partitions > 1 else lit(0)
        job.for_each_batch(stream.withColumn("partition", partition), process_batch)

    def _by_partition(self, times: DataFrame | None) -> list[int]:
        clocks = (
            {}
            if times is None
            else dict(_newest(times).dropna().take(self.partitions + 1))
        )
        if max(clocks, default=0) >= self.partitions:
            raise ValueError(f"the topic has more than {self.partitions} partitions")
        return [
            clocks.get(partition, _UNSET_TIME) for partition in range(self.partitions)
        ]

    def _stamped(
        self, df: DataFrame, time: str, before: Sequence[int], max_times: DataFrame
    ) -> DataFrame:
        max_clock = greatest("clock_ms", lit(max(before)))
        if self.partitions == 1:
            running_df = with_running_aggregates(
                df, [], ["seq"], clock_ms=running_max(time)
            )
            return running_df.withColumn("clock_ms", max_clock)
        # A partition's clock is its value just before its next row, or else at the end of the batch.
        end_times = self._by_partition(max_times)
        clocks_df = with_running_aggregates(
            df, ["partition"], ["seq"], found=running_max(time, WindowFrame.BEFORE)
        )
        clocks_df = clocks_df.withColumn(
            "found", greatest("found", lit(list(before))[col("partition")])
        )
        aggregates = {
            "clock_ms": running_max(time),
            "ahead": running_min("found", WindowFrame.AFTER),
        }
        running_df = with_running_aggregates(
            materialize(clocks_df), [], ["seq"], **aggregates
        )
        min_clock = least("ahead", lit(min(map(max, before, end_times))))
        clock = greatest(min_clock, max_clock - self.max_lag_ms)
        return running_df.withColumn("clock_ms", clock).drop("found", "ahead")
