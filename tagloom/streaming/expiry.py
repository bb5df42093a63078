"""Keyed state with a TTL: one number per key that expires a fixed time after it was written.

Values are held in Spark's state store and evicted by event-time timeouts, so the state is bounded
by one TTL of input, regardless of uptime or restarts. Time is taken from the data in whole
seconds, so a replay expires values at the same rows.

Whether a row updates the state depends on the time of the previous write, which no aggregate can
express. Each task therefore pre-aggregates to one row per key and second, and a short loop
processes those in order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, regexp_replace
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tagloom.functions.clock import MINUTE_MS, SECOND_MS, floor_to_window
from tagloom.operators.joins import null_safe_join
from tagloom.operators.running import WindowFrame, running_max, with_running_aggregates
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.watermarks import with_watermark

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How far the clock may move backwards between batches. Rows further behind see no state.
CLOCK_SLACK = MINUTE_MS

_TICK_SCHEMA = "key string, tick bigint, offer bigint, seq bigint"
_LOOKUP_RESULT_SCHEMA = (
    "key string, tick bigint, first_seq bigint, held bigint, settled bigint"
)
_PAGE_SCHEMA = "keys array<string>, numbers array<bigint>, ends array<bigint>"


@dataclass(frozen=True)
class _TtlStateProcessor:
    """The executor-side logic of ``TtlState``."""

    ttl_ms: int
    keeps_greatest: bool

    def combine(self, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reduce each chunk to the first ``seq`` and first or max ``offer`` per key and second."""
        for chunk in chunks:
            grouped = chunk.sort_values("seq").groupby(
                ["key", "tick"], as_index=False, sort=False
            )
            yield grouped.agg(
                {"offer": "max" if self.keeps_greatest else "first", "seq": "min"}
            )

    def page(
        self, _group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a page of keys in time order. The page times out when its last value expires."""
        if state.hasTimedOut:
            state.remove()
            return
        stored = zip(*state.get, strict=True) if state.exists else ()
        entries = {key: (value, expires_at) for key, value, expires_at in stored}
        results = {}
        ticks = pd.concat(chunks)
        columns = (ticks[name].tolist() for name in ("tick", "seq", "key", "offer"))
        for tick, seq, key, candidate in sorted(zip(*columns, strict=True)):
            value, expires_at = entries.get(key, (None, tick))
            current = value if tick < expires_at else None
            if current is None or (self.keeps_greatest and candidate > current):
                entries[key] = candidate, tick + self.ttl_ms
            results.setdefault((key, tick), [key, tick, seq, current, None])[-1] = (
                entries[key][0]
            )
        watermark_ms = state.getCurrentWatermarkMs()
        if unexpired := [
            (key, *entry) for key, entry in entries.items() if entry[1] > watermark_ms
        ]:
            keys, values, expiry_times = map(list, zip(*unexpired, strict=True))
            state.update((keys, values, expiry_times))
            state.setTimeoutTimestamp(max(expiry_times))
        else:
            state.remove()
        output_columns = ["key", "tick", "first_seq", "held", "settled"]
        yield pd.DataFrame(results.values(), columns=output_columns, dtype=object)


@dataclass(frozen=True)
class TtlState:
    """Stores the first ``offer`` value seen for each key, for ``ttl_ms``.

    With ``keeps_greatest``, a greater value replaces the stored one and resets its TTL.
    """

    ttl_ms: int
    keeps_greatest: bool

    def _recalled(self, df: DataFrame) -> DataFrame:
        processor = _TtlStateProcessor(self.ttl_ms, self.keeps_greatest)
        ticks = df.select("key", "tick", "offer", "seq").mapInPandas(
            processor.combine, _TICK_SCHEMA
        )
        # Keys that differ only in their last two digits share one state entry and one Python call.
        paged = ticks.withColumn("page", regexp_replace("key", r"[0-9]{1,2}\z", ""))
        pages = with_watermark(paged, "tick", CLOCK_SLACK).groupBy("page")
        timeout = GroupStateTimeout.EventTimeTimeout
        return pages.applyInPandasWithState(
            processor.page, _LOOKUP_RESULT_SCHEMA, _PAGE_SCHEMA, "update", timeout
        )

    def start(
        self, job: Job, stream: DataFrame, step: Callable[[Batch, DataFrame], None]
    ) -> None:
        """Run ``step`` on each batch's rows, joined with the state of their keys.

        The input needs ``key``, ``offer``, ``seq`` and a non-decreasing ``clock_ms``. Each row gets
        ``tick`` (the clock floored to seconds) and, for its key and tick: ``first_seq``, ``held``
        (the stored value at the start of the tick, or null) and ``settled`` (the value at its end).
        """

        def join_state(batch: Batch, rows: DataFrame, recalled: DataFrame) -> None:
            joined = null_safe_join(rows, recalled, ["key", "tick"], "left")
            fallbacks = {"first_seq": "seq", "settled": "offer"}
            step(
                batch,
                joined.withColumns(
                    {
                        name: coalesce(name, fallback)
                        for name, fallback in fallbacks.items()
                    }
                ),
            )

        with_tick = stream.withColumn(
            "tick", floor_to_window(col("clock_ms"), SECOND_MS)
        )
        job.for_each_update(
            join_state, rows=with_tick, recalled=self._recalled(with_tick)
        )


def filter_newer_values(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep rows whose ``offer`` exceeds their key's previous value (if any), taken in ``order``."""
    candidates = materialize(df.where("held IS NULL OR offer > held"))
    previous_max = running_max("offer", WindowFrame.BEFORE)
    return (
        with_running_aggregates(
            candidates, ["key", "tick"], order, just_written=previous_max
        )
        .withColumn("held", greatest("held", "just_written"))
        .where("held IS NULL OR offer > held")
    )
