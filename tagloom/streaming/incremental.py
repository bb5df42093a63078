"""Incremental joins and deduplication against earlier batches, for jobs that never drop late rows.

State keyed by account or device lives in Spark's state store; see ``keyed``. The history here is
looked up by time or serial ID, where a batch touches only a few recent ranges. It is stored as
Parquet tables, so joins against it can split hot keys like any batch join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.dedupe import get_first_per_key, drop_stale_records
from tagloom.operators.joins import semi_join, null_safe_join, anti_join, stack
from tagloom.operators.time_joins import (
    RangeJoinSpec,
    broadcast_join,
    fan_out_join,
    find_broadcastable_sides,
)
from tagloom.storage.pruning import prune_by_time_range, build_sort_key_filter
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch
from tagloom.streaming.store import Store

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalTable:
    """An append-only table, split into this batch's rows and those of earlier batches, if any."""

    new: DataFrame
    earlier: DataFrame | None

    def map(self, transform: Transform) -> IncrementalTable:
        """Apply a row-wise transform to both the new and the earlier rows."""
        return IncrementalTable(
            transform(self.new), None if self.first else transform(self.earlier)
        )

    @property
    def first(self) -> bool:
        """Whether this is the table's first batch."""
        return self.earlier is None


class StateChange(NamedTuple):
    """The state of the keys affected by a batch, before and after that batch."""

    before: DataFrame
    after: DataFrame


def append_increment(batch: Batch, store: Store, rows: DataFrame) -> IncrementalTable:
    """Append this batch's rows to the store and return them along with the earlier rows."""
    return IncrementalTable(batch.write(store, rows), batch.earlier(store))


def lookup_history(
    batch: Batch, store: Store, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the unmerged rows of earlier batches that match the materialized ``rows`` on ``keys``.

    ``keys`` must include the store's ``key`` or, if it has none, the first column of its ``layout``.
    """
    if store.key:
        pruned = batch.earlier(store, build_sort_key_filter(rows, store.key))
    else:
        pruned = prune_by_time_range(
            batch.earlier(store), store.layout[0], rows, store.layout[0]
        )
    return semi_join(pruned, rows, keys)


def upsert_state(
    batch: Batch, store: Store, rows: DataFrame, scope: Sequence[str]
) -> StateChange:
    """Upsert rows into a keyed store and return the old and new state of their ``scope`` keys."""
    updates = batch.write(store, store.merged(rows))
    if batch.id == 0:
        return StateChange(updates.limit(0), updates)
    before = materialize(store.merged(lookup_history(batch, store, updates, scope)))
    return StateChange(before, store.merged(before.unionByName(updates)))


def deduplicate_across_batches(
    batch: Batch, store: Store, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``seq`` for each key not seen in an earlier batch.

    The result is appended to ``store``, which serves as the deduplication state.
    """
    deduplicated = get_first_per_key(rows, keys, ["seq"])
    if batch.id > 0:
        deduplicated = materialize(deduplicated)
        deduplicated = anti_join(
            deduplicated, lookup_history(batch, store, deduplicated, keys), keys
        )
    return batch.write(store, deduplicated)


def keep_newer_across_batches(
    batch: Batch,
    store: Store,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
) -> DataFrame:
    """Apply ``drop_stale_records`` across batches, appending the result to ``store`` as state."""
    if batch.id > 0:
        rows = materialize(rows)
        max_times = (
            lookup_history(batch, store, rows, keys)
            .groupBy(*keys)
            .agg(F.max(time).alias("_seen"))
        )
        joined = null_safe_join(rows, max_times, keys, "left")
        rows = joined.filter(f"_seen IS NULL OR {time} > _seen").drop("_seen")
    return batch.write(store, drop_stale_records(rows, keys, order, time))


def new_matches(
    left: IncrementalTable,
    right: IncrementalTable,
    match: RangeJoinSpec,
    light: bool = False,
) -> DataFrame:
    """Range-join two stored tables, returning the pairs with at least one row from this batch.

    ``light`` means that ``find_broadcastable_sides`` found the new right rows broadcastable. The
    check is then repeated with the earlier right rows that are in range.
    """
    candidates, can_broadcast = right.new, light
    if not right.first:
        pruned = prune_by_time_range(
            right.earlier,
            match.right_time,
            left.new,
            match.left_time,
            match.lower,
            match.upper,
        )
        candidates = candidates.unionByName(
            materialize(semi_join(pruned, left.new, [match.key]))
        )
        can_broadcast = light and bool(
            find_broadcastable_sides({"partners": (candidates, match)})
        )
    pairs = _join(left.new, candidates, match, can_broadcast)
    return stack(pairs, *join_pending_rows(left.earlier, right.new, match, light))


def join_pending_rows(
    earlier_left: DataFrame | None,
    new_right: DataFrame,
    match: RangeJoinSpec,
    light: bool = False,
) -> list[DataFrame]:
    """Join earlier left rows with new right rows and return the result as a single-item list.

    If there is no left history or no new right row, return an empty list without scanning history.
    """
    if earlier_left is None or new_right.isEmpty():
        return []
    pruned = prune_by_time_range(
        earlier_left,
        match.left_time,
        new_right,
        match.right_time,
        -match.upper,
        -match.lower,
    )
    return [
        _join(
            materialize(semi_join(pruned, new_right, [match.key])),
            new_right,
            match,
            light,
        )
    ]


def _join(
    left: DataFrame, right: DataFrame, match: RangeJoinSpec, light: bool
) -> DataFrame:
    return (broadcast_join if light else fan_out_join)(left, right, match)
