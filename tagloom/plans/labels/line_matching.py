"""Build order lines by interval-joining change records on their capture time.

A line starts as an order row image and is extended by a chain of joins. Each step joins the images
of another table within a window around the latest capture time among the line's images so far.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tagloom.functions.clock import MINUTE_MS
from tagloom.operators.dedupe import drop_stale_records, get_last_per_key
from tagloom.operators.joins import stack
from tagloom.operators.time_joins import (
    RangeJoinSpec,
    broadcast_join,
    fan_out_join,
    find_broadcastable_sides,
)
from tagloom.session import submit_async, run_concurrently
from tagloom.sources.changes import (
    FieldsByTable,
    parse_multi_table_images,
    filter_by_table,
)
from tagloom.storage.pruning import near
from tagloom.storage.scratch import materialize
from tagloom.streaming.incremental import (
    IncrementalTable,
    Transform,
    join_pending_rows,
    new_matches,
    keep_newer_across_batches,
)
from tagloom.streaming.job import Batch
from tagloom.streaming.store import State


@dataclass(frozen=True)
class JoinStep:
    """An interval join to a table's images on ``key``, from ``-before`` to ``+after`` milliseconds.

    ``columns`` maps the output columns, including the join key, to their source fields.
    """

    table: str
    key: str
    columns: Mapping[str, str]
    before: int
    after: int

    @property
    def match(self) -> RangeJoinSpec:
        """The join condition between lines and this step's right side."""
        return RangeJoinSpec(
            self.key, "matched_ms", "change_ms", -self.before, self.after
        )

    @property
    def state(self) -> State:
        """The state that buffers this step's output for the next join."""
        return State(f"lines_with_{self.table}", layout=("matched_ms",))

    def side(self, images: DataFrame) -> DataFrame:
        """Select this table's images as the right side of the join."""
        select_exprs = (
            f"{field} AS {column}" for column, field in self.columns.items()
        )
        return filter_by_table(images, self.table).selectExpr(
            *select_exprs, "ts_ms AS change_ms"
        )


@dataclass(frozen=True)
class JoinChain:
    """The order fields and the sequence of join steps that make up an order line."""

    order_fields: Sequence[str]
    hops: Sequence[JoinStep]

    @property
    def wanted(self) -> FieldsByTable:
        """The fields to parse, by table."""
        step_fields = {step.table: list(step.columns.values()) for step in self.hops}
        return {"order_info": self.order_fields, **step_fields}

    def carrying(
        self, order_fields: Sequence[str], detail_columns: Mapping[str, str]
    ) -> JoinChain:
        """Return a copy of the chain with extra order fields and extra first-step columns."""
        first_step, *later_steps = self.hops
        extended_step = replace(
            first_step, columns={**first_step.columns, **detail_columns}
        )
        return JoinChain(
            [*self.order_fields, *order_fields], [extended_step, *later_steps]
        )

    def orders(self, images: DataFrame) -> DataFrame:
        """Select the order images as the left side of the first join."""
        return filter_by_table(images, "order_info").selectExpr(
            "seq AS order_seq",
            "id AS order_id",
            *self.order_fields,
            "ts_ms",
            "ts_ms AS matched_ms",
        )

    def lines(self, images: DataFrame) -> DataFrame:
        """Run every join step over stored images and return all complete lines."""
        lines = self.orders(images)
        for step in self.hops:
            lines = _advance_match_time(
                fan_out_join(lines, step.side(images), step.match)
            )
        return lines

    def new_lines(self, batch: Batch, images: IncrementalTable) -> DataFrame:
        """Return the lines that this batch completes, buffering partial lines in the job's state.

        Later steps are prepared concurrently with the first join. The catalogue usually has few
        changes, which are then broadcast so that the lines need no count or shuffle. Consecutive
        broadcast joins run two at a time, with the intermediate state written asynchronously.
        """
        broadcast_joins_future = submit_async(
            batch.spark, self._light_hops, batch, images
        )
        first_step = self.hops[0]
        lines = _advance_match_time(
            new_matches(
                images.map(self.orders), images.map(first_step.side), first_step.match
            )
        )
        can_pipeline = False
        for prev_step, step in pairwise(self.hops):
            is_pipelined = (
                can_pipeline and step.table in broadcast_joins_future.result()
            )
            if is_pipelined:
                batch.write_meanwhile(prev_step.state, lines)
            else:
                lines = batch.write(prev_step.state, lines)
            if join_fn := broadcast_joins_future.result().get(step.table):
                pairs = join_fn(lines)
            else:
                partial_lines = IncrementalTable(lines, batch.earlier(prev_step.state))
                changes = images.map(step.side)
                can_broadcast_new = bool(
                    find_broadcastable_sides({step.table: (changes.new, step.match)})
                )
                pairs = new_matches(
                    partial_lines, changes, step.match, can_broadcast_new
                )
            lines = _advance_match_time(pairs)
            can_pipeline = join_fn is not None and not is_pipelined
        return lines

    def _changes_in_reach(self, images: IncrementalTable) -> DataFrame:
        """Return the materialized images that this batch's lines can join after the first step.

        Each such line contains a new image, and its latest capture time exceeds that image's by a
        bounded amount. One scan of the history therefore covers all steps, before any line is built.
        """
        if images.first:
            return images.new
        range_filter = near(images.new.select("ts_ms"))
        is_joinable = lit(False)
        max_lead_ms = 0
        for prev_step, step in pairwise(self.hops):
            max_lead_ms = max(max_lead_ms + prev_step.after, prev_step.before)
            in_time_range = range_filter(
                "ts_ms", -step.before, max_lead_ms + step.after
            )
            is_joinable |= (col("table_name") == step.table) & in_time_range
        new_images = images.new.filter(
            col("table_name").isin([step.table for step in self.hops[1:]])
        )
        return materialize(new_images.unionByName(images.earlier.filter(is_joinable)))

    def _light_hops(
        self, batch: Batch, images: IncrementalTable
    ) -> dict[str, Transform]:
        """Map each broadcastable later step's table to a transform from new lines to all new pairs."""
        if len(self.hops) == 1:
            return {}
        changes = self._changes_in_reach(images)
        broadcastable = find_broadcastable_sides(
            {step.table: (step.side(changes), step.match) for step in self.hops[1:]}
        )

        def prepare_join(prev_step: JoinStep, step: JoinStep) -> tuple[str, Transform]:
            pending_lines = batch.earlier(prev_step.state)
            right = step.side(changes)
            pending_matches = join_pending_rows(
                pending_lines, step.side(images.new), step.match, light=True
            )
            return step.table, lambda lines: stack(
                broadcast_join(lines, right, step.match), *pending_matches
            )

        step_pairs = [
            (prev_step, step)
            for prev_step, step in pairwise(self.hops)
            if step.table in broadcastable
        ]
        return dict(
            run_concurrently(
                batch.spark,
                *(partial(prepare_join, *step_pair) for step_pair in step_pairs),
            )
        )


def _advance_match_time(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("matched_ms", greatest("matched_ms", "change_ms")).drop(
        "change_ms"
    )


DETAIL_JOIN_WINDOW = 2 * MINUTE_MS
DETAIL_JOIN_STEP = JoinStep(
    "order_detail",
    "order_id",
    {
        "order_id": "order_id",
        "detail_seq": "seq",
        "order_detail_id": "id",
        "sku_id": "sku_id",
        "sku_name": "sku_name",
    },
    DETAIL_JOIN_WINDOW,
    DETAIL_JOIN_WINDOW,
)
ORDERS_WITH_DETAILS = JoinChain(
    ("user_id", "total_amount", "original_total_amount", "create_time"),
    [DETAIL_JOIN_STEP],
)

# A pair arrives when the later of its two records does. For each detail, only pairs that advance
# the order's creation time are kept; the rest are duplicates caused by order status updates.
LINE_KEY = ("order_detail_id",)
LINE_ARRIVAL_ORDER = ("later_seq", "earlier_seq")
LINE_VERSION = "placed_ms"

_LATEST_LINES_STATE = State(
    "newest_lines",
    key=LINE_KEY[0],
    merge=lambda df: get_last_per_key(df, LINE_KEY, [LINE_VERSION]),
)


def with_arrival_clocks(chain: JoinChain) -> JoinChain:
    """Extend the chain with the stream's clock time at the arrival of the order and of the detail."""
    return chain.carrying(["clock_ms"], {"detail_clock_ms": "clock_ms"})


def with_line_version(pairs: DataFrame) -> DataFrame:
    """Add the ``LINE_ARRIVAL_ORDER`` and ``LINE_VERSION`` columns to order-detail pairs."""
    return pairs.selectExpr(
        "*",
        "greatest(order_seq, detail_seq) AS later_seq",
        "least(order_seq, detail_seq) AS earlier_seq",
        "coalesce(create_time, 0) AS placed_ms",
    )


def build_distinct_lines(envelopes: DataFrame) -> DataFrame:
    """Return the deduplicated order-detail pairs of a complete change stream."""
    images = materialize(
        parse_multi_table_images(envelopes, ORDERS_WITH_DETAILS.wanted)
    )
    pairs = ORDERS_WITH_DETAILS.lines(images)
    return drop_stale_records(
        with_line_version(pairs), LINE_KEY, LINE_ARRIVAL_ORDER, LINE_VERSION
    )


def deduplicate_lines(batch: Batch, pairs: DataFrame) -> DataFrame:
    """Deduplicate a batch's order-detail pairs, within the batch and against earlier batches."""
    versioned = with_line_version(pairs)
    return keep_newer_across_batches(
        batch,
        _LATEST_LINES_STATE,
        versioned,
        LINE_KEY,
        LINE_ARRIVAL_ORDER,
        LINE_VERSION,
    )
