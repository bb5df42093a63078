"""Streaming profile job that can run indefinitely by dropping late rows and evicting old state.

1. Late-row filters accept only rows at most three seconds behind their topic's event-time clock,
   which follows its slowest partition. The rest go to the rejected outputs with verdict ``late``.
2. Watermarked joins and state with a TTL build the three label sets. Order lines are deduplicated
   for an hour. A window's snapshot is emitted immediately, and again if the window grows.
3. Snapshots and lines within the join window are merged into a stream of scores. A score is emitted
   at the later of its two inputs, and carries its snapshot's timestamp. Scores more than five
   seconds behind the latest preceding score go to ``late_scores``; the rest are joined to their
   demographic labels.

State is limited to a few minutes of input, a few days of labels and per-account totals.
Stages exchange rows through output directories, which need a retention policy like any topic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, to_json

from tagloom.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.operators.joins import stack
from tagloom.plans.labels import (
    activity,
    behaviour,
    demographics,
    line_matching,
    purchases,
)
from tagloom.plans.labels.snapshots import (
    build_changed_snapshots,
    compute_history_updates,
    compute_window_updates,
)
from tagloom.plans.profiles import merge
from tagloom.sources.changes import validate_changes, exclude_deletes
from tagloom.sources.log import validate_events
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import materialize
from tagloom.streaming.clocks import TopicClock
from tagloom.streaming.expiry import TtlState, filter_newer_values
from tagloom.streaming.incremental import IncrementalTable, new_matches, lookup_history
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.rejects import set_aside
from tagloom.streaming.store import State, Store
from tagloom.streaming.watermarks import (
    SOURCE_WATERMARK_DELAY_MS,
    advance_clock,
    get_previous_clock,
    with_retention,
    interval_join_streams,
    with_stream_clock,
)

MERGE_ALLOWED_LATENESS = 5 * SECOND_MS

LATE_SCORES = Store(
    "late_scores",
    "uid string, snapshot_ts_ms bigint, order_seq bigint, detail_seq bigint, age_level string, "
    "clock_ms bigint, revision bigint",
    "json",
)

_SCORES_STATE = State("scores", key="uid")
_SCORED_SNAPSHOT_COLUMNS = ("uid", "snapshot_ts_ms", "scored_points")
_LABEL_CLOCK = "label_clock"
_LATEST_LINES_STATE = TtlState(HOUR_MS, keeps_greatest=True)


def _start_late_row_filter(
    job: Job,
    name: str,
    validated: DataFrame,
    time_col: str,
    clock: TopicClock,
    allowed_lateness_ms: int,
) -> DataFrame:
    """Start a stage that quarantines late and invalid rows, and return the rest as a stream."""
    store = Store(name, f"{validated.schema.toNullable().toDDL()}, clock_ms bigint")
    verdict_expr = f"IF(clock_ms - valid_ms > {allowed_lateness_ms}, 'late', verdict)"
    payload = to_json(struct(*filter_accepted(validated).columns))

    def process_batch(batch: Batch, rows: DataFrame) -> None:
        written = batch.write(store, rows.withColumn("verdict", expr(verdict_expr)))
        set_aside(batch, store, written.withColumn("raw", coalesce("raw", payload)))

    timestamped = validated.withColumn(
        "valid_ms", expr(f"IF(verdict = 'ok', {time_col}, NULL)")
    )
    clock.start(job.stage(name), timestamped, "valid_ms", process_batch)
    return filter_accepted(store.stream(validated.sparkSession, job.output))


def _start_snapshots(
    tables: InputTables, job: Job, records: DataFrame, max_delay_ms: int
) -> None:
    score_snapshots = behaviour.load_snapshot_scorer(tables)

    def process_batch(batch: Batch, windows: DataFrame, histories: DataFrame) -> None:
        snapshots = score_snapshots(build_changed_snapshots(windows, histories))
        batch.write(
            behaviour.BEHAVIOUR_LABELS, snapshots.withColumn("revision", lit(batch.id))
        )

    windows = compute_window_updates(records, max_delay_ms)
    histories = compute_history_updates(records)
    job.stage("snapshots").for_each_update(
        process_batch, windows=windows, histories=histories
    )


def _start_lines(
    tables: InputTables, job: Job, row_images: DataFrame, max_delay_ms: int
) -> None:
    score_lines = purchases.load_line_scorer(tables)

    def process_batch(batch: Batch, rows_with_state: DataFrame) -> None:
        lines = filter_newer_values(rows_with_state, line_matching.LINE_ARRIVAL_ORDER)
        batch.write(purchases.PURCHASE_LABELS, score_lines(lines))

    chain = line_matching.with_arrival_clocks(purchases.PRICED_LINE_CHAIN)
    (join_step,) = chain.hops
    matched = interval_join_streams(
        chain.orders(row_images),
        join_step.side(row_images),
        join_step.match,
        max_delay_ms,
    )
    state_updates = line_matching.with_line_version(
        job.hand_on("order_pairs", matched)
    ).withColumns(
        {
            "key": col("order_detail_id"),
            "seq": col("later_seq"),
            "offer": col(line_matching.LINE_VERSION),
            "clock_ms": greatest("clock_ms", "detail_clock_ms"),
        }
    )
    _LATEST_LINES_STATE.start(job.stage("lines"), state_updates, process_batch)


def _start_demographics(
    job: Job, row_images: DataFrame, max_delay_ms: int, as_of: date
) -> None:
    def process_batch(batch: Batch, pairs: DataFrame) -> None:
        batch.write(
            demographics.DEMOGRAPHIC_LABELS,
            demographics.build_demographic_labels(pairs, as_of),
        )

    join_inputs = demographics.account_side(row_images), demographics.body_side(
        row_images
    )
    matched = interval_join_streams(
        *join_inputs, demographics.BODY_JOIN_SPEC, max_delay_ms
    )
    job.stage("demographics").for_each_stateful_batch(matched, process_batch)


def _score_on_time_pairs(
    batch: Batch, pairs: DataFrame, allowed_lateness_ms: int
) -> DataFrame:
    """Score snapshot-line pairs, write the late ones to ``LATE_SCORES`` and return the rest."""
    timestamped = pairs.selectExpr(
        "*",
        "behaviour_points AS scored_points",
        "greatest(snapshot_ts_ms, line_ts_ms) AS arose_ms",
    )
    order_cols = ["arose_ms", "snapshot_ts_ms", "order_seq", "detail_seq"]
    scored = with_stream_clock(
        batch, merge.with_age_level(timestamped), "snapshot_ts_ms", order_cols
    )
    scored = materialize(scored)
    is_late = col("clock_ms") - col("snapshot_ts_ms") > allowed_lateness_ms
    batch.write(
        LATE_SCORES, scored.filter(is_late).withColumn("revision", lit(batch.id))
    )
    return scored.filter(~is_late).select(
        *_SCORED_SNAPSHOT_COLUMNS, "order_seq", "detail_seq", "age_level"
    )


def _start_merge(
    spark: SparkSession,
    job: Job,
    reach_ms: int,
    allowed_lateness_ms: int,
    max_delay_ms: int,
) -> None:
    """Merge label streams that are each out of order by at most ``max_delay_ms``."""
    retention_ms = reach_ms + max_delay_ms

    def get_history_store(batch: Batch) -> Store:
        clock_ms = get_previous_clock(batch, _LABEL_CLOCK)
        # A line can match a snapshot one join window earlier, which can in turn match a demographic
        # label one more window earlier.
        retention_time_expr = f"label_ms + IF(side = 'label', {reach_ms}, 0)"
        return with_retention(
            merge.LABEL_HISTORY_STATE, retention_time_expr, clock_ms, retention_ms
        )

    def build_new_profiles(
        batch: Batch,
        snapshots: IncrementalTable,
        lines: IncrementalTable,
        labels: IncrementalTable,
        reach_ms: int,
    ) -> DataFrame:
        new_rows = stack(snapshots.new, lines.new, labels.new)
        clock_ms = advance_clock(
            batch, _LABEL_CLOCK, new_rows, "snapshot_ts_ms", "line_ts_ms", "ts_ms"
        )
        score_store = with_retention(
            _SCORES_STATE, "snapshot_ts_ms", clock_ms, retention_ms
        )
        pairs = new_matches(snapshots, lines, merge.make_line_join_spec(reach_ms))
        new_scores = batch.write(
            score_store, _score_on_time_pairs(batch, pairs, allowed_lateness_ms)
        )
        prior_scores = None
        if not snapshots.first:
            valid_snapshots = snapshots.earlier.withColumnRenamed(
                "behaviour_points", "scored_points"
            )
            prior_scores = materialize(
                lookup_history(
                    batch, score_store, valid_snapshots, _SCORED_SNAPSHOT_COLUMNS
                ).distinct()
            )
        return new_matches(
            IncrementalTable(new_scores, prior_scores),
            labels,
            merge.make_label_join_spec(reach_ms),
        )

    merge.merge_label_streams(
        spark,
        job.stage("merge"),
        job.output,
        reach_ms,
        build_new_profiles,
        get_history_store,
    )


def start_bounded_profiles(
    tables: InputTables,
    job: Job,
    reach_ms: int = merge.DEFAULT_JOIN_WINDOW,
    allowance_ms: int = SOURCE_WATERMARK_DELAY_MS,
    merge_allowance_ms: int = MERGE_ALLOWED_LATENESS,
    guests: bool = True,
    as_of: date = DEFAULT_AS_OF,
    log_partitions: int = 1,
    change_partitions: int = 1,
    max_lag_ms: int = 10 * MINUTE_MS,
) -> None:
    """Start the pipeline from raw topics to profiles with bounded state, dropping late rows.

    For a topic read as Kafka records, pass its number of partitions. A partition may then lag up to
    ``max_lag_ms`` behind the others without any rows being dropped.
    """
    required_fields = {
        **purchases.PRICED_LINE_CHAIN.wanted,
        **demographics.DEMOGRAPHIC_FIELDS,
    }
    events = validate_events(tables.stream(LOG_TOPIC), "start", *activity.VIEW_FIELDS)
    changes = validate_changes(tables.stream(CHANGES_TOPIC), required_fields)
    log_clock = TopicClock(log_partitions, max_lag_ms)
    change_clock = TopicClock(change_partitions, max_lag_ms)
    views = _start_late_row_filter(
        job, "messages", events, "ts", log_clock, allowance_ms
    ).filter("start IS NULL")
    row_images = exclude_deletes(
        _start_late_row_filter(
            job, "changes", changes, "ts_ms", change_clock, allowance_ms
        )
    )
    job.catch_up()
    max_delay_ms = allowance_ms + max(log_clock.spread_ms, change_clock.spread_ms)
    _start_demographics(job, row_images, max_delay_ms, as_of)
    _start_snapshots(
        tables, job, activity.to_activity_records(views, guests=guests), max_delay_ms
    )
    _start_lines(tables, job, row_images, max_delay_ms)
    job.catch_up()
    # Joins and windows add a few minutes of out-of-orderness to what the late-row filters allow.
    _start_merge(
        tables.spark, job, reach_ms, merge_allowance_ms, max_delay_ms + HOUR_MS
    )


def read_late_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the snapshot-line pairs that produced no profile because they arrived late."""
    return merge.read_unretracted_rows(spark, output, LATE_SCORES)


def profile_with_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles produced when rows more than a few seconds late are dropped."""
    return merge.read_profiles(spark, run_once(start_bounded_profiles, spark, data_dir))
