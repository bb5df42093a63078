"""Merge the three label sets into profiles with an inferred age band.

A profile combines one snapshot, one order line and one demographic label of the same account,
where the line and the label fall within the snapshot's join window. Its ``age_level`` is the band
with the highest combined snapshot and line score.

When a late page view changes a snapshot's timestamp or scores, the profiles built on it become
stale. The job writes a retraction to ``withdrawn_profiles`` and emits profiles for the revised
snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tagloom.functions.clock import DAY_MS, floor_to_window
from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.functions.scores import top_age_band, build_band_array, to_points
from tagloom.functions.values import MAX_EPOCH_MS
from tagloom.operators.joins import semi_join, null_safe_join, anti_join, stack
from tagloom.operators.time_joins import RangeJoinSpec, fan_out_join
from tagloom.plans.labels.activity import SNAPSHOT_WINDOW
from tagloom.plans.labels.application import start_all_labels
from tagloom.plans.labels.behaviour import (
    BEHAVIOUR_LABELS,
    BEHAVIOUR_SIGNALS,
    compute_behaviour_scores,
    latest_revisions,
    read_activity_records,
)
from tagloom.plans.labels.demographics import (
    BODY_JOIN_SPEC,
    DEMOGRAPHIC_SCHEMA,
    DEMOGRAPHIC_LABELS,
    demographic_labels,
)
from tagloom.plans.labels.purchases import (
    PURCHASE_LABELS,
    PURCHASE_SIGNALS,
    PurchaseModel,
    purchase_labels,
)
from tagloom.session import run_concurrently
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.pruning import prune_by_time_range, build_sort_key_filter
from tagloom.storage.scratch import materialize
from tagloom.streaming.following import consume_stores
from tagloom.streaming.incremental import IncrementalTable, new_matches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import State, Store

DEFAULT_JOIN_WINDOW = 5 * DAY_MS

PROFILE_SCHEMA = (
    "uid string, snapshot_ts_ms bigint, order_seq bigint, detail_seq bigint, user_seq bigint, "
    f"sup_seq bigint, age_level string, {DEMOGRAPHIC_SCHEMA}"
)
PROFILES = Store("profiles", f"{PROFILE_SCHEMA}, revision bigint", "json")
RETRACTED_PROFILES = Store(
    "withdrawn_profiles",
    "uid string, snapshot_ts_ms bigint, below_revision bigint",
    "json",
)
LABEL_HISTORY_STATE = State("labels", key="uid", layout=("label_day", "uid"))


def project_snapshots(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Project behaviour labels to the columns needed for a profile."""
    points = to_points(*BEHAVIOUR_SIGNALS).alias("behaviour_points")
    return snapshots.select("uid", expr("ts_ms AS snapshot_ts_ms"), points, *extra_cols)


def project_lines(lines: DataFrame) -> DataFrame:
    """Project purchase labels to the columns needed for a profile."""
    return lines.select(
        expr("user_id AS uid"),
        expr("ts_ms AS line_ts_ms"),
        "order_seq",
        "detail_seq",
        to_points(*PURCHASE_SIGNALS.values()).alias("purchase_points"),
    )


def make_line_join_spec(reach: int = DEFAULT_JOIN_WINDOW) -> RangeJoinSpec:
    """Return the range join spec between snapshots and order lines."""
    return RangeJoinSpec.within("uid", "snapshot_ts_ms", "line_ts_ms", reach)


def make_label_join_spec(reach: int = DEFAULT_JOIN_WINDOW) -> RangeJoinSpec:
    """Return the range join spec between snapshots and demographic labels."""
    return RangeJoinSpec.within("uid", "snapshot_ts_ms", "ts_ms", reach)


def with_age_level(joined_df: DataFrame) -> DataFrame:
    """Replace the snapshot and line points with the age band that has the highest total."""
    total_points = build_band_array("behaviour_points[{i}] + purchase_points[{i}]")
    scored_df = joined_df.withColumn("points", total_points).withColumn(
        "age_level", top_age_band("points")
    )
    return scored_df.drop("points", "behaviour_points", "purchase_points")


def merge_profiles(
    snapshots: DataFrame,
    lines: DataFrame,
    labels: DataFrame,
    reach: int = DEFAULT_JOIN_WINDOW,
) -> DataFrame:
    """Join three materialized inputs into profiles in batch mode.

    Labels are joined first. A snapshot matches few labels and many lines, so this order avoids
    shuffling the large output of the second join.
    """
    labelled_df = materialize(
        fan_out_join(snapshots, labels, make_label_join_spec(reach))
    )
    profiles_df = with_age_level(
        fan_out_join(labelled_df, lines, make_line_join_spec(reach))
    )
    return profiles_df.to(StructType.fromDDL(PROFILE_SCHEMA))


def plan_profile_inputs(
    tables: InputTables, start_ms: int, end_ms: int, reach: int, as_of: date
) -> list[Callable[[], DataFrame]]:
    """Return builders for the snapshots in ``[start_ms, end_ms)`` and the lines and labels in range.

    Later page views are never scored, but earlier ones count towards the totals. Lines are
    filtered by time only after deduplication, since a line may duplicate an arbitrarily old one.
    """
    min_ts_ms = start_ms - reach
    max_ts_ms = end_ms + reach

    def build_snapshots() -> DataFrame:
        scored_df = compute_behaviour_scores(
            tables, read_activity_records(tables).filter(col("ts") < end_ms)
        )
        return project_snapshots(scored_df.filter(col("ts_ms") >= start_ms))

    def build_lines() -> DataFrame:
        return project_lines(
            purchase_labels(tables).filter(col("ts_ms").between(min_ts_ms, max_ts_ms))
        )

    def build_labels() -> DataFrame:
        time_filter = col("ts_ms").between(
            min_ts_ms + BODY_JOIN_SPEC.lower, max_ts_ms + BODY_JOIN_SPEC.upper
        )
        labels_df = demographic_labels(
            tables.read(CHANGES_TOPIC).filter(time_filter), as_of
        )
        return labels_df.filter(col("ts_ms").between(min_ts_ms, max_ts_ms))

    return [build_snapshots, build_lines, build_labels]


def materialize_profile_inputs(
    tables: InputTables,
    start_ms: int = 0,
    end_ms: int = MAX_EPOCH_MS + 1,
    reach: int = DEFAULT_JOIN_WINDOW,
    as_of: date = DEFAULT_AS_OF,
) -> list[DataFrame]:
    """Materialize the snapshots, lines and labels for a time range (by default, all history)."""
    builders = plan_profile_inputs(tables, start_ms, end_ms, reach, as_of)
    return run_concurrently(
        tables.spark, *(lambda build=build: materialize(build()) for build in builders)
    )


def _store_and_fetch_history(
    batch: Batch, state_store: Store, incoming_df: DataFrame, reach: int
) -> IncrementalTable:
    """Write new labels to state and fetch the earlier ones that could share a profile with them."""
    new_df = batch.write(state_store, incoming_df)
    if batch.id == 0:
        return IncrementalTable(new_df, None)
    margin_ms = 2 * reach + SNAPSHOT_WINDOW
    history_df = batch.earlier(state_store, build_sort_key_filter(new_df, "uid"))
    pruned_df = prune_by_time_range(
        history_df, "label_ms", new_df, "label_ms", -margin_ms, margin_ms
    )
    return IncrementalTable(new_df, materialize(semi_join(pruned_df, new_df, ["uid"])))


def _apply_revisions(batch: Batch, snapshots: IncrementalTable) -> IncrementalTable:
    """Split snapshots into new or changed and unchanged, and retract the superseded ones."""
    if snapshots.first:
        return IncrementalTable(materialize(latest_revisions(snapshots.new)), None)
    previous_df = materialize(latest_revisions(snapshots.earlier))
    current_df = materialize(latest_revisions(previous_df.unionByName(snapshots.new)))
    compare_cols = ["uid", "snapshot_ts_ms", "behaviour_points"]
    stale_df = anti_join(previous_df, current_df, compare_cols)
    batch.write(
        RETRACTED_PROFILES, stale_df.withColumn("below_revision", lit(batch.id))
    )
    changed_df = anti_join(current_df, previous_df, compare_cols)
    unchanged_df = semi_join(current_df, previous_df, compare_cols)
    return IncrementalTable(materialize(changed_df), materialize(unchanged_df))


def _build_new_profiles(
    _batch: Batch,
    snapshots: IncrementalTable,
    lines: IncrementalTable,
    labels: IncrementalTable,
    reach: int,
) -> DataFrame:
    newly_labelled_df = new_matches(snapshots, labels, make_label_join_spec(reach))
    already_labelled_df = None
    if not snapshots.first:
        buyer_snapshots_df = semi_join(snapshots.earlier, lines.new, ["uid"])
        already_labelled_df = materialize(
            fan_out_join(
                buyer_snapshots_df, labels.earlier, make_label_join_spec(reach)
            )
        )
    labelled_snapshots = IncrementalTable(
        materialize(newly_labelled_df), already_labelled_df
    )
    return with_age_level(
        new_matches(labelled_snapshots, lines, make_line_join_spec(reach))
    )


def merge_label_streams(
    spark: SparkSession,
    job: Job,
    labels: str,
    reach: int,
    build_profiles: Callable[
        [Batch, IncrementalTable, IncrementalTable, IncrementalTable, int], DataFrame
    ],
    get_state_store: Callable[[Batch], Store],
) -> None:
    """Incrementally join snapshots, lines and labels, writing each batch's new profiles.

    ``get_state_store`` returns the store that a batch writes its input to and reads history from.
    """

    def process_batch(
        batch: Batch,
        behaviour_df: DataFrame,
        purchases_df: DataFrame,
        accounts_df: DataFrame,
    ) -> None:
        inputs_by_side = {
            "snapshot": project_snapshots(behaviour_df, "window_start", "revision"),
            "line": project_lines(purchases_df),
            "label": accounts_df,
        }

        def select_side(name: str, df: DataFrame) -> DataFrame:
            return df.filter(col("side") == name).select(*inputs_by_side[name].columns)

        incoming_df = stack(
            *(df.withColumn("side", lit(name)) for name, df in inputs_by_side.items())
        )
        event_time = coalesce("window_start", "line_ts_ms", "ts_ms")
        incoming_df = incoming_df.withColumns(
            {"label_ms": event_time, "label_day": floor_to_window(event_time, DAY_MS)}
        )
        combined_inputs = _store_and_fetch_history(
            batch, get_state_store(batch), incoming_df, reach
        )
        snapshots, lines, demographics = (
            combined_inputs.map(partial(select_side, name)) for name in inputs_by_side
        )
        revised_snapshots = _apply_revisions(batch, snapshots)
        profiles_df = build_profiles(
            batch, revised_snapshots, lines, demographics, reach
        )
        batch.write(PROFILES, profiles_df.withColumn("revision", lit(batch.id)))

    consume_stores(
        spark,
        job,
        labels,
        [BEHAVIOUR_LABELS, PURCHASE_LABELS, DEMOGRAPHIC_LABELS],
        process_batch,
    )


def start_profile_merge(
    tables: InputTables, job: Job, labels: str, reach_ms: int = DEFAULT_JOIN_WINDOW
) -> None:
    """Write profiles from the three label sets in the output location ``labels``.

    State never expires, so labels are merged however late they arrive.
    """
    merge_label_streams(
        tables.spark,
        job,
        labels,
        reach_ms,
        _build_new_profiles,
        lambda _: LABEL_HISTORY_STATE,
    )


def start_profiles(
    tables: InputTables,
    job: Job,
    reach_ms: int = DEFAULT_JOIN_WINDOW,
    model: PurchaseModel = PurchaseModel.LOOKUP,
    launches: bool = False,
    guests: bool = True,
    as_of: date = DEFAULT_AS_OF,
) -> None:
    """Run the pipeline from raw topics to profiles: build the three label sets, then merge them."""
    if model == PurchaseModel.CHAINED:
        raise ValueError(
            "the chained model has weights of its own and does not feed profiles"
        )
    start_all_labels(tables, job, model, launches, guests, as_of=as_of)
    job.catch_up()
    start_profile_merge(tables, job.stage("merge"), job.output, reach_ms)


def start_day_profiles(tables: InputTables, job: Job) -> None:
    """Run the profile pipeline with a one-day join window, counting app launches as activity."""
    start_profiles(tables, job, reach_ms=DAY_MS, launches=True)


def read_unretracted_rows(spark: SparkSession, output: str, store: Store) -> DataFrame:
    """Read an output store of the merge, excluding rows whose snapshot has been retracted."""
    snapshot_key = ["uid", "snapshot_ts_ms"]
    retractions_df = RETRACTED_PROFILES.read(spark, output)
    latest_retractions_df = retractions_df.groupBy(*snapshot_key).agg(
        F.max("below_revision").alias("below_revision")
    )
    joined_df = null_safe_join(
        store.read(spark, output), latest_retractions_df, snapshot_key, "left"
    )
    valid_df = joined_df.filter("revision >= coalesce(below_revision, 0)")
    return valid_df.drop("revision", "below_revision")


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the published profiles, excluding retracted ones."""
    return read_unretracted_rows(spark, output, PROFILES)


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles over the full history, joining lines and labels within five days of a snapshot."""
    return read_profiles(spark, run_once(start_profiles, spark, data_dir))


def user_profile_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles with a one-day join window, counting app launches as activity."""
    return read_profiles(spark, run_once(start_day_profiles, spark, data_dir))
