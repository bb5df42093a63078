"""Behaviour labels (``base2``): activity snapshots, scored by device and search interest.

A snapshot covers all of an account's views up to the end of a two-minute window, so a late view
changes its own window and every later one. The job republishes those snapshots with a higher
``revision``. Consumers keep the highest revision per ``uid`` and ``window_start``.

The search interest lookup uses the account's full comma-separated set of terms as the join key.
An account with two distinct terms is therefore scored as having no interest; see the
``search_interest_scores`` report for per-term scores.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, split

from tagloom.functions.scores import band_schema
from tagloom.operators.dedupe import get_last_per_key
from tagloom.operators.joins import lookup
from tagloom.operators.ranking import top_k
from tagloom.operators.scorecard import Scorecard
from tagloom.plans.catalog.lookups import load_interests, load_scorecard
from tagloom.plans.labels import activity
from tagloom.plans.labels.snapshots import (
    build_changed_snapshots,
    compute_history_updates,
    compute_window_updates,
)
from tagloom.session import submit_async, run_concurrently
from tagloom.sources.log import validate_events, page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted, filter_rejected
from tagloom.storage.scratch import materialize
from tagloom.streaming.incremental import Transform
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import share_across_branches
from tagloom.streaming.rejects import set_aside
from tagloom.streaming.store import Store

BEHAVIOUR_SIGNALS = ("device", "search")
SNAPSHOT_KEY = ("uid", "window_start")


def latest_revisions(snapshots: DataFrame) -> DataFrame:
    """Return the latest revision of each snapshot."""
    return get_last_per_key(snapshots, SNAPSHOT_KEY, ["revision"])


BEHAVIOUR_LABELS = Store(
    "base2",
    f"uid string, window_start bigint, revision bigint, ts_ms bigint, {activity.ACTIVITY_SCHEMA}, "
    "judge_os string, b1_category string, search_category string, "
    + band_schema(*BEHAVIOUR_SIGNALS),
    "json",
    merge=latest_revisions,
    announced=True,
)

# The OS used to score an account: iOS, then Android, otherwise the first in sort order.
_CLASSIFY_OS_SQL = """
    CASE WHEN array_contains(os, 'iOS') THEN 'iOS'
         WHEN array_contains(os, 'Android') THEN 'Android'
         ELSE get(os, 0) END
"""


def score_snapshots(
    snapshots: DataFrame, interests: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Score snapshots by their ``os`` and ``search_item`` sets, and convert the sets to strings."""
    classified = activity.sets_as_text(
        snapshots.withColumn("judge_os", expr(_CLASSIFY_OS_SQL))
    )
    enriched = lookup(
        classified, interests.withColumnRenamed("term", "search_item"), "search_item"
    )
    return scorecard.score(
        enriched,
        device=("device", col("judge_os")),
        search=("search", col("search_category")),
    )


def read_activity_records(tables: InputTables) -> DataFrame:
    """Read the activity records of all page views in the log, including duplicates."""
    return activity.to_activity_records(
        page_views(tables.read(LOG_TOPIC), *activity.VIEW_FIELDS)
    )


def _get_score_relevant_occurrences(
    value_stats: DataFrame, interests: DataFrame
) -> DataFrame:
    """Return only the first occurrences that can affect a score.

    Once an account has more terms than any category name has comma-separated parts, its
    concatenated terms can never match a name again. Further terms have no effect and are dropped.
    """
    max_parts = interests.agg(F.max(size(split("term", ",")))).first()[0] or 0
    os_occurrences = activity.get_first_occurrences(
        activity.explode_value_occurrences(value_stats, "since", ["os"])
    )
    term_occurrences = activity.get_first_occurrences(
        activity.explode_value_occurrences(value_stats, "since", ["search_item"])
    )
    earliest_terms = top_k(
        term_occurrences, ["uid"], ["since", "value"], max_parts + 1, "_rank"
    ).drop("_rank")
    return os_occurrences.unionByName(earliest_terms)


def compute_behaviour_scores(
    tables: InputTables, records: DataFrame, latest_only: bool = False
) -> DataFrame:
    """Batch-compute ``uid``, ``ts_ms`` and scores for all snapshots, or for each account's latest.

    ``views`` counts the records since the previous row. Duplicates affect nothing else, so callers
    that do not need the count can skip the deduplication shuffle.
    """
    fields = ["os", "search_item"]
    group_keys = ["uid"] if latest_only else list(SNAPSHOT_KEY)
    aggregates = F.sum("views").alias("views"), F.max("ts_ms").alias("ts_ms")
    by_value = activity.assign_snapshot_windows(records, *fields).groupBy(
        *group_keys, *fields
    )
    interests, scorecard, value_stats = run_concurrently(
        tables.spark,
        partial(load_interests, tables),
        partial(load_scorecard, tables),
        partial(materialize, by_value.agg(F.min("ts_ms").alias("since"), *aggregates)),
    )
    totals = value_stats.groupBy(*group_keys).agg(*aggregates)
    occurrences = _get_score_relevant_occurrences(value_stats, interests)
    snapshots = activity.with_cumulative_sets(totals, occurrences, "ts_ms", fields)
    return score_snapshots(snapshots, interests, scorecard).drop(*fields)


def load_snapshot_scorer(tables: InputTables) -> Transform:
    """Start loading interests and weights in the background and bind ``score_snapshots`` to them."""
    interests_future = submit_async(tables.spark, load_interests, tables)
    scorecard_future = submit_async(tables.spark, load_scorecard, tables)
    return lambda snapshots: score_snapshots(
        snapshots, interests_future.result(), scorecard_future.result()
    )


def start_behaviour_labels(
    tables: InputTables,
    job: Job,
    launches: bool = False,
    guests: bool = True,
    scored: bool = True,
) -> None:
    """Write activity snapshots from the log.

    ``launches`` counts app launches as views, ``guests`` includes the shared guest account,
    and ``scored`` adds the device and search scores.
    """
    finalize = load_snapshot_scorer(tables) if scored else activity.sets_as_text

    def publish(batch: Batch, windows: DataFrame, histories: DataFrame) -> None:
        snapshots = finalize(build_changed_snapshots(windows, histories))
        batch.write(BEHAVIOUR_LABELS, snapshots.withColumn("revision", lit(batch.id)))

    def process_batch(batch: Batch, rejects: DataFrame, **updates: DataFrame) -> None:
        run_concurrently(
            batch.spark,
            partial(set_aside, batch, BEHAVIOUR_LABELS, rejects),
            partial(publish, batch, **updates),
        )

    validated = share_across_branches(
        validate_events(tables.stream(LOG_TOPIC), "start", *activity.VIEW_FIELDS)
    )
    views = filter_accepted(
        validated if launches else validated.filter("start IS NULL")
    )
    records = activity.to_activity_records(views, guests=guests)
    job.for_each_update(
        process_batch,
        rejects=filter_rejected(validated),
        windows=compute_window_updates(records),
        histories=compute_history_updates(records),
    )


def read_behaviour_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest revision of each published snapshot."""
    return BEHAVIOUR_LABELS.read(spark, output).drop("window_start", "revision")


def page_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job once and return its behaviour labels."""
    return read_behaviour_labels(
        spark, run_once(start_behaviour_labels, spark, data_dir)
    )
