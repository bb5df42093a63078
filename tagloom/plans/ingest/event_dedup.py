"""Deduplicate events by account and timestamp, either exactly or with Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.functions.clock import HOUR_MS, floor_to_window
from tagloom.operators.dedupe import get_first_per_key
from tagloom.operators.sketches import BloomFilter
from tagloom.sources.log import parse_signed_in_events
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.storage.scratch import materialize
from tagloom.streaming.incremental import deduplicate_across_batches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import State, Store

EVENT_KEY = ("ts", "uid")
FIRST_EVENTS = Store(
    "first_events",
    "uid string, ts bigint, seq bigint, mid string, page_id string",
    layout=("ts",),
)


def start_exact_dedup(tables: InputTables, job: Job) -> None:
    """Write the first event per account and millisecond, however late its duplicates arrive."""

    def process_batch(batch: Batch, events: DataFrame) -> None:
        deduplicate_across_batches(batch, FIRST_EVENTS, events, EVENT_KEY)

    job.for_each_batch(
        parse_signed_in_events(tables.stream(LOG_TOPIC), "page_id"), process_batch
    )


def start_bounded_dedup(
    tables: InputTables,
    job: Job,
    expected_events: int,
    loss_rate: float = 0.001,
    period_ms: int = HOUR_MS,
) -> None:
    """Deduplicate events across batches using one Bloom filter per ``period_ms`` window of ``ts``.

    Duplicates are always dropped, and a batch reads only the filters for its own windows. With up
    to ``expected_events`` per window, false positives drop at most a ``loss_rate`` fraction of
    unique events; the default uses about 18 bits per expected event. A job must be resumed with
    the same parameters.
    """
    bloom = BloomFilter(EVENT_KEY, expected_events, loss_rate, period_ms)
    state_name = f"filter_{bloom.blocks}x{len(bloom.words)}_per_{period_ms}"
    bloom_state = State(state_name, layout=("block",), merge=bloom.merge)

    def process_batch(batch: Batch, events: DataFrame) -> None:
        deduplicated = get_first_per_key(events, EVENT_KEY, ["seq"])
        previous_filters = batch.earlier(bloom_state)
        if previous_filters is not None:
            deduplicated = bloom.unseen(materialize(deduplicated), previous_filters)
        batch.write(bloom_state, bloom.build(batch.write(FIRST_EVENTS, deduplicated)))

    job.for_each_batch(
        parse_signed_in_events(tables.stream(LOG_TOPIC), "page_id"), process_batch
    )


def event_dedup_uid_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event per account and millisecond, using exact deduplication."""
    return FIRST_EVENTS.read(spark, run_once(start_exact_dedup, spark, data_dir))


def event_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events deduplicated with Bloom filters sized for the log's peak hour."""
    events_by_hour = parse_signed_in_events(
        InputTables(spark, data_dir).read(LOG_TOPIC)
    ).groupBy(floor_to_window(col("ts"), HOUR_MS))
    peak_hourly_count = events_by_hour.count().agg(F.max("count")).first()[0] or 0
    output = run_once(
        start_bounded_dedup, spark, data_dir, expected_events=peak_hourly_count
    )
    return FIRST_EVENTS.read(spark, output)
