"""Windowed traffic reports, persisted in tables that are corrected when late data arrives.

Distinct counts are not additive, so the traffic report stores visitors and visits as bitmaps. Each
batch writes its own bitmaps without reading existing ones, and merging them gives exact roll-ups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lag, lit, stack

from tagloom.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_to_window,
    epoch_to_local_ms,
    window_columns,
)
from tagloom.functions.values import is_non_empty
from tagloom.operators.bitmaps import bitmap_cardinality, bitmap_position
from tagloom.plans.ingest.new_visitors import compute_device_first_days, repair_new_flag
from tagloom.sources.log import parse_cart_adds, events, page_views
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.keyed import earliest, share_across_branches, with_history
from tagloom.streaming.store import Store
from tagloom.streaming.totals import WINDOW_KEYS, AdditiveReport

_SEGMENT_COLUMNS = ("vc", "ch", "ar", "is_new")

_PAGE_ID_BY_METRIC = {"home_uv_ct": "home", "good_detail_uv_ct": "good_detail"}
PAGE_VISITORS = AdditiveReport(
    "page_visitors", WINDOW_KEYS, dict.fromkeys(_PAGE_ID_BY_METRIC, "bigint")
)
LOGINS = AdditiveReport("logins", WINDOW_KEYS, {"back_ct": "bigint", "uu_ct": "bigint"})
CART_USERS = AdditiveReport("cart_users", WINDOW_KEYS, {"cart_add_uu_ct": "bigint"})


def _window_start(window_ms: int) -> Column:
    return floor_to_window(epoch_to_local_ms(col("ts")), window_ms)


def _merge_traffic_aggregates(
    cells: DataFrame, by: Sequence[str] = _SEGMENT_COLUMNS
) -> DataFrame:
    bitmap_unions = (bit_or(name).alias(name) for name in ("visitors", "visits"))
    sums = (F.sum(name).alias(name) for name in ("pv_ct", "dur_sum"))
    return cells.groupBy("window_start", "window_ms", *by, "word").agg(
        *bitmap_unions, *sums
    )


TRAFFIC = Store(
    "traffic",
    "window_start bigint, window_ms bigint, vc string, ch string, ar string, is_new string, "
    "word string, visitors bigint, visits bigint, pv_ct bigint, dur_sum bigint",
    merge=_merge_traffic_aggregates,
)


def build_traffic_aggregates(views: DataFrame, window_ms: int) -> DataFrame:
    """Aggregate page views into ``TRAFFIC`` rows.

    View counts and durations are stored on the row of the visitor's bitmap word.
    """
    (device_word, device_bit), (visit_word, visit_bit) = bitmap_position(
        "mid"
    ), bitmap_position("sid")
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    device_values = device_word, device_bit, zero, one, coalesce("during_time", zero)
    stacked = stack(lit(2), *device_values, visit_word, zero, visit_bit, zero, zero)
    bitmap_rows = views.select(
        _window_start(window_ms).alias("window_start"),
        lit(window_ms).alias("window_ms"),
        *_SEGMENT_COLUMNS,
        stacked.alias("word", "visitors", "visits", "pv_ct", "dur_sum"),
    )
    return _merge_traffic_aggregates(bitmap_rows.dropna(subset=["word"]))


def start_traffic_report(
    tables: InputTables, job: Job, window_ms: int = HOUR_MS
) -> None:
    """Aggregate visitors, visits, views and time on page by window, version, channel, area and ``is_new``."""

    def process_batch(batch: Batch, views: DataFrame, first_days: DataFrame) -> None:
        batch.write(
            TRAFFIC,
            build_traffic_aggregates(repair_new_flag(views, first_days), window_ms),
        )

    log_events = share_across_branches(
        events(
            tables.stream(LOG_TOPIC), *_SEGMENT_COLUMNS, "sid", "during_time", "start"
        )
    )
    views = log_events.filter("start IS NULL").drop("start")
    job.for_each_update(
        process_batch, views=views, first_days=compute_device_first_days(log_events)
    )


def read_traffic(
    spark: SparkSession,
    output: str,
    window_ms: int | None = None,
    by: Sequence[str] = _SEGMENT_COLUMNS,
) -> DataFrame:
    """Read the traffic report, or an exact roll-up to a multiple of its window or fewer dimensions."""
    aggregates = TRAFFIC.read(spark, output)
    if window_ms is not None:
        window_start = floor_to_window(col("window_start"), window_ms)
        aggregates = aggregates.withColumns(
            {"window_start": window_start, "window_ms": lit(window_ms)}
        )
    if window_ms is not None or tuple(by) != _SEGMENT_COLUMNS:
        aggregates = _merge_traffic_aggregates(aggregates, by)
    totals = aggregates.groupBy("window_start", "window_ms", *by).agg(
        bitmap_cardinality("visitors").alias("uv_ct"),
        bitmap_cardinality("visits").alias("sv_ct"),
        F.sum("pv_ct").alias("pv_ct"),
        F.sum("dur_sum").alias("dur_sum"),
    )
    window_cols = window_columns(col("window_start"), col("window_ms"))
    return totals.select(*window_cols, *totals.columns[2:])


def read_daily_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Read the traffic report by day and channel, counting each visitor once per day."""
    return read_traffic(spark, output, DAY_MS, ["ch"])


def _get_daily_first_seen_updates(
    stream: DataFrame, key_columns: Sequence[str], all_days: bool = False
) -> DataFrame:
    """Return the first-seen ``ts`` history of each key and ``day`` whose value changed in a batch.

    With ``all_days``, also include the key's other days. Later events on the same day emit no rows.
    """
    first_seen = earliest(
        stream.withColumn("day", _window_start(DAY_MS)), [*key_columns, "day"], "ts"
    )
    return with_history(
        first_seen.filter("moved").drop("moved"),
        key_columns if all_days else [*key_columns, "day"],
    )


def _count_in_windows(
    job: Job,
    report: AdditiveReport,
    firsts: DataFrame,
    window_ms: int,
    **metric_conditions: Column,
) -> None:
    metric_cols = [
        condition.cast("int").alias(name)
        for name, condition in metric_conditions.items()
    ]
    window_cols = window_columns(_window_start(window_ms), window_ms)

    def compute_counts(history: DataFrame) -> DataFrame:
        per_day = history.groupBy(*history.drop("ts", "new").columns)
        return per_day.agg(F.min("ts").alias("ts")).select(*window_cols, *metric_cols)

    def process_batch(batch: Batch, times: DataFrame) -> None:
        report.correct(
            batch, compute_counts(times.filter("NOT new")), compute_counts(times)
        )

    job.for_each_update(process_batch, times=firsts)


def start_page_visitors(
    tables: InputTables, job: Job, window_ms: int = HOUR_MS
) -> None:
    """Count daily unique devices on the home and product pages, in the window of their first view."""
    stream = page_views(tables.stream(LOG_TOPIC), "page_id")
    views = stream.filter(col("page_id").isin(*_PAGE_ID_BY_METRIC.values()))
    page_conditions = {
        metric: col("page_id") == page_id
        for metric, page_id in _PAGE_ID_BY_METRIC.items()
    }
    first_seen = _get_daily_first_seen_updates(views, ["mid", "page_id"])
    _count_in_windows(job, PAGE_VISITORS, first_seen, window_ms, **page_conditions)


def start_logins(
    tables: InputTables, job: Job, window_ms: int = HOUR_MS, days_away: int = 7
) -> None:
    """Count daily unique users and those returning after ``days_away`` full days of inactivity.

    A late-arriving login can change whether a later one counts as a return, so all of the user's
    days are re-evaluated. The history holds about one row per user and day.
    """
    views = page_views(tables.stream(LOG_TOPIC), "uid").filter(is_non_empty("uid"))
    previous_day = lag("day").over(Window.partitionBy("uid").orderBy("day"))
    is_returning = col("day") - previous_day > days_away * DAY_MS
    first_seen = _get_daily_first_seen_updates(views, ["uid"], all_days=True)
    _count_in_windows(
        job, LOGINS, first_seen, window_ms, back_ct=is_returning, uu_ct=lit(True)
    )


def start_cart_users(tables: InputTables, job: Job, window_ms: int = HOUR_MS) -> None:
    """Count daily unique add-to-cart users, in the window of their first add."""
    first_seen = _get_daily_first_seen_updates(
        parse_cart_adds(tables.stream(LOG_TOPIC)), ["uid"]
    )
    _count_in_windows(job, CART_USERS, first_seen, window_ms, cart_add_uu_ct=lit(True))


def traffic_by_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly traffic report over the full log."""
    return read_traffic(spark, run_once(start_traffic_report, spark, data_dir))


def home_detail_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily unique visitors to the home and product pages, by first-seen hour."""
    return PAGE_VISITORS.read(spark, run_once(start_page_visitors, spark, data_dir))


def user_login_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily unique and returning users, by first-seen hour."""
    return LOGINS.read(spark, run_once(start_logins, spark, data_dir))


def cart_add_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily unique add-to-cart users, by the hour of their first add."""
    return CART_USERS.read(spark, run_once(start_cart_users, spark, data_dir))
