"""Tests for approximate and sampled results against exact counts and documented error bounds."""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagloom.plans.audiences.selection import (
    audience_control_sample,
    with_control_group,
)
from tagloom.plans.audiences.sizing import (
    audience_reach_approx,
    estimate_campaign_reach,
    write_reach_summaries,
)
from tagloom.plans.ingest.event_dedup import (
    FIRST_EVENTS,
    event_dedup_bounded,
    start_bounded_dedup,
)
from tagloom.plans.quality.lateness import QUANTILES, arrival_delay_quantiles
from tagloom.plans.traffic import search_terms, visitors
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tests.support import (
    assert_same_rows,
    query_expected_columns,
    data_dir,
    expected,
    delete_last_commits,
    to_sorted_rows,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(params=["given", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "given" else awkward_dir


def assert_close(estimate, distinct_values):
    assert abs(estimate - len(distinct_values)) <= max(2, 0.05 * len(distinct_values))


def run_in_batches(spark, shop, job, start_job, **options):
    """Run a job over the sample log in three micro-batches, then replay the last one."""
    log = pq.read_table(f"{data_dir('sf0.01')}/{LOG_TOPIC}.parquet").sort_by("seq")
    batch_size = log.num_rows // 3 + 1
    for offset in range(0, log.num_rows, batch_size):
        shop.add_file(LOG_TOPIC, log.slice(offset, batch_size))
    for _run in range(2):
        delete_last_commits(job)
        start_job(InputTables(spark, shop.folder, files_per_batch=1), job, **options)
        job.wait()


def test_rolling_visitor_estimates_are_within_tolerance(spark, folder):
    devices = defaultdict(list)
    for day, channel, device in query_expected_columns(
        folder, "page_views", "day", "ch", "mid"
    ):
        devices[day, channel].append(device)
    rows = visitors.rolling_visitors_approx(spark, folder).collect()
    assert Counter((row.event_date, row.ch) for row in rows) == Counter(devices.keys())
    for day, channel, view_count, daily_estimate, weekly_estimate in rows:
        weekly_devices = (
            devices.get((day - timedelta(days_ago), channel), [])
            for days_ago in range(7)
        )
        assert view_count == len(devices[day, channel])
        assert_close(daily_estimate, set(devices[day, channel]))
        assert_close(weekly_estimate, set().union(*weekly_devices))


def test_estimates_visitors_for_date_range_from_summaries(spark, tmp_path):
    start_date = date(2025, 4, 16)
    end_date = date(2025, 5, 3)
    folder = data_dir("sf0.01")
    summaries = visitors.write_visitor_summaries(
        InputTables(spark, folder), str(tmp_path)
    )
    views = query_expected_columns(folder, "page_views", "day", "ch", "mid")
    for channel, view_count, estimate in visitors.estimate_visitors_between(
        summaries, start_date, end_date
    ).collect():
        devices = [
            mid
            for day, ch, mid in views
            if ch == channel and start_date <= day <= end_date
        ]
        assert view_count == len(devices)
        assert_close(estimate, set(devices))


def exact_category_audiences(folder):
    category_by_sku = dict(
        query_expected_columns(folder, "sku_entries", "sku_id", "category3_id")
    )
    audiences = defaultdict(set)
    for item_type, item, device in query_expected_columns(
        folder, "page_views", "item_type", "item", "mid"
    ):
        if item_type == "sku_id" and category_by_sku.get(item) is not None:
            audiences[category_by_sku[item]].add(device)
    return audiences


def test_category_pair_reach_is_within_tolerance(spark, folder):
    audiences = exact_category_audiences(folder)
    rows = sorted(audience_reach_approx(spark, folder).collect())
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    category_estimates = {(row[side], row[side + 2]) for row in rows for side in (0, 1)}
    assert len(category_estimates) == len(audiences)
    for category, reach in category_estimates:
        assert_close(reach, audiences[category])
    for row in rows:
        assert_close(
            row.reach_either, audiences[row.category_a] | audiences[row.category_b]
        )


def test_estimates_category_union_reach_from_summaries(spark, tmp_path):
    audiences = exact_category_audiences(data_dir("sf0.01"))
    categories = sorted(audiences)[::5]
    summaries = write_reach_summaries(
        InputTables(spark, data_dir("sf0.01")), str(tmp_path)
    )
    reach = estimate_campaign_reach(summaries, categories).first().reach
    assert_close(reach, set().union(*(audiences[category] for category in categories)))


def test_delay_quantiles_are_within_rank_tolerance(spark, folder):
    delays = defaultdict(list)
    for day, arrived_at, ts in query_expected_columns(
        folder, "log_events", "day", "arrived_at", "ts"
    ):
        delays["log", day].append(
            (arrived_at - EPOCH) // timedelta(milliseconds=1) - ts
        )
    for op, source, ts_ms in query_expected_columns(
        folder, "row_changes", "op", "source", "ts_ms"
    ):
        if op != "r" and (source["ts_ms"] or 0) > 0:
            day = (EPOCH + timedelta(hours=8, milliseconds=ts_ms)).date()
            delays[f"db.{source['table']}", day].append(ts_ms - source["ts_ms"])
    rows = arrival_delay_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays)
    for row in rows:
        group = sorted(delays[row[:2]])
        assert (row.row_count, row.max_ms) == (len(group), group[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(group, row[name]) + 1
            max_rank = bisect.bisect(group, row[name])
            tolerance = 0.005 * len(group) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(group)
                <= max_rank + tolerance
            )


def assert_frequent_terms(result_df, folder):
    counts = Counter(
        term for (term,) in query_expected_columns(folder, "page_views", "term") if term
    )
    total, rows = counts.total(), result_df.collect()
    assert {row.term for row in rows} >= {
        t for t, n in counts.items() if n >= 0.01 * total
    }
    for term, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[term] >= 0.005 * total
        assert 0 <= counts[term] - estimate <= 0.001 * total


def test_frequent_terms(spark, folder):
    assert_frequent_terms(search_terms.frequent_terms_approx(spark, folder), folder)


def test_frequent_terms_are_not_counted_twice_on_resume(spark, shop, job):
    run_in_batches(spark, shop, job, search_terms.start_term_tracking)
    assert_frequent_terms(
        search_terms.read_frequent_terms(spark, job.output), data_dir("sf0.01")
    )


def test_bounded_dedup_is_exact_within_one_batch(spark, awkward_dir):
    exact_rows = expected(awkward_dir, "event_dedup_uid_ts")
    assert_same_rows(event_dedup_bounded(spark, awkward_dir), exact_rows)


def test_bounded_dedup_removes_all_duplicates_and_respects_loss_rate(spark, shop, job):
    run_in_batches(
        spark, shop, job, start_bounded_dedup, expected_events=9000, loss_rate=0.01
    )
    exact_rows = set(to_sorted_rows(expected(data_dir("sf0.01"), "event_dedup_uid_ts")))
    actual_rows = to_sorted_rows(FIRST_EVENTS.read(spark, job.output))
    assert len(set(actual_rows)) == len(actual_rows) >= 0.99 * len(exact_rows)
    assert exact_rows.issuperset(actual_rows)
    start_bounded_dedup(InputTables(spark, shop.deliver()), job, expected_events=10)
    with pytest.raises(StreamingQueryException, match="options have changed"):
        job.wait()


def test_control_group_samples_ten_percent_of_each_stratum(cramped, folder):
    rows = audience_control_sample(cramped, folder).collect()
    users = query_expected_columns(folder, "accounts", "uid", "gender", "band")
    assert to_sorted_rows(row[:3] for row in rows) == to_sorted_rows(users)
    control_counts = Counter(row[1:3] for row in rows if row.in_control)
    stratum_sizes = Counter(user[1:] for user in users)
    assert control_counts == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }


def test_control_sampling_is_uniform_and_deterministic_per_seed(spark):
    users_df = spark.range(3000).selectExpr(
        "CAST(id AS string) AS uid", "'all' AS stratum"
    )

    def sample_control_uids(df, seed):
        control_df = with_control_group(df, ["stratum"], share=0.07, seed=seed).filter(
            "in_control"
        )
        return {int(row.uid) for row in control_df.collect()}

    control_uids = sample_control_uids(users_df, seed=1)
    assert len(control_uids) == 210
    assert 0.35 <= sum(uid < 1500 for uid in control_uids) / 210 <= 0.65
    assert sample_control_uids(users_df.repartition(3), seed=1) == control_uids
    assert len(sample_control_uids(users_df, seed=2) & control_uids) < 50
