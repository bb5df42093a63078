"""Tests for bounded-state jobs against row-by-row reference implementations."""

from __future__ import annotations

import itertools
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tagloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tagloom.operators.time_joins import RangeJoinSpec
from tagloom.plans.labels import expiring
from tagloom.plans.labels.behaviour import read_behaviour_labels
from tagloom.plans.profiles.bounded import (
    profile_with_late_drops,
    read_late_scores,
    start_bounded_profiles,
)
from tagloom.plans.profiles.merge import read_profiles
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, FileSource, InputTables
from tagloom.streaming import store
from tagloom.streaming.incremental import append_increment
from tagloom.streaming.job import Batch
from tagloom.streaming.watermarks import (
    advance_clock,
    with_retention,
    interval_join_streams,
)
from tests.support import (
    MIDNIGHT_MS,
    TOPICS,
    ShopFixture,
    assert_same_rows,
    query_expected_columns,
    data_dir,
    expected,
    delete_last_commits,
    frame,
    to_sorted_rows,
)

PAIR_COLUMNS = ("uid", "snapshot_ts_ms", "order_seq", "detail_seq")


def run_with_midway_crash(spark, shop, job, start_job):
    """Run a job over the sample topics, simulating a crash and restart halfway through."""
    for half in range(2):
        for topic in TOPICS:
            rows = pq.read_table(f"{data_dir('sf0.01')}/{topic}.parquet").sort_by("seq")
            midpoint = rows.num_rows // 2
            shop.add_file(
                topic, rows.slice(midpoint) if half else rows.slice(0, midpoint)
            )
        delete_last_commits(job)
        start_job(InputTables(spark, shop.folder), job)
        job.wait()


class ReferenceTtlState:
    """Keyed value state with a TTL measured in whole seconds since the last write."""

    def __init__(self, ttl_ms):
        self.ttl, self.entries = ttl_ms // SECOND_MS, {}

    def get(self, key, clock_ms):
        value, written_at = self.entries.get(key, (None, 0))
        return value if clock_ms // SECOND_MS < written_at + self.ttl else None

    def put(self, key, clock_ms, value):
        self.entries[key] = value, clock_ms // SECOND_MS


def replay_flags(folder):
    state = ReferenceTtlState(10 * SECOND_MS)
    events = query_expected_columns(
        folder, "log_events", "seq", "mid", "ts", "day", "is_new", "arrived_at"
    )
    for seq, mid, ts, day, is_new, arrived_at in sorted(events):
        clock_ms = int(arrived_at.timestamp()) * SECOND_MS
        first_day = state.get(mid, clock_ms)
        if first_day is None:
            state.put(mid, clock_ms, day if is_new == "1" else day - timedelta(1))
        elif is_new == "1" and day != first_day:
            is_new = "0"
        yield "visitor_flag", mid, seq, ts, first_day is not None, is_new, None


def replay_newer_versions(kind, rows, clock_by_seq, ttl_ms):
    state = ReferenceTtlState(ttl_ms)
    for seq, partner_seq, key, ts_ms, version in sorted(rows):
        latest_version = state.get(key, clock_by_seq[seq])
        if latest_version is None or version > latest_version:
            state.put(key, clock_by_seq[seq], version)
            yield kind, key, seq, ts_ms, latest_version is not None, None, partner_seq


def replay_expiring_labels(folder):
    images = sorted(
        query_expected_columns(folder, "row_images", "seq", "ts_ms", "table_name", "id")
    )
    images = [
        image
        for image in images
        if image[2] in ("order_info", "order_detail", "user_info")
    ]
    running_max_ts = itertools.accumulate((image[1] for image in images), max)
    clock_by_seq = {
        image[0]: clock for image, clock in zip(images, running_max_ts, strict=True)
    }
    accounts = [
        (seq, None, key, ts, ts)
        for seq, ts, table, key in images
        if table == "user_info"
    ]
    pairs = query_expected_columns(
        folder,
        "order_pairs",
        "order_seq",
        "detail_seq",
        "order_detail_id",
        "ts_ms",
        "create_time",
    )
    order_lines = [
        (max(a, b), min(a, b), key, ts, create_time or 0)
        for a, b, key, ts, create_time in pairs
    ]
    return [
        *replay_flags(folder),
        *replay_newer_versions("order_line", order_lines, clock_by_seq, HOUR_MS),
        *replay_newer_versions("account", accounts, clock_by_seq, DAY_MS),
    ]


def test_expiring_labels_match_reference_on_edge_cases(cramped, awkward_dir):
    result_df = expiring.labels_with_state_expiry(cramped, awkward_dir)
    assert_same_rows(result_df, replay_expiring_labels(awkward_dir))


def test_expiring_labels_resume_after_crash(spark, shop, job):
    run_with_midway_crash(spark, shop, job, expiring.start_expiring_labels)
    result_df = expiring.read_expiring_labels(spark, job.output)
    assert_same_rows(result_df, replay_expiring_labels(data_dir("sf0.01")))


def test_state_persists_across_batches_and_reads_do_not_refresh_ttl(spark, shop, job):
    for elapsed in (0, 9 * SECOND_MS, 10 * SECOND_MS):
        shop.event(
            MIDNIGHT_MS + DAY_MS * bool(elapsed),
            arrived_ms=MIDNIGHT_MS + elapsed,
            is_new="1",
        )
        shop.change("user_info", MIDNIGHT_MS + elapsed, id="clock")
        shop.change("user_info", MIDNIGHT_MS, id="resent")
        shop.deliver()
    tables = InputTables(spark, shop.folder, files_per_batch=1)
    expiring.start_expiring_labels(tables, job, account_ttl_ms=10 * SECOND_MS)
    job.wait()
    rows = expiring.read_expiring_labels(spark, job.output).orderBy("seq").collect()
    assert [row.is_new for row in rows if row.kind == "visitor_flag"] == ["1", "0", "1"]
    assert [row.remembered for row in rows if row.key == "resent"] == [False, False]


def get_on_time_seqs(arrivals):
    """Return the ``seq`` of each row at most three seconds behind the running max event time."""
    events = sorted((seq, ts) for seq, ts in arrivals if ts is not None)
    running_max_ts = itertools.accumulate((ts for _, ts in events), max)
    return [
        seq
        for (seq, ts), clock in zip(events, running_max_ts, strict=True)
        if clock - ts <= 3000
    ]


def copy_without_late_rows(folder, output_dir: Path) -> str:
    """Copy the input tables, keeping only rows that pass the validity and lateness filters."""
    source_tables = ("order_info", "order_detail", "user_info", "user_info_sup_msg")
    changes = query_expected_columns(
        folder, "row_versions", "seq", "ts_ms", "table_name"
    )
    on_time_seqs = {
        LOG_TOPIC: get_on_time_seqs(
            query_expected_columns(folder, "log_events", "seq", "ts")
        ),
        CHANGES_TOPIC: get_on_time_seqs(
            (seq, ts_ms) for seq, ts_ms, table in changes if table in source_tables
        ),
    }
    on_time_shop = ShopFixture(output_dir, data_dir("sf0.01"))
    for topic, seqs in on_time_seqs.items():
        rows = pq.read_table(f"{folder}/{topic}.parquet")
        on_time_shop.add_file(topic, rows.filter(pc.is_in(rows["seq"], pa.array(seqs))))
    return on_time_shop.folder


def test_bounded_profiles_resume_and_record_dropped_rows(spark, shop, job, tmp_path):
    run_with_midway_crash(spark, shop, job, start_bounded_profiles)
    on_time_dir = copy_without_late_rows(data_dir("sf0.01"), tmp_path / "punctual")
    assert_same_rows(
        read_behaviour_labels(spark, job.output),
        expected(on_time_dir, "page_label_job"),
    )
    order_lines = query_expected_columns(
        on_time_dir, "order_label_lookup_job", "user_id", "ts_ms", *PAIR_COLUMNS[2:]
    )
    expected_pairs = {
        (uid, view_ts, *line_seqs)
        for uid, view_ts in query_expected_columns(
            on_time_dir, "page_label_job", "uid", "ts_ms"
        )
        for buyer_id, order_ts, *line_seqs in order_lines
        if uid == buyer_id and abs(view_ts - order_ts) <= 5 * DAY_MS
    }
    late_pairs = set(
        to_sorted_rows(read_late_scores(spark, job.output).select(*PAIR_COLUMNS))
    )
    on_time_pairs = set(
        to_sorted_rows(
            spark.read.parquet(f"{job.checkpoint}/merge/state/scores").select(
                *PAIR_COLUMNS
            )
        )
    )
    assert (
        late_pairs | on_time_pairs == expected_pairs and not late_pairs & on_time_pairs
    )
    exact_rows = [
        tuple(row.values())
        for row in expected(on_time_dir, "user_profile_job").to_pylist()
    ]
    expected_rows = [row for row in exact_rows if row[:4] in on_time_pairs]
    assert len(expected_rows) > 1000
    assert_same_rows(read_profiles(spark, job.output), expected_rows)
    dropped_rows = (
        spark.read.json(f"{job.output}/changes_rejected")
        .filter("verdict = 'late'")
        .collect()
    )
    audit_rows = query_expected_columns(data_dir("sf0.01"), "late_change_audit", "seq")
    assert dropped_rows and {(row.seq,) for row in dropped_rows} <= set(audit_rows)


def test_allowed_lateness_boundary_is_inclusive(spark, shop):
    shop.change("user_info", MIDNIGHT_MS, id=1)
    shop.change("user_info_sup_msg", MIDNIGHT_MS, uid=1)
    shop.change("order_info", MIDNIGHT_MS + MINUTE_MS, id=1, user_id=1)
    # An invalid change record must not advance the event-time clock.
    shop.change("order_info", MIDNIGHT_MS + 9 * DAY_MS, id=None)
    boundary_seq = shop.change(
        "order_detail", MIDNIGHT_MS + MINUTE_MS - 3000, id=1, order_id=1
    )
    shop.change("order_detail", MIDNIGHT_MS + MINUTE_MS - 3001, id=2, order_id=1)
    shop.change("order_info", MIDNIGHT_MS + DAY_MS, id=2, user_id=1)
    next_day_seq = shop.change("order_detail", MIDNIGHT_MS + DAY_MS, id=3, order_id=2)
    shop.event(MIDNIGHT_MS, uid=1)
    result_df = profile_with_late_drops(spark, shop.deliver()).select(
        "snapshot_ts_ms", "detail_seq"
    )
    assert_same_rows(
        result_df, [(MIDNIGHT_MS, boundary_seq), (MIDNIGHT_MS, next_day_seq)]
    )


def test_score_over_five_seconds_out_of_order_goes_to_late_output(spark, shop, job):
    view_offsets_ms = {"late": 0, "just in time": 1, "first to buy": 5001}
    for uid, elapsed in view_offsets_ms.items():
        shop.event(MIDNIGHT_MS + elapsed, uid=uid)
    for minutes, uid in enumerate(reversed(view_offsets_ms), 1):
        ts_ms = MIDNIGHT_MS + minutes * MINUTE_MS
        shop.change("user_info", ts_ms, id=uid)
        shop.change("user_info_sup_msg", ts_ms, uid=uid)
        shop.change("order_info", ts_ms, id=uid, user_id=uid)
        shop.change("order_detail", ts_ms, id=uid, order_id=uid)
    job.run(start_bounded_profiles, InputTables(spark, shop.deliver()))
    on_time_df = read_profiles(spark, job.output).select("uid")
    assert_same_rows(on_time_df, [("just in time",), ("first to buy",)])
    late_df = read_late_scores(spark, job.output).select("uid", "clock_ms")
    assert_same_rows(late_df, [("late", MIDNIGHT_MS + 5001)])


def test_label_is_retained_across_batches_for_twice_the_join_interval(
    narrow, shop, job
):
    def add_user(uid, day):
        shop.change("user_info", MIDNIGHT_MS + day * DAY_MS, id=uid)
        shop.change("user_info_sup_msg", MIDNIGHT_MS + day * DAY_MS, uid=uid)

    def add_order(uid, day):
        shop.change("order_info", MIDNIGHT_MS + day * DAY_MS, id=uid, user_id=uid)
        shop.change("order_detail", MIDNIGHT_MS + day * DAY_MS, id=uid, order_id=uid)

    add_user("a", 0)
    shop.event(MIDNIGHT_MS + 4 * DAY_MS, uid="a")
    shop.event(MIDNIGHT_MS + 7 * DAY_MS, uid="b")
    add_order("c", 7)
    add_user("d", 7)
    job.run(start_bounded_profiles, InputTables(narrow, shop.deliver()))
    add_order("a", 8)
    job.run(start_bounded_profiles, InputTables(narrow, shop.deliver()))
    assert_same_rows(read_profiles(narrow, job.output).select("uid"), [("a",)])


@pytest.mark.parametrize("compact_every", [2, 16])
def test_match_horizon_is_independent_of_compaction_interval(
    spark, shop, job, monkeypatch, compact_every
):
    monkeypatch.setattr(store, "COMPACT_EVERY", compact_every)
    shop.change("order_info", MIDNIGHT_MS, id=1)
    shop.deliver()
    for elapsed in (HOUR_MS, HOUR_MS + 1):
        shop.change("user_info", MIDNIGHT_MS + elapsed, id="clock")
        shop.change("order_detail", MIDNIGHT_MS, id=elapsed, order_id=1)
        shop.deliver()
    changes_source = FileSource(
        f"{shop.folder}/{CHANGES_TOPIC}.parquet", files_per_batch=1
    )
    tables = InputTables(spark, shop.folder, {CHANGES_TOPIC: changes_source})
    job.run(expiring.start_expiring_labels, tables, match_horizon_ms=HOUR_MS)
    assert_same_rows(
        expiring.DEDUPLICATED_LINES.read(spark, job.output).select("key"),
        [(str(HOUR_MS),)],
    )


def test_watermarked_join_evicts_expired_state(spark, shop, job):
    for hour in range(50):
        shop.envelope("any", op="c", ts_ms=MIDNIGHT_MS + hour * HOUR_MS)
    stream_df = InputTables(spark, shop.deliver()).stream(CHANGES_TOPIC)
    join_inputs = stream_df.selectExpr("op", "ts_ms AS t"), stream_df.selectExpr(
        "op", "ts_ms AS u"
    )
    counts = []
    joined_df = interval_join_streams(
        *join_inputs, RangeJoinSpec.within("op", "t", "u", MINUTE_MS), allowance=3000
    )
    job.for_each_stateful_batch(joined_df, lambda _batch, df: counts.append(df.count()))
    (query,) = job.queries
    job.wait()
    assert sum(counts) == 50
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 3


@pytest.mark.parametrize("compact_every", [2, 16])
def test_state_eviction_waits_for_slowest_stream(
    spark, job, monkeypatch, compact_every
):
    monkeypatch.setattr(store, "COMPACT_EVERY", compact_every)
    clocks = []
    for batch_id, row in enumerate([(1, None), (50, 49), (900, 60), (901, None)]):
        batch = Batch(spark, job, batch_id)
        df = frame(spark, [row], "fast int, slow int")
        clocks.append(advance_clock(batch, "clock", df, "fast", "slow"))
        increment = append_increment(
            batch, with_retention(store.State("rows"), "fast", clocks[-1], 10), df
        )
    assert clocks == [None, None, 49, 60]
    assert_same_rows(increment.earlier, [(50, 49), (900, 60)])
