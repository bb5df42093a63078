"""Test Spark state store usage: batches access only their own keys and expired state is evicted."""

from __future__ import annotations

from pathlib import Path
from random import Random
from threading import Event

import pytest
from pyspark.sql.functions import bit_or, count

from tagloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tagloom.operators.bitmaps import bitmap_cardinality, bitmap_position
from tagloom.plans.dimensions import history
from tagloom.plans.ingest import log_split
from tagloom.plans.labels import activity, arrival_order, behaviour, snapshots
from tagloom.plans.traffic import windowed
from tagloom.sources.log import page_views
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.storage.files import Folder
from tagloom.streaming import keyed
from tagloom.streaming.expiry import TtlState
from tagloom.streaming.following import consume_stores
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.store import State, Store
from tests.support import (
    MIDNIGHT_MS,
    ShopFixture,
    assert_same_rows,
    get_bytes_read,
    query_expected_columns,
    data_dir,
    delete_last_commits,
    frame,
    to_sorted_rows,
)

KEYED_JOBS = {
    "first days": log_split.start_log_split,
    "running activity": arrival_order.start_running_activity,
    "snapshots": behaviour.start_behaviour_labels,
    "newest accounts": history.start_newer_accounts,
    "logins": windowed.start_logins,
}


def collect_updates_by_batch(job, **streams):
    """Run the streams to completion and return each stream's rows grouped by micro-batch."""
    collected = {name: [] for name in streams}

    def collect_batch(_batch, **updates):
        for name, df in updates.items():
            collected[name].append(to_sorted_rows(df))

    job.for_each_update(collect_batch, **streams)
    job.wait()
    return collected


def test_keyed_operators_emit_changes_per_batch(narrow, shop, job):
    for batch_rows in (
        [("a", 5), ("a", 3), ("b", None)],
        [("a", 3), ("b", 7)],
        [("a", 9), ("a", 1)],
    ):
        for key, ts_ms in batch_rows:
            shop.envelope("any", op=key, ts_ms=ts_ms)
        shop.deliver()
    envelopes_df = InputTables(narrow, shop.folder, files_per_batch=1).stream(
        CHANGES_TOPIC
    )
    changes_df = envelopes_df.select("seq", "op", "ts_ms")
    earliest_updates_df = (
        keyed.earliest(changes_df.dropna(), ["op"], "ts_ms")
        .filter("moved")
        .drop("moved")
    )
    updates = collect_updates_by_batch(
        job,
        firsts=keyed.deduplicate_stream(changes_df, ["op"]),
        before=keyed.get_previous_max(changes_df, ["op"], "ts_ms"),
        history=keyed.with_history(earliest_updates_df, ["op"]),
    )
    assert updates["firsts"] == [[(10, "a", 5), (30, "b", None)], [], []]
    assert updates["before"] == [
        [("a", None), ("b", None)],
        [("a", 5), ("b", None)],
        [("a", 5)],
    ]
    assert updates["history"][:2] == [[("a", 3, True)], [("b", 7, True)]]
    assert updates["history"][2:] == [[("a", 1, True), ("a", 3, False)]]


def measure_store_accesses(spark, base_dir, start_job, num_keys):
    """Return RocksDB gets, puts and bytes scanned for a fixed 20-key batch with ``num_keys`` in state."""
    shop = ShopFixture(base_dir / "tables", data_dir("sf0.01"))
    job = Job(f"{base_dir}/output", f"{base_dir}/restart")
    sampled_keys = Random(0).sample(range(200), 20)
    for keys, ts_ms in (
        (range(num_keys), MIDNIGHT_MS),
        (sampled_keys, MIDNIGHT_MS - DAY_MS),
    ):
        for key in keys:
            shop.event(ts_ms, mid=f"m{key}", uid=key, is_new="1")
            shop.change("user_info", ts_ms, id=key)
        shop.deliver()
    start_job(InputTables(spark, shop.folder, files_per_batch=1), job)
    (query,) = job.queries
    job.wait()
    operators = query.lastProgress.stateOperators
    assert all(operator.numRowsTotal >= num_keys for operator in operators)
    metrics = (
        "rocksdbGetCount",
        "rocksdbPutCount",
        "rocksdbTotalBytesReadThroughIterator",
    )
    return [
        sum(operator.customMetrics[name] for operator in operators) for name in metrics
    ]


@pytest.fixture(scope="module")
def accesses(narrow, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("accesses")

    def measure_job(name):
        start_job = KEYED_JOBS[name]
        return [
            measure_store_accesses(narrow, base_dir / f"{name}{n}", start_job, n)
            for n in (200, 2000)
        ]

    return side_by_side(test_ten_times_the_keys_cost_a_batch_nothing_more, measure_job)


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_ten_times_the_keys_cost_a_batch_nothing_more(accesses, name):
    small_state_metrics, large_state_metrics = accesses[name].result()
    gets, _puts, bytes_scanned = large_state_metrics
    assert (
        small_state_metrics == large_state_metrics and gets >= 20 and bytes_scanned == 0
    )


@pytest.mark.parametrize(
    ("unload", "fetching"), [(None, [1, 2]), ("true", [1, 2, 3, 4, 5])]
)
def test_long_backlog_stops_reloading_state_unless_unload_on_commit_is_set(
    spark, shop, job, unload, fetching
):
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    if unload:
        session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", unload)
    for keys in ([rng.randbytes(1000).hex() for _ in range(2000)], *"abacb"):
        for key in keys:
            shop.envelope("any", op=key)
        shop.deliver()

    def record_metrics(_batch, new):
        new_key_counts.append(new.count())
        bytes_read.append(get_bytes_read(session))

    def run_job():
        keys_df = (
            InputTables(session, shop.folder, files_per_batch=1)
            .stream(CHANGES_TOPIC)
            .select("op", "seq")
        )
        job.for_each_update(
            record_metrics, new=keyed.deduplicate_stream(keys_df, ["op"])
        )
        job.wait()

    new_key_counts, bytes_read = [], []
    run_job()
    assert [
        batch_id
        for batch_id in range(1, 6)
        if bytes_read[batch_id] - bytes_read[batch_id - 1] > 10**6
    ] == fetching
    for key in "cde":
        shop.envelope("any", op=key)
    shop.deliver()
    delete_last_commits(job)
    run_job()
    assert new_key_counts == [2000, 1, 1, 0, 1, 0, 0, 2]


def test_account_history_records_only_new_values(narrow, shop, job):
    for terms, hour in (("aab", 2), ("abc", 3), ("b", 1)):
        for term in terms:
            shop.event(
                MIDNIGHT_MS + hour * HOUR_MS,
                page={"item": term, "item_type": "keyword"},
            )
        shop.deliver()
    log_df = InputTables(narrow, shop.folder, files_per_batch=1).stream(LOG_TOPIC)
    activity_df = activity.to_activity_records(
        page_views(log_df, *activity.VIEW_FIELDS), "seq"
    )
    terms = "array_join(search_item.value, '') AS terms"
    updates = collect_updates_by_batch(
        job,
        by_arrival=arrival_order.compute_account_updates(activity_df).selectExpr(
            "views", terms
        ),
        by_time=snapshots.compute_history_updates(activity_df).selectExpr(terms),
    )
    assert updates["by_arrival"] == [[(2, "ab")], [(5, "abc")], [(6, "abc")]]
    assert updates["by_time"] == [[("ab",)], [("abc",)], [("abbc",)]]


def test_snapshots_are_revised_only_by_new_earlier_views(narrow, shop, job):
    for hours in ([0, 2, 4], [0], [3]):
        for hour in hours:
            shop.event(MIDNIGHT_MS + hour * HOUR_MS, uid=1)
        shop.deliver()
    job.run(
        behaviour.start_behaviour_labels,
        InputTables(narrow, shop.folder, files_per_batch=1),
    )
    output_df = behaviour.BEHAVIOUR_LABELS.read_batches(narrow, job.output, range(1, 3))
    expected = [(2, MIDNIGHT_MS + 3 * HOUR_MS, 3), (2, MIDNIGHT_MS + 4 * HOUR_MS, 4)]
    assert_same_rows(output_df.select("revision", "ts_ms", "pv"), expected)


def test_on_time_views_retain_only_running_total_in_state(narrow, shop, job):
    for hour in range(40):
        shop.event(MIDNIGHT_MS + hour * HOUR_MS, uid=1)
    views_df = page_views(
        InputTables(narrow, shop.deliver()).stream(LOG_TOPIC), *activity.VIEW_FIELDS
    )
    windows_df = snapshots.compute_window_updates(
        activity.to_activity_records(views_df), 3 * SECOND_MS
    )
    job.for_each_update(lambda _batch, windows: None, windows=windows_df)
    (query,) = job.queries
    job.wait()
    state_row_counts = [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ]
    assert max(state_row_counts) <= 2


def test_view_reemits_only_later_windows_within_allowed_lateness(narrow, shop, job):
    boundary_ms = MIDNIGHT_MS + activity.SNAPSHOT_WINDOW
    for ts_ms in (boundary_ms, boundary_ms - 3 * SECOND_MS, boundary_ms + MINUTE_MS):
        shop.event(ts_ms, uid=1)
        shop.deliver()
    log_df = InputTables(narrow, shop.folder, files_per_batch=1).stream(LOG_TOPIC)
    activity_df = activity.to_activity_records(
        page_views(log_df, *activity.VIEW_FIELDS)
    )
    windows_df = snapshots.compute_window_updates(activity_df, 3 * SECOND_MS).select(
        "window_start", "views"
    )
    updates = collect_updates_by_batch(job, windows=windows_df)["windows"]
    assert [dict(batch) for batch in updates if batch] == [
        {None: 1, boundary_ms: 1},
        {None: 2, MIDNIGHT_MS: 1, boundary_ms: 1},
        {None: 3, boundary_ms: 2},
    ]


def test_writing_intermediate_output_does_not_block_on_other_stages(narrow, shop, job):
    shop.envelope("any", op="c")
    envelopes_df = InputTables(narrow, shop.deliver()).stream(CHANGES_TOPIC)
    output_written = Event()
    wait_results = []
    job.stage("slow").for_each_batch(
        envelopes_df, lambda *_: wait_results.append(output_written.wait(60))
    )
    job.hand_on("ops", envelopes_df.select("op"))
    output_written.set()
    assert_same_rows(narrow.read.parquet(f"{job.output}/ops"), [("c",)])
    job.wait()
    assert wait_results == [True]


def test_expired_state_is_evicted_across_restarts(narrow, shop, job):
    session = narrow.newSession()
    rng = Random(0)
    state_sizes = []
    state_row_counts = []
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    for hour in range(9):
        for page in range(5):
            key_prefix = rng.randbytes(20).hex()
            for key in range(10, 100):
                shop.envelope(
                    "any",
                    op=f"{key_prefix}-{key}",
                    ts_ms=MIDNIGHT_MS + hour * HOUR_MS + page,
                )
        changes_df = InputTables(session, shop.deliver()).stream(CHANGES_TOPIC)
        candidates_df = changes_df.selectExpr(
            "op AS key", "seq", "seq AS offer", "ts_ms AS clock_ms"
        )
        TtlState(MINUTE_MS, keeps_greatest=True).start(
            job, candidates_df, lambda *_: None
        )
        (query,) = job.queries
        job.wait()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
        state_files = (
            file
            for file in Path(job.checkpoint, "query/state").rglob("*")
            if file.is_file()
        )
        state_sizes.append(sum(file.stat().st_size for file in state_files))
    assert state_row_counts == [5] * 9 and max(state_sizes[5:]) <= 1.25 * max(
        state_sizes[:5]
    ), state_sizes


def test_bitmaps_count_distinct_ids_exactly_and_pack_sequential_ids(spark):
    edge_cases = ["", "0", "00", "7", "07", "a", "a0", "a:0:0", "a:1:", "٣", "7\n"]
    edge_cases += ["9" * 40, "1" + "9" * 39]
    ids = [*edge_cases, *edge_cases, None, *(f"mid_{i}" for i in range(6400, 7040))]
    word, bit = bitmap_position("id")
    grouped = frame(spark, [(value,) for value in ids], "id string").groupBy(
        word.alias("word")
    )
    bitmaps_df = grouped.agg(bit_or(bit).alias("bits")).dropna()
    assert_same_rows(
        bitmaps_df.agg(bitmap_cardinality("bits"), count("*")),
        [(len(edge_cases) + 640, len(edge_cases) + 8)],
    )


def test_traffic_rollup_is_exact_without_reading_previous_batches(
    narrow, shop, job, monkeypatch
):
    rng = Random(1)
    for _batch in range(2):
        for _event in range(300):
            ids = {
                "mid": f"m{rng.randrange(90)}",
                "sid": rng.choice([None, "x", *range(99)]),
            }
            shop.event(
                MIDNIGHT_MS + rng.randrange(2 * DAY_MS), ch=rng.choice("ab"), **ids
            )
        shop.deliver()
    monkeypatch.delattr(Batch, "earlier")
    job.run(
        windowed.start_traffic_report,
        InputTables(narrow, shop.folder, files_per_batch=1),
    )
    views_by_day_channel = {}
    for day, channel, *ids in query_expected_columns(
        shop.folder, "page_views", "day", "ch", "mid", "sid"
    ):
        views_by_day_channel.setdefault((str(day), channel), []).append(ids)
    expected = [
        (*key, *(len(set(ids) - {None}) for ids in zip(*views)), len(views))
        for key, views in views_by_day_channel.items()
    ]
    daily_df = windowed.read_daily_traffic(narrow, job.output)
    assert_same_rows(
        daily_df.select("cur_date", "ch", "uv_ct", "sv_ct", "pv_ct"), expected
    )


def test_store_consumer_avoids_listing_batches_and_replays_same_input_on_retry(
    spark, job, monkeypatch
):
    source = Store("numbers", "id bigint", "json", announced=True)
    state = State("numbers")
    original_names = Folder.names
    listed_names = []
    consumed_batches = []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_names.extend(names := original_names(folder)) or names,
    )

    def process_batch(batch, rows):
        batch.earlier(state)
        consumed_batches.append(
            (batch.id, sorted(row.id for row in batch.write(state, rows).collect()))
        )

    for batch_ids in ([0, 1], [2], [3, 4]):
        for batch_id in batch_ids:
            source.append(
                job.output, batch_id, spark.range(batch_id, batch_id + 1, 1, 1)
            )
        if 4 in batch_ids:
            delete_last_commits(job)
        consume_stores(spark, job, job.output, [source], process_batch)
        job.wait()
    assert consumed_batches == [(0, [0, 1]), (1, [2]), (1, [2]), (2, [3, 4])]
    assert not any(name.startswith("batch=") for name in listed_names)
