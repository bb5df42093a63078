"""Test that streaming job output is unaffected by batch boundaries, restarts and replays."""

from __future__ import annotations

import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tagloom.plans.dimensions import history, sync
from tagloom.plans.ingest import (
    analytic_load,
    archives,
    change_feed,
    event_dedup,
    log_split,
    routing,
)
from tagloom.plans.labels import (
    application,
    arrival_order,
    behaviour,
    demographics,
    purchases,
)
from tagloom.plans.profiles import interests, merge, tags
from tagloom.plans.trade import comments, events, orders, sales
from tagloom.plans.traffic import sessions, windowed
from tagloom.sources.tables import InputTables
from tagloom.streaming import store
from tagloom.streaming.job import Job
from tests.awkward import EdgeCaseGenerator
from tests.support import (
    ShopFixture,
    assert_same_rows,
    data_dir,
    expected,
    delete_last_commits,
)


def _read_sku_feed(spark, output):
    fields = ("spu_id", "tm_id", "category3_id", "sku_name", "price")
    return change_feed.read_table_feed(spark, output, "sku_info", *fields)


# Each job's start function and output readers, keyed by the reference SQL statement each must match.
JOBS = {
    "profiles": (
        merge.start_profiles,
        {
            "page_label_job": behaviour.read_behaviour_labels,
            "order_label_lookup_job": purchases.PURCHASE_LABELS.read,
            "user_label_job": demographics.DEMOGRAPHIC_LABELS.read,
            "user_profile_job": merge.read_profiles,
        },
    ),
    "day profiles": (
        merge.start_day_profiles,
        {
            "all_labels_job": application.read_all_labels,
            "user_profile_day_job": merge.read_profiles,
        },
    ),
    "streamed purchases": (
        partial(purchases.start_purchase_labels, model="streamed"),
        {"order_label_job": purchases.STREAMED_PURCHASE_LABELS.read},
    ),
    "chained purchases": (
        partial(purchases.start_purchase_labels, model="chained"),
        {"order_label_chain_job": purchases.CHAINED_PURCHASE_LABELS.read},
    ),
    "running activity": (
        arrival_order.start_running_activity,
        {"user_running_activity": arrival_order.RUNNING_ACTIVITY.read},
    ),
    "arrival snapshots": (
        arrival_order.start_arrival_snapshots,
        {"activity_by_arrival_window": arrival_order.read_arrival_snapshots},
    ),
    "user tags": (tags.start_user_tags, {"user_tag_upsert_job": tags.read_user_tags}),
    "interests": (
        interests.start_browsing_interests,
        {"browsing_interest_job": interests.read_browsing_interests},
    ),
    "change ingest": (
        change_feed.start_change_ingest,
        {"change_ingest_job": change_feed.read_change_topic},
    ),
    "table feed": (
        partial(change_feed.start_table_feed, table="sku_info"),
        {"snapshot_then_changes": _read_sku_feed},
    ),
    "log split": (
        log_split.start_log_split,
        {"log_split_job": log_split.read_log_split},
    ),
    "fact routing": (
        routing.start_fact_routing,
        {"fact_route_job": routing.read_fact_cells},
    ),
    "analytic load": (
        analytic_load.start_analytic_load,
        {"olap_json_load": analytic_load.make_analytic_store().read},
    ),
    "audit trail": (
        archives.start_audit_trail,
        {"change_audit_log": archives.read_audit_trail},
    ),
    "exact dedup": (
        event_dedup.start_exact_dedup,
        {"event_dedup_uid_ts": event_dedup.FIRST_EVENTS.read},
    ),
    "dimension sync": (sync.start_dimension_sync, {"dim_sync_job": sync.read_cells}),
    "newer accounts": (
        history.start_newer_accounts,
        {"user_newer_versions": history.NEWER_ACCOUNTS.read},
    ),
    "traffic": (
        windowed.start_traffic_report,
        {"traffic_by_dims": windowed.read_traffic},
    ),
    "visitors": (
        windowed.start_page_visitors,
        {"home_detail_uv": windowed.PAGE_VISITORS.read},
    ),
    "logins": (windowed.start_logins, {"user_login_stats": windowed.LOGINS.read}),
    "cart users": (
        windowed.start_cart_users,
        {"cart_add_users": windowed.CART_USERS.read},
    ),
    "sessions": (sessions.start_sessions, {"device_sessions": sessions.SESSIONS.read}),
    "order table": (
        orders.start_order_table,
        {"order_table_merge": orders.read_order_table},
    ),
    "trade events": (
        events.start_trade_events,
        {"trade_event_topics": events.read_trade_events},
    ),
    "sku sales": (sales.start_sku_sales, {"sku_order_amounts": sales.read_sku_sales}),
    "province sales": (
        sales.start_province_sales,
        {"province_orders": sales.read_province_sales},
    ),
    "comment ratings": (
        comments.start_comment_ratings,
        {"comment_rating_lookup": comments.RATED_COMMENTS.read},
    ),
    "comment orders": (
        comments.start_comment_orders,
        {"comment_order_join": comments.COMMENT_ORDERS.read},
    ),
}


def run_with_restarts(
    spark, base_dir: Path, name: str, seed: int = 2, num_batches: int = 3
) -> list[tuple]:
    """Restart a job for each input batch, simulating a crash before the last one."""
    start_job, readers = JOBS[name]
    shop = ShopFixture(base_dir / "tables", data_dir("sf0.01"))
    generator = EdgeCaseGenerator(shop, seed)
    job = Job(str(base_dir / "output"), str(base_dir / "checkpoint"))
    for batch_index in range(num_batches):
        if batch_index == num_batches - 1:
            delete_last_commits(job)
        generator.queue(messages=120, changes=250)
        start_job(InputTables(spark, shop.deliver()), job)
        job.wait()
    return _results(spark, shop, job, readers)


def run_with_failing_writes(spark, base_dir: Path, name: str) -> list[tuple]:
    """Restart a job after each injected write failure until all input is processed."""
    start_job, readers = JOBS[name]
    shop = ShopFixture(base_dir / "tables", data_dir("sf0.01"))
    generator = EdgeCaseGenerator(shop, seed=3)
    job = Job(str(base_dir / "output"), str(base_dir / "checkpoint"))
    for _batch in range(2):
        generator.queue(messages=120, changes=250)
        shop.deliver()
    while True:
        try:
            start_job(InputTables(spark, shop.folder, files_per_batch=1), job)
            job.wait()
            return _results(spark, shop, job, readers)
        except StreamingQueryException as exc:
            assert "disk is gone" in str(exc)


def fail_each_write_once(monkeypatch: pytest.MonkeyPatch, batch_id: int) -> set:
    """Fail the first attempt at each write in a batch and return the set tracking those writes."""
    original_append = store.Store.append
    failed_writes = set()

    def flaky_append(self, root, current_batch_id, rows):
        if current_batch_id == batch_id and (root, self.name) not in failed_writes:
            failed_writes.add((root, self.name))
            raise OSError("disk is gone")
        return original_append(self, root, current_batch_id, rows)

    monkeypatch.setattr(store.Store, "append", flaky_append)
    return failed_writes


def _results(spark, shop, job, readers) -> list[tuple]:
    results = []
    for statement, read_output in readers.items():
        expected_table = expected(shop.folder, statement)
        results.append(
            (
                read_output(spark, job.output)
                .select(*expected_table.column_names)
                .toArrow(),
                expected_table,
            )
        )
    return results


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("resumed")
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Use this interval so that the replayed batch also compacts every store.
        monkeypatch.setattr(store, "COMPACT_EVERY", 2)
        yield side_by_side(
            test_cuts_stops_and_replays_change_nothing,
            lambda name: run_with_restarts(spark, base_dir / name, name),
        )


@pytest.mark.parametrize("name", JOBS)
def test_cuts_stops_and_replays_change_nothing(resumed, name):
    for actual_table, expected_table in resumed[name].result():
        assert expected_table.num_rows > 0
        assert_same_rows(actual_table, expected_table)


@pytest.mark.parametrize(
    ("name", "writes"), [("sessions", 3), ("user tags", 2), ("logins", 1)]
)
def test_job_recovers_from_failure_at_each_write(
    spark, tmp_path, monkeypatch, name, writes
):
    failed_writes = fail_each_write_once(monkeypatch, batch_id=1)
    for actual_table, expected_table in run_with_failing_writes(spark, tmp_path, name):
        assert_same_rows(actual_table, expected_table)
    assert len(failed_writes) == writes


def test_job_resumes_after_mid_batch_stop(spark, awkward_dir, job):
    sessions.start_sessions(InputTables(spark, awkward_dir), job)
    while job.queries[0].isActive and not Path(job.checkpoint, "state").exists():
        time.sleep(0.01)
    job.stop()
    sessions.start_sessions(InputTables(spark, awkward_dir), job)
    job.wait()
    result_df = sessions.SESSIONS.read(spark, job.output)
    assert_same_rows(result_df, expected(awkward_dir, "device_sessions"))
