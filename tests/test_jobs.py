"""Test job side outputs, options, late-data corrections and reruns."""

from __future__ import annotations

import csv
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tagloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tagloom.plans.audiences import selection
from tagloom.plans.dimensions import bulk, enrich, sync
from tagloom.plans.ingest import analytic_load, archives, change_feed, log_split, relay
from tagloom.plans.labels import (
    application,
    arrival_order,
    behaviour,
    demographics,
    purchases,
)
from tagloom.plans.profiles import backfill, merge
from tagloom.plans.quality import inputs
from tagloom.plans.trade import attribution, comments, orders
from tagloom.plans.traffic import sessions
from tagloom.session import ROWS_PER_TASK_KEY
from tagloom.sources.page_topic import PageTopicSource
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, FileSource, InputTables
from tagloom.storage.files import Folder
from tagloom.streaming.job import Job
from tagloom.streaming.store import Store
from tests.support import (
    MIDNIGHT_MS,
    assert_same_rows,
    data_dir,
    expected,
    delete_last_commits,
    frame,
)


def run(spark, shop, job, start, **options):
    start(InputTables(spark, shop.deliver()), job, **options)
    job.wait()


def records(job, folder):
    files = sorted(Path(job.output, folder).rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_log_split_preserves_events_except_for_excluded_fields(spark, shop, job):
    deeply_nested = json.loads("[" * 40 + '{"a,b":["]",1]},2' + "]" * 40)
    view = {
        "common": {
            "mid": "m1",
            "os": "iOS",
            "is_new": "1",
            "build": 17,
            "ab": {"is_new": "1"},
        },
        "page": {"during_time": 1200, "item": 'say "},{" \\'},
        "err": {"error_code": 7, "stack": ["a", {"line": 1.5}]},
        "displays": [{"pos_id": 1, "tree": deeply_nested}, "odd"],
        "actions": [{"item": "1", "ts": MIDNIGHT_MS}],
        "trace_id": "{not json}",
        "名": None,
        "ts": MIDNIGHT_MS,
    }
    launch = view | {
        "start": {"loading_time": 3, "cold": True},
        "ts": str(MIDNIGHT_MS + DAY_MS),
    }
    view_seq = shop.message(json.dumps(view, indent=1).replace('"err"', r'"\u0065rr"'))
    launch_seq = shop.message(json.dumps(launch).replace("1200", "1200.0"))
    # Intentionally truncated message.
    shop.message('{"common":\n')
    shop.message(None)
    run(spark, shop, job, log_split.start_log_split)

    def read_topic(topic):
        return sorted(
            records(job, f"topic={topic}"),
            key=lambda record: (record["seq"], record.get("pos")),
        )

    def drop_fields(event, *fields):
        return {name: value for name, value in event.items() if name not in fields}

    view["seq"] = view_seq
    launch |= {"seq": launch_seq, "common": view["common"] | {"is_new": "0"}}
    shared_fields = {name: view[name] for name in ("seq", "common", "page")}
    assert read_topic("err") == [view, launch]
    assert read_topic("start") == [drop_fields(launch, "err")]
    assert read_topic("page") == [drop_fields(view, "err", "displays", "actions")]
    assert read_topic("display") == [
        shared_fields | {"pos": pos, "display": display, "ts": MIDNIGHT_MS}
        for pos, display in enumerate(view["displays"])
    ]
    assert read_topic("action") == [
        shared_fields | {"pos": 0, "action": view["actions"][0]}
    ]
    assert [type(record["page"]["during_time"]) for record in read_topic("err")] == [
        int,
        float,
    ]
    assert [record["raw"] for record in read_topic("dirty")] == ['{"common":\n']


def test_downstream_jobs_consume_upstream_output_topics(spark, awkward_dir, job):
    raw_tables = InputTables(spark, awkward_dir)
    log_split.start_log_split(raw_tables, job.stage("split"))
    change_feed.start_change_ingest(
        raw_tables, job.stage("ingest"), table_pattern="order_.*"
    )
    job.wait()
    assert {record["source"]["table"] for record in records(job, CHANGES_TOPIC)} == {
        "order_info",
        "order_detail",
    }
    topic_sources = {
        LOG_TOPIC: PageTopicSource(job.output),
        CHANGES_TOPIC: FileSource(f"{job.output}/{CHANGES_TOPIC}", "json"),
    }
    application.start_all_labels(InputTables(spark, awkward_dir, topic_sources), job)
    job.wait()
    snapshots_df = behaviour.read_behaviour_labels(spark, job.output)
    assert_same_rows(snapshots_df, expected(awkward_dir, "page_label_job"))
    order_lines_df = purchases.read_purchase_labels(spark, job.output)
    assert_same_rows(order_lines_df, expected(awkward_dir, "order_label_lookup_job"))


def test_relay_sends_only_selected_json_outputs(spark, shop, job):
    shop.event(MIDNIGHT_MS, displays=[{}, {}])
    shop.message("not json")
    shop.change("order_info", MIDNIGHT_MS, id=1)
    run(spark, shop, job, log_split.start_log_split)
    run(spark, shop, job.stage("orders"), orders.start_order_table)
    relayed_rows = []
    folders = ["topic=page", "topic=display", "orders"]
    messages_df = relay.read_published_messages(spark, job.output, folders)
    job.stage("collect").for_each_batch(
        messages_df, lambda _, df: relayed_rows.extend(df.collect())
    )
    relay.start_relay(InputTables(spark), job.stage("console"), folders)
    job.wait()
    assert Counter(row.topic for row in relayed_rows) == {"page": 1, "display": 2}


def test_arrival_window_is_published_exactly_once_across_restart(spark, shop, job):
    for batch_offsets in ([0], [MINUTE_MS], [2 * MINUTE_MS], [30_000, 4 * MINUTE_MS]):
        for offset_ms in batch_offsets:
            shop.event(MIDNIGHT_MS + offset_ms, uid=1)
        shop.deliver()
    job.run(
        arrival_order.start_arrival_snapshots,
        InputTables(spark, shop.folder, files_per_batch=1),
    )
    delete_last_commits(job)
    run(spark, shop, job, arrival_order.start_arrival_snapshots)
    published = [
        (record["window_start"], record["pv"])
        for record in records(job, "arrival_snapshots")
    ]
    assert published == [(MIDNIGHT_MS, 2), (MIDNIGHT_MS + 2 * MINUTE_MS, 3)]
    snapshots_df = arrival_order.read_arrival_snapshots(spark, job.output)
    assert_same_rows(snapshots_df, expected(shop.folder, "activity_by_arrival_window"))


def test_sets_accumulate_when_later_batch_has_lower_sequence_numbers(spark, shop, job):
    for seq, os_name in ((900, "iOS"), (1, "Android")):
        value = json.dumps(
            {"common": {"mid": os_name, "uid": "1", "os": os_name}, "ts": MIDNIGHT_MS}
        )
        shop.add_file(LOG_TOPIC, pa.table({"seq": [seq], "value": [value]}))
    job.run(
        arrival_order.start_running_activity,
        InputTables(spark, shop.folder, files_per_batch=1),
    )
    activity_df = arrival_order.RUNNING_ACTIVITY.read(spark, job.output)
    assert_same_rows(activity_df.select("pv", "os"), [(1, "iOS"), (2, "Android,iOS")])


def test_account_with_many_search_terms_is_written_by_multiple_tasks(spark, shop, job):
    for window in range(150):
        shop.event(
            MIDNIGHT_MS + 2 * MINUTE_MS * window,
            page={"item": window, "item_type": "keyword"},
        )
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, "400")
    run(session, shop, job, behaviour.start_behaviour_labels)
    assert (
        sum(
            file.stat().st_size > 0
            for file in Path(job.output, "base2").rglob("part-*")
        )
        > 2
    )
    snapshots_df = behaviour.read_behaviour_labels(spark, job.output)
    assert_same_rows(snapshots_df, expected(shop.folder, "page_label_job"))


def test_attribution_snapshots_are_built_for_buyers_only(spark, shop):
    for uid in ("buyer", "browser", None):
        shop.event(MIDNIGHT_MS, uid=uid)
    order_lines_df = frame(spark, [("buyer",)], "user_id string")
    snapshots_df = attribution.build_buyer_snapshots(
        InputTables(spark, shop.deliver()), order_lines_df
    )
    assert_same_rows(snapshots_df.select("user_id"), [("buyer",)])


def test_purchase_labels_include_line_amounts_and_recipient(spark, shop, job):
    recipient = {"consignee": "Li", "province_id": "7"}
    discounts = {"split_activity_amount": 0.5, "split_coupon_amount": 2.0}
    amounts = {
        "sku_num": 2,
        "order_price": 10.25,
        "split_total_amount": 18.0,
        **discounts,
    }
    shop.change(
        "order_info", MIDNIGHT_MS, id=1, user_id=1, total_amount=99, **recipient
    )
    shop.change("order_detail", MIDNIGHT_MS, id=1, order_id=1, **amounts)
    run(spark, shop, job, purchases.start_purchase_labels)
    (order_line,) = records(job, "base4")
    assert order_line.items() >= (recipient | amounts).items()


def test_label_overview_includes_chained_model_order_lines(spark, job):
    order_line_df = frame(
        spark, [("1", 0.1, 0.02)], "user_id string, price_50 double, brand_50 double"
    )
    purchases.CHAINED_PURCHASE_LABELS.append(job.output, 0, order_line_df)
    overview_df = application.read_all_labels(spark, job.output, "chained")
    assert_same_rows(
        overview_df.select("label_set", "total_50"), [("base4_chained", 0.12)]
    )


def test_table_feed_serializes_amounts_as_strings_and_routes_schema_notices(
    spark, shop, job
):
    shop.envelope(
        "sku_info", op="u", ts_ms=1, before='{"price":7}', after='{"id":1,"price":45.9}'
    )
    notice_seq = shop.envelope("sku_info", ts_ms=2)
    run(
        spark, shop, job, change_feed.start_table_feed, table="sku_info", snapshot=False
    )
    (change,) = records(job, "topic=sku_info")
    assert [json.loads(change[image])["price"] for image in ("before", "after")] == [
        "7.00",
        "45.90",
    ]
    assert [record["seq"] for record in records(job, "topic=schema_notices")] == [
        notice_seq
    ]


@pytest.mark.parametrize("failures", [3, 4])
def test_load_retries_three_times_without_duplicates(
    spark, shop, job, monkeypatch, failures
):
    original_append, attempts = Store.append, []

    def append_with_lost_ack(*args):
        result = original_append(*args)
        attempts.append(result)
        if len(attempts) <= failures:
            raise OSError("no reply")
        return result

    monkeypatch.setattr(Store, "append", append_with_lost_ack)
    shop.envelope(
        "order_detail",
        op="c",
        ts_ms=1,
        after='{"id":1,"order_price":99999999999999.99}',
    )
    if failures > 3:
        with pytest.raises(StreamingQueryException, match="no reply"):
            run(
                spark,
                shop,
                job,
                analytic_load.start_analytic_load,
                table="lines",
                pause_s=0,
            )
    run(spark, shop, job, analytic_load.start_analytic_load, table="lines", pause_s=0)
    (row,) = (
        analytic_load.make_analytic_store("lines").read(spark, job.output).collect()
    )
    assert row.order_price == Decimal("99999999999999.99")


def test_label_application_applies_options_and_quarantines_invalid_input(
    spark, shop, job
):
    shop.event(MIDNIGHT_MS, uid="1")
    shop.event(MIDNIGHT_MS)
    malformed_seq = shop.message("not json")
    missing_ts_seq = shop.change("order_info", None, id=1)
    missing_id_seq = shop.change("user_info", MIDNIGHT_MS, id="")
    options = {"model": "chained", "scored": False, "guests": False}
    run(spark, shop, job, application.start_all_labels, **options)
    (snapshot,) = records(job, "base2")
    assert snapshot["uid"] == "1" and "device_18_24" not in snapshot
    assert Path(job.output, "base4_chained").exists()
    (rejected,) = records(job, "base2_rejected")
    assert rejected == {
        "seq": malformed_seq,
        "verdict": "not_object",
        "raw": "not json",
    }
    rejection_reasons = {
        record["seq"]: record["verdict"]
        for record in records(job, "base4_chained_rejected")
    }
    assert rejection_reasons == {missing_ts_seq: "no_time", missing_id_seq: "no_id"}


def test_partial_startup_failure_stops_all_queries(spark, shop, job):
    log_only_tables = InputTables(
        spark, sources={LOG_TOPIC: FileSource(f"{shop.deliver()}/{LOG_TOPIC}.parquet")}
    )
    with pytest.raises(ValueError, match=f"no source for {CHANGES_TOPIC}"):
        job.run(application.start_all_labels, log_only_tables)
    assert spark.streams.active == []


def test_profile_merge_combines_outputs_of_separate_label_jobs(spark, awkward_dir, job):
    tables = InputTables(spark, awkward_dir)
    behaviour.start_behaviour_labels(tables, job.stage("behaviour"))
    purchases.start_purchase_labels(tables, job.stage("purchases"))
    demographics.start_demographic_labels(tables, job.stage("demographics"))
    job.wait()
    merge.start_profile_merge(tables, job.stage("merge"), labels=job.output)
    job.wait()
    profiles_df = merge.read_profiles(spark, job.output)
    assert_same_rows(profiles_df, expected(awkward_dir, "user_profile_job"))


def test_late_view_retracts_only_affected_profiles(spark, shop, job):
    shop.change("user_info", MIDNIGHT_MS, id=1)
    shop.change("user_info_sup_msg", MIDNIGHT_MS, uid=1)
    shop.change("order_info", MIDNIGHT_MS, id=1, user_id=1)
    shop.change("order_detail", MIDNIGHT_MS, id=1, order_id=1)
    shop.event(MIDNIGHT_MS, uid=1)
    shop.event(MIDNIGHT_MS + HOUR_MS, uid=1)
    long_running_job = Job(
        job.output, job.checkpoint, every="0 seconds", queries=job.queries
    )
    merge.start_profiles(InputTables(spark, shop.deliver()), long_running_job)
    for query in long_running_job.queries:
        query.processAllAvailable()
    shop.event(MIDNIGHT_MS + 1, uid=1)
    shop.deliver()
    for query in long_running_job.queries:
        query.processAllAvailable()
    snapshot_offsets = sorted(
        record["snapshot_ts_ms"] - MIDNIGHT_MS for record in records(job, "profiles")
    )
    assert snapshot_offsets == [0, 1, HOUR_MS]
    assert [
        retraction["snapshot_ts_ms"]
        for retraction in records(job, "withdrawn_profiles")
    ] == [MIDNIGHT_MS]
    current_profiles_df = merge.read_profiles(spark, job.output)
    assert_same_rows(current_profiles_df, expected(shop.folder, "user_profile_job"))


def test_late_view_merges_two_sessions(spark, shop, job):
    shop.event(MIDNIGHT_MS)
    shop.event(MIDNIGHT_MS + HOUR_MS)
    run(spark, shop, job, sessions.start_sessions)
    assert sessions.SESSIONS.read(spark, job.output).count() == 2
    shop.event(MIDNIGHT_MS + 30 * MINUTE_MS)
    run(spark, shop, job, sessions.start_sessions)
    merged_df = sessions.SESSIONS.read(spark, job.output)
    assert_same_rows(
        merged_df, [("m1", MIDNIGHT_MS, MIDNIGHT_MS + HOUR_MS, 3, 0, 0, 0)]
    )


def test_late_view_extends_session_ending_hours_later(spark, shop, job):
    for half_hours in ([*range(1, 21)], [0]):
        for half_hour in half_hours:
            shop.event(MIDNIGHT_MS + half_hour * 30 * MINUTE_MS)
        run(spark, shop, job, sessions.start_sessions)
    extended_df = sessions.SESSIONS.read(spark, job.output)
    assert_same_rows(
        extended_df, [("m1", MIDNIGHT_MS, MIDNIGHT_MS + 10 * HOUR_MS, 21, 0, 0, 0)]
    )


def test_late_cdc_event_does_not_restore_deleted_order(spark, shop, job):
    shop.change("order_info", MIDNIGHT_MS + 1, "d", id=1)
    run(spark, shop, job, orders.start_order_table)
    shop.change("order_info", MIDNIGHT_MS, id=1)
    malformed_seq = shop.envelope("order_info", op="c", ts_ms=MIDNIGHT_MS, after="[]")
    run(spark, shop, job, orders.start_order_table)
    assert orders.read_order_table(spark, job.output).count() == 0
    (rejected,) = records(job, "orders_rejected")
    assert (rejected["seq"], json.loads(rejected["raw"])["after"]) == (
        malformed_seq,
        "[]",
    )


def test_enrichment_uses_merged_dimension_values_after_restart(spark, shop, job):
    shop.change("sku_info", MIDNIGHT_MS, id=1, sku_name="x", tm_id="y")
    for detail_id in (1, 2):
        shop.change("order_detail", MIDNIGHT_MS, id=detail_id, sku_id=1)
        delete_last_commits(job)
        run(spark, shop, job.stage("sync"), sync.start_dimension_sync)
        run(
            spark,
            shop,
            job.stage("use"),
            enrich.start_detail_enrichment,
            dimensions=job.output,
        )
        shop.change("sku_info", MIDNIGHT_MS + 1, "u", id=1, sku_name="", tm_id="z")
    enriched_df = enrich.ENRICHED_DETAILS.read(spark, job.output).select(
        "detail_id", "sku_name", "tm_id"
    )
    assert_same_rows(enriched_df, [("1", "x", "y"), ("2", "x", "z")])


def test_comment_join_supports_custom_key_and_interval(spark, shop, job):
    for user_id in ("7", ""):
        shop.change("comment_info", MIDNIGHT_MS, id=1, user_id=user_id)
        for offset_ms in (-1, 0, 10, 11):
            shop.change(
                "order_info", MIDNIGHT_MS + offset_ms, id=offset_ms, user_id=user_id
            )
    options = {
        "comment_key": "user_id",
        "order_key": "user_id",
        "before_ms": 0,
        "after_ms": 10,
    }
    run(spark, shop, job, comments.start_comment_orders, **options)
    matched_df = comments.COMMENT_ORDERS.read(spark, job.output).select("info_id")
    assert_same_rows(matched_df, [("0",), ("10",)])


def test_overwriting_loads_are_idempotent_and_order_independent(spark, shop, job):
    shop.change("user_info", MIDNIGHT_MS, id=1, name="old", email="kept")
    shop.deliver()
    shop.change("user_info", MIDNIGHT_MS + 1, "u", id=1, name=None, extra="")
    older_file, newer_file = sorted(
        Path(shop.deliver(), f"{CHANGES_TOPIC}.parquet").iterdir()
    )
    for file in (newer_file, older_file, older_file):
        tables = InputTables(spark, sources={CHANGES_TOPIC: FileSource(str(file))})
        cells_df = bulk.write_overwriting_load(tables, job.output)
    stored_values = dict(cells_df.select("column_name", "cell").collect())
    assert stored_values == {"id": "1", "name": "null", "email": "kept", "extra": ""}


@pytest.mark.parametrize("renamed", [False, True])
def test_crash_during_rename_preserves_earlier_loads_and_purges(
    spark, shop, job, renamed
):
    shop.set_table("sku_info", [(key, *[None] * 4) for key in "123"])
    for key in "12":
        shop.change("user_info", MIDNIGHT_MS, id=key)
        shop.change("sku_info", MIDNIGHT_MS, "d", id=key)
        shop.deliver()
    files = sorted(Path(shop.folder, f"{CHANGES_TOPIC}.parquet").iterdir())
    first_input, second_input = (
        InputTables(spark, shop.folder, {CHANGES_TOPIC: FileSource(str(file))})
        for file in files
    )
    original_move_to, renames = Folder.move_to, []

    def failing_move_to(folder, target):
        if renamed:
            original_move_to(folder, target)
        raise OSError("stopped")

    for write, expected_ids in (
        (bulk.write_overwriting_load, "12"),
        (bulk.write_purged_table, "3"),
    ):
        write(first_input, job.output)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "move_to", failing_move_to)
            with pytest.raises(OSError, match="stopped"):
                write(second_input, job.output)
            patch.setattr(
                Folder, "move_to", lambda *args: renames.append(original_move_to(*args))
            )
            assert sorted(
                row[0] for row in write(second_input, job.output).collect()
            ) == list(expected_ids)
    assert len(renames) == 2


def test_purge_is_idempotent(spark, awkward_dir, job):
    for _run in range(2):
        remaining_df = bulk.write_purged_table(
            InputTables(spark, awkward_dir), job.output
        )
        assert_same_rows(remaining_df, expected(awkward_dir, "dim_delete_keys"))


def test_event_archive_is_partitioned_by_event_date(spark, shop, job):
    shop.event(MIDNIGHT_MS - 1, arrived_ms=MIDNIGHT_MS + 3 * DAY_MS)
    shop.event(MIDNIGHT_MS)
    archives.write_event_archive(InputTables(spark, shop.deliver()), job.output)
    partitions = sorted(path.name for path in Path(job.output, "events").iterdir())
    assert partitions == ["ds=20250419", "ds=20250420"]


def test_date_range_backfills_match_full_rebuild(spark, job):
    tables = InputTables(spark, data_dir("sf0.01"))
    split_date = date(2025, 4, 27)
    partial_df = backfill.write_profile_history(
        tables, job.output, first_day=split_date
    )
    assert partial_df.selectExpr("min(ds)").first()[0] == "20250427"
    full_df = backfill.write_profile_history(tables, job.output, last_day=split_date)
    assert_same_rows(full_df.drop("ds"), expected(tables.folder, "user_profile_job"))


def test_quarantine_stores_all_invalid_rows_unchanged(spark, awkward_dir, job):
    tables = InputTables(spark, awkward_dir)
    failures = (
        inputs.write_quarantine(tables, job.output).filter("verdict != 'ok'").collect()
    )
    for topic in (LOG_TOPIC, CHANGES_TOPIC):
        quarantined_df = spark.read.parquet(f"{job.output}/quarantined_{topic}")
        expected_counts = {
            row.verdict: row.row_count for row in failures if row.topic == topic
        }
        assert (
            dict(quarantined_df.groupBy("verdict").count().collect()) == expected_counts
        )
        assert quarantined_df.drop("verdict").exceptAll(tables.read(topic)).count() == 0


def test_audience_export_is_csv_without_contact_details(spark, job):
    tables = InputTables(spark, data_dir("sf0.01"))
    selection.write_cart_audience(tables, job.output, bands=["40_49"])
    files = Path(job.output, "cart_audience").glob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {row["age_level"] for row in rows} == {"40_49"}
    assert list(rows[0]) == ["uid", "age_level", "unbought_count", "phone_hash"]
    with pytest.raises(ValueError, match="unknown age bands"):
        selection.write_cart_audience(tables, job.output, bands=["young"])
