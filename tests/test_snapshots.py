"""Tests for range-partitioned JDBC reads and the snapshot-to-CDC handover."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tagloom.plans.ingest import change_feed, handover
from tagloom.sources.jdbc import JdbcSource, plan_splits
from tagloom.sources.positions import LogPosition
from tagloom.sources.tables import InputTables
from tests.support import MIDNIGHT_MS, assert_same_rows, delete_last_commits, frame

KEYS = {
    "dense": ("bigint", list(range(-20, 80))),
    "far apart": ("bigint", [-(2**63), *range(98), 2**63 - 1]),
    "mostly equal": ("bigint", [7] * 90 + list(range(10))),
    "text": (
        "string",
        [*map(str, range(50)), *(f"o'{n}\\" for n in range(30)), *["é", ""] * 10],
    ),
    "only null": ("bigint", []),
}


def lines(directory):
    files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def make_sku_change(shop, position, sku_id, sku_name, op="u", ts_ms=MIDNIGHT_MS):
    row_image = {
        "before" if op == "d" else "after": json.dumps(
            {"id": sku_id, "sku_name": sku_name}
        )
    }
    return shop.envelope("sku_info", position=position, op=op, ts_ms=ts_ms, **row_image)


@pytest.mark.parametrize("name", KEYS)
def test_splits_cover_every_key_and_null_exactly_once(spark, name):
    session, (key_type, keys) = spark.newSession(), KEYS[name]
    frame(session, [(key,) for key in [*keys, None]], f"id {key_type}").createTempView(
        "catalogue"
    )
    predicates = plan_splits(
        session.sql, "catalogue", "id", rows_per_split=10, max_splits=8
    )
    new_keys = ["!", "龥"] if key_type == "string" else [-(10**9), 10**9]
    df = frame(session, [(key,) for key in [*keys, *new_keys, None]], f"id {key_type}")
    matches = df.selectExpr(
        *(f"({predicate}) IS TRUE" for predicate in predicates)
    ).collect()
    assert all(sum(row) == 1 for row in matches)
    if name in ("dense", "far apart"):
        assert len(predicates) == 8 and max(Counter(map(tuple, matches)).values()) <= 15


def test_jdbc_source_reads_with_split_predicates(spark, monkeypatch):
    session, calls = spark.newSession(), []
    session.range(100).selectExpr("id", "'x' AS tm_name").createTempView(
        "base_trademark"
    )

    def fake_jdbc(_reader, url, table, predicates=None, properties=None):
        calls.append((url, predicates, properties))
        return session.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source = JdbcSource("jdbc:any:shop", {"user": "reader", "rowsPerSplit": "50"})
    assert source.read(session, "base_trademark").count() == 100
    expected_predicates = ["id < 50 OR id IS NULL", "id >= 50"]
    assert calls[-1] == (
        "jdbc:any:shop",
        expected_predicates,
        {"fetchsize": "10000", "user": "reader"},
    )


def test_stale_change_does_not_overwrite_snapshot(spark, shop, job):
    snapshot = {
        "old": "as read",
        "during": "second",
        "after it was read": "first",
        "gone": "first",
    }
    shop.set_table(
        "sku_info",
        [(sku_id, None, None, None, sku_name) for sku_id, sku_name in snapshot.items()],
    )
    make_sku_change(shop, ("log.1", 900, 0), "old", "older")
    make_sku_change(shop, ("log.2", 100, 3), "old", "as read")
    make_sku_change(shop, ("log.2", 120, 0), "during", "second")
    make_sku_change(shop, ("log.2", 130, 0), "after it was read", "second")
    options = {"table": "sku_info", "low_mark": "log.2:100", "high_mark": "log.2:200"}
    with pytest.raises(ValueError, match="not reached the high mark"):
        job.run(
            change_feed.start_table_feed, InputTables(spark, shop.deliver()), **options
        )
    make_sku_change(shop, ("log.2", 200, 0), "gone", "first", "d")
    job.run(change_feed.start_table_feed, InputTables(spark, shop.deliver()), **options)
    delete_last_commits(job)
    make_sku_change(shop, ("log.1", 800, 0), "old", "oldest")
    make_sku_change(shop, ("log.2", 110, 0), "during", "first")
    make_sku_change(shop, ("log.2", 105, 0), "gone", "first")
    late_arrival_seq = make_sku_change(
        shop, ("log.2", 140, 0), "after it was read", "third"
    )
    post_snapshot_seq = make_sku_change(shop, ("log.3", 4, 0), "new", "first", "c")
    missing_position_seq = make_sku_change(shop, ("log.3", None, 0), "old", "who knows")
    job.run(change_feed.start_table_feed, InputTables(spark, shop.deliver()), **options)
    seq_counts = Counter(
        record.get("seq") for record in lines(f"{job.output}/topic=sku_info")
    )
    assert seq_counts == {None: 3, late_arrival_seq: 1, post_snapshot_seq: 1}
    assert [
        record["seq"] for record in lines(f"{job.output}/topic=unplaced_changes")
    ] == [missing_position_seq]
    expected = {
        "old": "as read",
        "during": "second",
        "after it was read": "third",
        "new": "first",
    }
    replayed_df = change_feed.replay_table_feed(
        spark, job.output, "sku_info", "sku_name"
    )
    assert_same_rows(replayed_df, expected.items())


def test_feed_without_snapshot_starts_after_low_watermark(spark, shop, job):
    _, expected_seq = (
        make_sku_change(shop, ("log.1", 5, row_index), 1, "x") for row_index in (1, 2)
    )
    options = {"table": "sku_info", "snapshot": False, "low_mark": "log.1:5:1"}
    job.run(change_feed.start_table_feed, InputTables(spark, shop.deliver()), **options)
    assert [record["seq"] for record in lines(job.output)] == [expected_seq]
    with pytest.raises(ValueError, match="FILE:POS"):
        LogPosition.parse("log.1")


def test_feed_from_position_is_written_in_log_order(cramped, shop, job):
    make_sku_change(shop, None, "busy", "first read", "r", MIDNIGHT_MS - 1)
    for pos in (*range(30, 0, -1), 12):
        make_sku_change(shop, ("log.1", pos, 0), "busy", pos)
    make_sku_change(shop, None, "only read", "first read", "r")
    make_sku_change(shop, None, "only read", "second read", "r")
    make_sku_change(shop, ("log.1", 3, 1), "deleted", "x", "d")
    missing_position_seq = make_sku_change(shop, ("", 11, 0), "busy", "x")
    handover.write_feed_from_position(
        InputTables(cramped, shop.deliver()), job.output, "log.1:10"
    )
    feed = lines(f"{job.output}/change_feed")
    assert [
        (record["step"], record["op"], json.loads(record["after"])["sku_name"])
        for record in feed
    ] == [
        (0, "r", 9),
        *((pos - 9, "u", pos) for pos in range(10, 31)),
        (0, "r", "first read"),
    ]
    assert [record["seq"] for record in lines(f"{job.output}/unplaced_changes")] == [
        missing_position_seq
    ]
