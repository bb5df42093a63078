"""Test the physical plans of queries over the large input tables."""

from __future__ import annotations

import re

import pytest

from tagloom.functions.clock import DAY_MS, MINUTE_MS
from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.operators.sketches import BloomFilter
from tagloom.plans.dimensions.sync import DIMENSIONS, read_rows_by_key
from tagloom.plans.ingest import rules
from tagloom.plans.labels.demographics import demographic_labels
from tagloom.plans.profiles.merge import plan_profile_inputs
from tagloom.plans.quality.lateness import late_change_audit
from tagloom.plans.traffic.visitors import channel_uv
from tagloom.sources.changes import changes, get_current_snapshot, images
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.partitions import KEYS_PER_RANGE
from tagloom.storage.scratch import materialize
from tests.support import MIDNIGHT_MS, assert_same_rows, data_dir, frame


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def envelopes(cramped):
    return InputTables(cramped, data_dir("sf0.001")).read(CHANGES_TOPIC)


def test_log_is_parsed_once_with_pruned_schema(spark, explain):
    plan = explain(channel_uv(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "displays" not in plan and "Python" not in plan


def test_table_filter_is_pushed_down(envelopes, explain):
    plan = explain(get_current_snapshot(envelopes, "order_info", "user_id"))
    assert re.search(r"PushedFilters: .*EqualTo\(source.table,order_info\)", plan)
    assert "partial_max_by" in plan and "Window" not in plan


def test_unused_row_payloads_are_pruned(envelopes, explain):
    plan = explain(changes(envelopes).select("table_name", "ts_ms"))
    assert (
        "struct<op:string,source:struct<db:string,table:string>,ts_ms:bigint>" in plan
    )


def test_image_scan_prunes_before_image_and_log_position(envelopes, explain):
    plan = explain(images(envelopes, "order_info"))
    assert "op:string,after:string,source:struct<db:string,table:string>,ts_ms" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(source.table,order_info\)", plan)


def test_interval_joins_shuffle_by_key_and_time(envelopes, explain):
    plan = explain(demographic_labels(envelopes))
    assert len(re.findall(r"hashpartitioning\(uid#\d+, _bucket#", plan)) == 2
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_arrival_order_scan_avoids_single_partition(spark, explain):
    plan = explain(late_change_audit(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan and "NestedLoop" not in plan


def assert_key_filter_pushed_down(plan, column):
    tree = plan.partition("\n\n")[0]
    above_join, _, below_join = tree.partition("LeftSemi")
    assert (
        "Aggregate" in above_join
        and "Aggregate" not in below_join.partition("Scan parquet")[0]
    )
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column},", plan)


def test_dimension_lookup_uses_dynamic_partition_pruning(cramped, tmp_path, explain):
    keys = [
        str(partition * KEYS_PER_RANGE + offset)
        for partition in range(4)
        for offset in (1, 2)
    ]
    for batch_id, column in enumerate("ab"):
        rows = [("t", key, column, 1, 1) for key in keys]
        schema = "sink_table string, row_key string, column_name string, ts_ms long, seq long"
        DIMENSIONS.append(str(tmp_path), batch_id, frame(cramped, rows, schema))
    # Corrupt the other partitions so the test fails if any of them is read.
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "key_part=2":
            file.write_bytes(b"not parquet")
    lookup_keys_df = materialize(frame(cramped, [(keys[4],)], "row_key string"))
    cells_df = read_rows_by_key(cramped, str(tmp_path), "t", lookup_keys_df)
    plan = explain(cells_df)
    assert (
        len(re.findall(r"PartitionFilters: .*dynamicpruningexpression\(key_part", plan))
        == 2
    )
    assert (
        "Aggregate" in plan.partition("LeftSemi")[0]
        and "GreaterThanOrEqual" not in plan
    )
    assert_same_rows(
        cells_df.select("row_key", "column_name"), [(keys[4], "a"), (keys[4], "b")]
    )


def test_bloom_filter_merges_only_probed_blocks(spark, explain):
    bloom = BloomFilter(["id"], 1000, 0.01)
    unseen_df = bloom.unseen(
        spark.range(3), materialize(bloom.build(spark.range(1000)))
    )
    assert_key_filter_pushed_down(explain(unseen_df), "block")


def test_large_batch_prunes_bloom_filters_by_period(spark, explain):
    bloom = BloomFilter(["id"], 350_000, 0.01, period_ms=DAY_MS)
    filter_df = materialize(bloom.build(spark.range(0, 30 * DAY_MS, MINUTE_MS)))
    plan = explain(
        bloom.unseen(spark.range(29 * DAY_MS, 29 * DAY_MS + 50_000), filter_df)
    )
    lower_bounds = re.findall(r"GreaterThanOrEqual\(block,(\d+)\)", plan)
    assert min(map(int, lower_bounds)) >= 29 * bloom.blocks


def test_single_day_backfill_pushes_down_time_range(spark, explain):
    tables = InputTables(spark, data_dir("sf0.001"))
    *_, build_labels = plan_profile_inputs(
        tables, MIDNIGHT_MS, MIDNIGHT_MS + DAY_MS, DAY_MS, DEFAULT_AS_OF
    )
    start_ms = MIDNIGHT_MS - DAY_MS - 5 * MINUTE_MS
    end_ms = MIDNIGHT_MS + 2 * DAY_MS + 5 * MINUTE_MS
    pushed_filters = (
        f"GreaterThanOrEqual(ts_ms,{start_ms}), LessThanOrEqual(ts_ms,{end_ms})"
    )
    assert explain(build_labels()).count(pushed_filters) == 2


def test_rule_backfill_reads_only_routed_tables_and_missed_seq_range(
    spark, shop, explain, monkeypatch
):
    table_names = ["sku_info", "spu_info", "order_info"] * 40
    all_changes = {shop.change(name, MIDNIGHT_MS, id=1): name for name in table_names}
    changes_in_range = {
        seq: name for seq, name in all_changes.items() if 400 < seq <= 900
    }
    tables = InputTables(spark, shop.deliver())
    route_offsets = [("sku_info", 700), ("sku_info", 400), ("spu_info", 500)]
    routes_df = frame(spark, route_offsets, "table_name string, served_to bigint")
    backfill_df = rules.read_backfill_changes(tables, routes_df, 900).select("seq")
    assert_same_rows(
        backfill_df,
        [(seq,) for seq, name in changes_in_range.items() if name != "order_info"],
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", explain(backfill_df))
    assert (
        "GreaterThanOrEqual(seq,401)" in pushed_filters
        and "In(source.table" in pushed_filters
    )
    monkeypatch.setattr(rules, "MAX_NAMED_TABLES", 1)
    assert rules.read_backfill_changes(tables, routes_df, 900).count() == len(
        changes_in_range
    )
