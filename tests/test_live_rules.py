"""Test updating routing rules while a job is running."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tagloom.plans.dimensions import sync
from tagloom.plans.ingest import routing
from tagloom.plans.ingest.rules import RULES_TABLE
from tagloom.sources.tables import InputTables
from tagloom.streaming import store
from tagloom.streaming.job import Batch
from tests.awkward import EdgeCaseGenerator
from tests.support import (
    MIDNIGHT_MS,
    assert_same_rows,
    expected,
    delete_last_commits,
    frame,
)


def make_dim_rule(rule_seq, sink, source, columns, key="id", op="u"):
    return rule_seq, "dim", source, None, sink, columns, "info", key, op


def make_fact_rule(rule_seq, columns, op="u"):
    return rule_seq, "fact", "order_info", "c", "new_orders", columns, None, None, op


def test_dimension_tables_match_full_sync_after_rule_updates(
    narrow, shop, job, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    generator = EdgeCaseGenerator(shop, seed=4)
    shop.set_table(RULES_TABLE, [])
    rule_updates = [
        [
            make_dim_rule(1, "users", "user_info", "name,gender"),
            make_dim_rule(2, "sku", "sku_info", "price"),
        ],
        [
            make_dim_rule(4, "users", "user_info", "id", "gender"),
            make_dim_rule(5, "sku", None, None, op="d"),
        ],
        [
            make_dim_rule(3, "users", "user_info", "late edit"),
            make_dim_rule(6, "orders", "order_info", "id"),
        ],
    ]
    for rules in rule_updates:
        shop.add_rows(RULES_TABLE, rules)
        generator.queue(messages=0, changes=150)
        if rules is rule_updates[-1]:
            delete_last_commits(job)
        job.run(
            sync.start_dimension_sync,
            InputTables(narrow, shop.deliver()),
            live_rules=True,
        )
        assert_same_rows(
            sync.read_cells(narrow, job.output), expected(shop.folder, "dim_sync_job")
        )
    keys_df = frame(narrow, [("M",), ("1",)], "row_key string")
    assert_same_rows(
        sync.read_rows_by_key(narrow, job.output, "users", keys_df).select("row_key"),
        [("M",)],
    )
    stored_df = sync.DIMENSIONS.read(narrow, job.output)
    assert_same_rows(stored_df.select("rule_seq").distinct(), [(4,), (6,)])


def test_fact_routing_is_exactly_once_and_reuses_rules_on_retry(narrow, shop, job):
    shop.set_table(RULES_TABLE, [])

    def run_routing(*rules):
        shop.add_rows(RULES_TABLE, rules)
        seq = shop.change("order_info", MIDNIGHT_MS, id=1)
        job.run(
            routing.start_fact_routing,
            InputTables(narrow, shop.deliver()),
            live_rules=True,
        )
        return seq

    def read_routed_cells():
        return routing.read_fact_cells(narrow, job.output).select("seq", "column_name")

    def failing_route(_batch, _messages):
        raise OSError("disk is gone")

    seq_before_rule = run_routing()
    seq_with_rule = run_routing(make_fact_rule(1, "a"))
    seq_after_delete = run_routing(make_fact_rule(2, "a", "d"))
    initial_rows = [(seq_before_rule, "a"), (seq_with_rule, "a")]
    assert_same_rows(read_routed_cells(), initial_rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Batch, "route", failing_route)
        with pytest.raises(StreamingQueryException, match="disk is gone"):
            run_routing(make_fact_rule(3, "b"))
    last_seq = run_routing(make_fact_rule(4, "c"))
    assert_same_rows(
        read_routed_cells(),
        [*initial_rows, (seq_after_delete, "b"), (last_seq - 10, "b"), (last_seq, "c")],
    )
