"""Test the catalog drift, CDC gap, log field and discount reports against hand-computed results."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

from tagloom.plans.catalog.drift import catalog_drift_report
from tagloom.plans.ingest.log_split import start_log_split
from tagloom.plans.profiles.discounts import buyer_discount_labels
from tagloom.plans.quality import log_fields
from tagloom.plans.quality.gaps import change_gap_audit
from tagloom.plans.quality.log_fields import log_field_inventory, read_field_inventory
from tagloom.streaming.job import run_once
from tests.support import MIDNIGHT_MS, assert_same_rows, data_dir


def test_drift_report_uses_latest_version_of_each_row(spark, shop):
    shop.set_table(
        "base_trademark", [("same", None), ("new name", "a"), ("gone", "b"), ("x", "")]
    )
    shop.change(
        "base_trademark",
        MIDNIGHT_MS + 1,
        "u",
        id="new name",
        tm_name="A",
        logo="ignored",
    )
    shop.change("base_trademark", MIDNIGHT_MS, "d", id="new name")
    for key, op in (
        ("same", "r"),
        ("x", "u"),
        ("added", "c"),
        ("gone", "d"),
        ("never there", "d"),
    ):
        shop.change("base_trademark", MIDNIGHT_MS, op, id=key)
    expected = [
        ("new name", "tm_name", "changed", "a", "A"),
        ("x", "tm_name", "changed", "", None),
        ("added", "id", "added", None, "added"),
        ("gone", "id", "removed", "gone", None),
    ]
    report_df = catalog_drift_report(spark, shop.deliver())
    assert_same_rows(report_df, [("base_trademark", *row) for row in expected])


def test_gap_audit_compares_each_change_with_previous_version(cramped, shop):
    changes = [
        ("u", '{"id":1}', '{"id":1,"a":1}', "no_row", None),
        ("u", '{"a":"1","id":1,"b":null}', '{"id":1,"a":2.50}', None, None),
        ("u", '{"id":1,"a":2.5,"b":""}', '{"id":1}', "mismatch", "a,b"),
        ("c", None, '{"id":1}', "double_insert", None),
        ("u", "[]", '{"id":1}', "no_before", None),
        ("r", None, '{"id":1,"a":3}', None, None),
        ("d", '{"id":1,"a":3}', None, None, None),
        ("d", '{"id":1,"a":3}', None, "no_row", None),
        ("c", None, '{"id":1}', None, None),
    ]
    expected, previous_seq = [], None
    for ts_ms, (op, before, after, issue, fields) in enumerate(changes):
        seq, _duplicate_seq = (
            shop.envelope("any", op=op, before=before, after=after, ts_ms=ts_ms)
            for _ in range(2)
        )
        if issue:
            expected.append((seq, "any", "1", op, issue, previous_seq, fields))
        previous_seq = seq
    assert_same_rows(change_gap_audit(cramped, shop.deliver()), expected)


def test_finds_unknown_log_fields_at_any_depth(spark, shop):
    common = '"common":{"mid":"m","os":"iOS","vc":2.10},"ts":1'
    nested_json = r'{"\u0061":[[{"b":[true, false , null, "7"]}], [ ]]}'
    first_seq = shop.message(f'{{{common},"x":1,"x":{nested_json}}}')
    last_seq = shop.message(f'{{{common},"x":{{"seq":0}}}}')
    shared_fields = {
        "common.mid": "string",
        "common.os": "string",
        "common.vc": "number",
        "ts": "number",
    }
    expected = [
        *(
            (path, json_type, 2, first_seq, last_seq)
            for path, json_type in shared_fields.items()
        ),
        ("x.a[][].b[]", "boolean", 2, first_seq, first_seq),
        ("x.a[][].b[]", "string", 1, first_seq, first_seq),
        ("x.seq", "number", 1, last_seq, last_seq),
    ]
    inventory_df = log_field_inventory(spark, shop.deliver())
    assert_same_rows(inventory_df, [("page", "2.10", *row) for row in expected])


def test_records_that_differ_only_in_values_are_parsed_once(
    spark, tmp_path, monkeypatch
):
    # The records and their unusual JSON formatting are synthetic test data.
    versions = {
        '"vc":"v1"': "v1",
        '"vc":""': "",
        '"vc" : -2.10e+1': "-2.10e+1",
        r'"v\u0063":"0"': "0",
        '"vc":null': None,
        '"vc":true': "true",
        '"vc":"old","vc":{"a": [1.50,"b"]}': '{"a": [1.50,"b"]}',
    }
    lines, seqs_by_field = [], {}
    for seq, (member, vc) in enumerate(list(versions.items()) * 30):
        text = json.dumps(f'""0 "vc":{seq}, é [{{\\', ensure_ascii=False)
        other_members = (
            rf'"k-1\"" : [{text}, -{seq}E-2, {{"":{text}}}, false],"n2":{seq}.5'
        )
        lines.append(f'{{"seq":{seq},{other_members},"common":{{{member}}}}}\n')
        for leaf in iter_leaves(json.loads(lines[-1]) | {"seq": None}, ""):
            seqs_by_field.setdefault(("page", vc, *leaf), []).append(seq)
    partition_dir = tmp_path / "topic=page" / "batch=0"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text("".join(lines))
    original_parse = log_fields.with_json_object
    parsed_row_counts = []

    def parse_spy(df, *args):
        parsed_row_counts.append(df.count())
        return original_parse(df, *args)

    monkeypatch.setattr(log_fields, "with_json_object", parse_spy)
    expected = [
        (*field, len(seqs), min(seqs), max(seqs))
        for field, seqs in seqs_by_field.items()
    ]
    assert_same_rows(read_field_inventory(spark, str(tmp_path)), expected)
    assert parsed_row_counts == [len(versions)]


def iter_leaves(value, path):
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_leaves(child, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from iter_leaves(child, f"{path}[]")
    elif value is not None:
        yield path[1:], {str: "string", bool: "boolean"}.get(type(value), "number")


def test_field_inventory_matches_python_reference_on_sample_log(spark):
    output_dir = run_once(start_log_split, spark, data_dir("sf0.01"))
    expected_counts = Counter()
    for route in ("page", "start", "err", "display", "action"):
        for file in Path(output_dir, f"topic={route}").rglob("part-*"):
            for record in map(json.loads, file.read_bytes().splitlines()):
                leaves = iter_leaves(record | {"seq": None, "pos": None}, "")
                expected_counts.update(
                    (route, record["common"].get("vc"), *leaf) for leaf in leaves
                )
    inventory_df = read_field_inventory(spark, output_dir).drop("first_seq", "last_seq")
    assert_same_rows(
        inventory_df, [(*field, count) for field, count in expected_counts.items()]
    )


def test_corrected_order_line_is_counted_once_per_buyer(spark, shop):
    orders = [
        (1, "old", "9", 1),
        (1, "Li", "2", 2),
        (2, "Li ", "10", 1),
        (3, "", "", 1),
    ]
    for key, consignee, province, create_time in orders:
        recipient = {"consignee": consignee, "province_id": province}
        shop.change(
            "order_info",
            MIDNIGHT_MS,
            id=key,
            user_id=1,
            create_time=create_time,
            **recipient,
        )
    amounts = {"order_price": 10, "split_activity_amount": 4, "split_total_amount": 15}
    for key, quantity, coupon_amount in ((1, 2, 1), (2, 3, -2), (3, None, None)):
        line_fields = {"sku_num": quantity, "split_coupon_amount": coupon_amount}
        shop.change(
            "order_detail", MIDNIGHT_MS, id=key, order_id=key, **line_fields, **amounts
        )
    expected = ("1", 3, 5, *map(Decimal, (50, 12, -1, 45)), 0.22, 2, "10")
    assert_same_rows(buyer_discount_labels(spark, shop.deliver()), [expected])
