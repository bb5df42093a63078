"""Test incremental order line joins against a nested-loop join, using synthetic CDC records."""

from __future__ import annotations

from random import Random

import pytest

from tagloom.plans.labels import line_matching
from tagloom.plans.labels.line_matching import JoinChain, JoinStep
from tagloom.streaming.incremental import IncrementalTable, append_increment
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.store import State
from tests.support import assert_same_rows, frame, to_sorted_rows

IMAGES_SCHEMA = "seq bigint, table_name string, id string, ts_ms bigint"
JOIN_BOUNDS = {"detail": (9, 2), "sku": (1, 4), "brand": (0, 7), "category": (3, 5)}
HOPS = [
    JoinStep(name, "order_id", {"order_id": "id", name: "seq"}, *JOIN_BOUNDS[name])
    for name in JOIN_BOUNDS
]
CHAIN = JoinChain((), HOPS)
TABLES = ["order_info", *JOIN_BOUNDS]


def nested_loop_join(images):
    lines = [
        ((seq,), key, ts_ms)
        for seq, table, key, ts_ms in images
        if table == "order_info"
    ]
    for name, (before_ms, after_ms) in JOIN_BOUNDS.items():
        lines = [
            ((*seqs, seq), left_key, max(latest_ms, ts_ms))
            for seqs, left_key, latest_ms in lines
            for seq, table, right_key, ts_ms in images
            if (table, right_key) == (name, left_key)
            and -before_ms <= ts_ms - latest_ms <= after_ms
        ]
    return [seqs for seqs, _key, _latest_ms in lines]


def make_input_batches(skewed_table):
    """Build three batches of random row images, join interval boundary cases and a hot key in one table."""
    rng, batches = Random(0), [[], [], []]
    for table in rng.choices(TABLES, k=150):
        rng.choice(batches).append((table, rng.choice("ab"), rng.randrange(60)))
    boundary_offsets = [
        (0, -9, 4, 11, 16),
        (0, 2, 6, 13, 18),
        (0, -9, -1, 0, -3),
        (0, 2, 6, 13, 19),
    ]
    cases = [
        (offsets, late_table) for offsets in boundary_offsets for late_table in TABLES
    ]
    for case_id, (offsets, late_table) in enumerate(cases, 1):
        for table, offset_ms in zip(TABLES, offsets, strict=True):
            batches[table == late_table].append(
                (table, f"case {case_id}", 1000 * case_id + offset_ms)
            )
    for table in TABLES:
        batches[1] += [(table, "hot", -1000)] * (150 if table == skewed_table else 1)
    batches[2].append(("order_info", "hot", -1000))
    return [
        [(1000 * batch_id + index, *image) for index, image in enumerate(images)]
        for batch_id, images in enumerate(batches)
    ]


@pytest.fixture(scope="module")
def matched(narrow, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("lines")

    def run_join_chain(name):
        job = Job(f"{base_dir}/{name}/output", f"{base_dir}/{name}/restart")
        lines = []
        for batch_id, images in enumerate(make_input_batches(name)):
            with Batch(narrow, job, batch_id) as batch:
                image_table = append_increment(
                    batch,
                    State("images"),
                    frame(narrow, images, IMAGES_SCHEMA).coalesce(1),
                )
                lines += to_sorted_rows(
                    CHAIN.new_lines(batch, image_table).select(
                        "order_seq", *JOIN_BOUNDS
                    )
                )
        return lines

    return side_by_side(
        test_every_line_comes_once_whichever_table_is_crowded, run_join_chain
    )


@pytest.mark.parametrize("name", ["none", "sku", "brand", "category"])
def test_every_line_comes_once_whichever_table_is_crowded(matched, name):
    assert_same_rows(
        matched[name].result(), nested_loop_join(sum(make_input_batches(name), []))
    )


def test_changes_outside_join_interval_do_not_mark_step_as_skewed(
    narrow, job, monkeypatch
):
    def new_matches_spy(left, right, match, *args):
        recorded_matches.append(match)
        return original_new_matches(left, right, match, *args)

    def make_images(ts_ms, copies):
        rows = [(ts_ms, table, table if copies > 1 else "a", ts_ms) for table in TABLES]
        return frame(narrow, rows * copies, IMAGES_SCHEMA).coalesce(1)

    with Batch(narrow, job, 0) as batch:
        CHAIN.new_lines(batch, IncrementalTable(make_images(0, 1), None))
    recorded_matches = []
    original_new_matches = line_matching.new_matches
    monkeypatch.setattr(line_matching, "new_matches", new_matches_spy)
    with Batch(narrow, job, 1) as batch:
        assert (
            CHAIN.new_lines(
                batch, IncrementalTable(make_images(500, 1), make_images(0, 150))
            ).count()
            == 1
        )
    assert recorded_matches == [CHAIN.hops[0].match]
