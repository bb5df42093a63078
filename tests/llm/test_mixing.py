"""Test that data mixes meet their targets, nest across budgets and do not depend on partitioning."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tagloom.llm.mixing import mix, plan_mixes
from tagloom.session import run_concurrently
from tests.llm.support import (
    assert_clashing_columns_kept,
    records,
    with_clashing_columns,
)
from tests.support import frame

WEIGHTS = {
    "hot": 1,
    "small": 5,
    "middle": 2,
    None: 1,
    "wordless": 3,
    "absent": 9,
    "off": 0,
}
SHARES = [0, 0.2, 1.1, 5]


def reference_budget_allocation(sizes, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if WEIGHTS.get(source)
    }
    while uncapped:
        remaining = budget - sum(
            targets[source] for source in sizes if source not in uncapped
        )
        targets |= {
            source: remaining * WEIGHTS[source] / sum(map(WEIGHTS.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


@pytest.fixture(scope="module")
def results(cramped):
    rng = Random(4)
    doc_counts = {
        "hot": 5000,
        "small": 40,
        "middle": 900,
        None: 700,
        "off": 30,
        "unlisted": 30,
    }
    texts = [
        (source, "w " * rng.randint(1, 9))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        ("wordless", None),
        ("wordless", " "),
        ("hot", None),
        ("off", "a\xa0b\n" * 9000),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += [*rows[:3], (None, "hot", "no id"), (None, "hot", "nor here")]
    docs_df = with_clashing_columns(
        frame(cramped, rows, "doc_id long, source string, text string")
    )
    return run_concurrently(
        cramped,
        lambda: records(plan_mixes(docs_df, WEIGHTS, SHARES, max_epochs=2)),
        lambda: records(
            mix(docs_df.repartition(3), WEIGHTS, SHARES[2], "copy", max_epochs=2)
        ),
    )


@pytest.mark.parametrize("budget", range(len(SHARES)))
def test_each_source_is_within_half_a_document_of_its_target(results, budget):
    sizes, sampled_sizes = Counter(), Counter()
    for row in results[0]:
        assert row["size"] == len((row["text"] or "").encode().split())
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"][budget]
    targets = reference_budget_allocation(sizes, SHARES[budget] * sizes.total(), 2)
    assert {row["source"]: row["source_size"] for row in results[0]} == sizes
    assert {
        row["source"]: row["targets"][budget] for row in results[0]
    } == pytest.approx(targets)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 5 for source in sizes)


def test_smaller_mixes_are_subsets_of_larger_mixes(results):
    assert all(row["copies"] == sorted(row["copies"]) for row in results[0])
    assert {copies for row in results[0] for copies in row["copies"]} == {0, 1, 2}


def test_mix_matches_planned_copies_regardless_of_partitioning(results):
    planned_copies = Counter()
    for row in results[0]:
        planned_copies[row["doc_id"], row["text"]] += row["copies"][2]
    assert Counter((row["doc_id"], row["text"]) for row in results[1]) == planned_copies
    assert_clashing_columns_kept(results[0] + results[1])


def test_row_copies_are_numbered_from_zero(results):
    expected = Counter(
        (row["doc_id"], n) for row in results[0] for n in range(row["copies"][2])
    )
    assert Counter((row["doc_id"], row["copy"]) for row in results[1]) == expected


def test_sampling_matches_cumulative_sum_in_hash_order(spark):
    rng = Random(1)
    docs = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice("aab")) for doc_id in range(3000)
    ]
    docs += [(0, "many copies", "b")] * 500
    docs_df = frame(spark, docs, "doc_id long, text string, source string")
    plan = plan_mixes(docs_df, {"a": 1, "b": 1}, [0.9]).selectExpr(
        "*", "shiftrightunsigned(xxhash64(0, doc_id, text), 4) AS draw"
    )
    plan = records(plan)
    for source in "ab":
        source_rows, sizes, expected = (
            [row for row in plan if row["source"] == source],
            Counter(),
            {},
        )
        for row in source_rows:
            sizes[row["draw"]] += row["size"]
        epochs, remaining = divmod(
            int(source_rows[0]["targets"][0] + 0.5), sizes.total()
        )
        for sample_hash, size in sorted(sizes.items()):
            expected[sample_hash], remaining = [
                epochs + (2 * remaining >= size)
            ], remaining - size
        assert {row["draw"]: row["copies"] for row in source_rows} == expected
