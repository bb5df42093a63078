"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import corpus, jaccard_join
from tagloom.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tagloom.session import run_concurrently
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    make_near_duplicate,
    random_words,
    records,
    reference_component_ids,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame


def shingles(text, length=5):
    words = (text or "").encode().lower().split()
    count = max(len(words) - length + 1, bool(words))
    return {tuple(words[start : start + length]) for start in range(count)}


def brute_force_similar_pairs(shingle_sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def make_near_duplicate_groups(rng, n_groups):
    """Generate near-duplicate groups of varying size, above and below the similarity threshold."""
    texts = []
    for _ in range(n_groups):
        words = random_words(rng, rng.choice([3, 6, 9, 14, 36, 70, 130, 260]))
        edit_counts = (
            rng.randint(0, 1 + len(words) // 25) for _ in range(rng.randint(1, 9))
        )
        texts += [
            " ".join(make_near_duplicate(rng, words, n_edits))
            for n_edits in edit_counts
        ]
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("class_limits", [(4, 8), (1, 2), (0, 0)])
def test_similar_pairs_share_a_signature_ranked_on_at_least_one_side(
    threshold, class_limits
):
    texts = make_near_duplicate_groups(Random(1), 60)
    similarity = ShingleSimilarity(5, threshold, class_limits)
    table = pa.table({"digest": range(len(texts)), "text": texts})
    counts = Counter(similarity.sets(table["text"])[0].tolist())
    shared = similarity.shared_parts(
        table, lambda tokens: np.array([counts[t] for t in tokens])
    )
    candidates = shared.filter(
        [bool(packed) for packed in shared["shingles"].to_pylist()]
    )
    keys = defaultdict(set)
    ranked_keys = defaultdict(set)
    for batch in similarity.postings(
        candidates.rename_columns({"digest": "node"}).to_batches()
    ):
        for row in batch.to_pylist():
            keys[row["node"]].add(row["key"])
            if row["rank"] is not None:
                ranked_keys[row["node"]].add(row["key"])
    pairs = brute_force_similar_pairs(
        [shingles(text) for text in texts], similarity.ratio
    )
    assert pairs and all(
        ranked_keys[a] & keys[b] or ranked_keys[b] & keys[a] for a, b in pairs
    )


@pytest.fixture(scope="module")
def documents():
    rng = Random(2)
    hot_words, boilerplate, chain_words = (
        random_words(rng, count) for count in (150, 60, 400)
    )
    long_words = random_words(rng, 60_000)
    boundary_words = random_words(rng, 14)
    texts = [
        *make_near_duplicate_groups(rng, 25),
        *(
            " ".join(make_near_duplicate(rng, hot_words, rng.choice([1, 1, 1, 5])))
            for _ in range(90)
        ),
        *(
            " ".join(boilerplate + random_words(rng, rng.randint(4, 12)))
            for _ in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *[" ".join(random_words(rng, 90))] * 120,
        *(
            " ".join(words)
            for words in (
                long_words,
                make_near_duplicate(rng, long_words, 50),
                long_words[:30_000],
            )
        ),
        *(" ".join(boundary_words[:count]) for count in (14, 12, 10)),
        *(
            None,
            None,
            "",
            " \n",
            "Two Words",
            "two\twords",
            "ÉTÉ",
            "été",
            "a\xa0b",
            "a b",
        ),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:9],
        (None, texts[3]),
        (None, "no id at all"),
        (0, "a second text"),
    ]


@pytest.fixture(scope="module")
def results(cramped, documents):
    docs_df = with_clashing_columns(frame(cramped, documents, DOCS_SCHEMA))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard_join, "BLOCK_NODES", 8)
        patch.setattr(corpus, "LANE_BYTES", 1 << 17)
        similarity = ShingleSimilarity(class_limits=(2, 5))
        return run_concurrently(
            cramped,
            lambda: find_near_duplicate_groups(docs_df, similarity).toArrow(),
            lambda: find_near_duplicate_groups(docs_df, count_links=True).toArrow(),
            lambda: records(drop_near_duplicates(docs_df)),
        )


@pytest.fixture(scope="module")
def wanted(documents):
    doc_ids = [row[0] for row in documents]
    shingle_sets = [shingles(row[1]) for row in documents]
    edges = brute_force_similar_pairs(shingle_sets, ShingleSimilarity().ratio)
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = reference_component_ids(doc_ids, edges)
    return [
        (doc_ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(doc_ids))
    ]


def test_components_match_brute_force_with_skewed_groups_and_edge_cases(
    results, wanted
):
    assert_same_rows(results[0], [row[:3] for row in wanted])


def test_each_link_is_counted_once(results, wanted):
    assert_same_rows(results[1], wanted)


def test_drop_near_duplicates_keeps_one_row_per_group(results, wanted, documents):
    representatives = {
        row
        for row, (doc_id, _, component_id, _) in zip(documents, wanted)
        if doc_id == component_id
    }
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in results[2]], representatives
    )
    assert_clashing_columns_kept(results[2])


def test_identical_rows_are_deduplicated_map_side(spark, capsys):
    docs_df = spark.range(4000, numPartitions=4).selectExpr(
        "1L AS doc_id", "'a b c d e f' AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("1, Partial")
        for line in plan_lines
    )
    assert deduplicated_df.collect() == [(1, "a b c d e f")]
