"""Test the pivot-distance index against a brute-force search over all pairs."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import pivot_search
from tagloom.llm.pivot_search import PivotIndex
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, frame


def make_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 6)) * rng.uniform(20, 200, (12, 1))
    return centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 6)) * 5


def integers():
    large_vectors = [
        [2**30 + offset, 2**30, 1, 0, 0, 0] for offset in (0, 0, 1)
    ] + [[2**30, 2**30, 2, 0, 0, 0]]
    edge_cases = [None, [1, None], [], [0] * 6, [9, 9]]
    vectors = [
        *make_clustered_vectors(500, 1).astype(int).tolist(),
        *[[90] * 6] * 250,
        *large_vectors,
        *edge_cases,
    ]
    rows = list(zip(range(len(vectors), 0, -1), vectors))
    return [*rows, *rows[:2], (None, [1] * 6)]


def floats():
    vectors = [
        *(make_clustered_vectors(300, 2) // 0.25 / 4).tolist(),
        [math.nan] * 6,
        [math.inf] + [0.0] * 5,
    ]
    return list(enumerate(vectors))


CASES = {
    "integers with ties and odd rows": (integers(), "bigint", 5),
    "floats": (floats(), "float", 20),
    "fewer rows than k": ([(1, [1, 2]), (2, [-3, -4])], "int", 5),
}


def select_query_rows(rows):
    return rows[::20] + rows[-14:]


def brute_force(rows, k):
    def is_valid(row):
        return None not in row and all(
            value is not None and math.isfinite(value) for value in row[1]
        )

    candidates = list(filter(is_valid, rows))
    for query_id, query in filter(is_valid, select_query_rows(rows)):
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.fixture(scope="module")
def results(cramped, side_by_side):
    def search(name):
        rows, element_type, k = CASES[name]
        schema = f"vec_id long, embedding array<{element_type}>"
        vectors_df = with_clashing_columns(frame(cramped, rows, schema))
        index_options = {
            "pivots": 8,
            "sample_rows": 99,
            "annulus_rows": 9,
            "shard_bytes": 4000,
        }
        queries_df = with_clashing_columns(
            frame(cramped, select_query_rows(rows), schema)
        )
        return (
            PivotIndex.build(vectors_df, **index_options).top_k(queries_df, k).toArrow()
        )

    return side_by_side(test_the_search_is_exact, search)


@pytest.mark.parametrize("name", CASES)
def test_the_search_is_exact(results, name):
    rows, _, k = CASES[name]
    assert_same_rows(results[name].result(), list(brute_force(rows, k)))


def test_batched_top_k_processes_each_query_once(spark, monkeypatch):
    rows = integers()
    schema = "vec_id long, embedding array<bigint>"
    index = PivotIndex.build(frame(spark, rows, schema))
    queries_df = frame(spark, select_query_rows(rows), schema)
    original_best, batch_sizes = PivotIndex._best, []

    def best_spy(self, batch_df, *args):
        batch_sizes.append(batch_df.count())
        return original_best(self, batch_df, *args)

    monkeypatch.setattr(PivotIndex, "_best", best_spy)
    assert_same_rows(
        index.top_k(queries_df, 5, wave_queries=20), list(brute_force(rows, 5))
    )
    assert len(batch_sizes) == 3 and max(batch_sizes) < 2 * 20
    assert index.top_k(queries_df.limit(0), 5).isEmpty()


@pytest.mark.parametrize(
    ("value", "size"),
    [
        (-128, 1),
        (128, 2),
        (2**15, 4),
        (2**31, 8),
        (0.25, 2),
        (1e5, 4),
        (0.1, 8),
        (1e300, 8),
    ],
)
def test_queries_are_serialized_with_smallest_lossless_dtype(value, size):
    vectors = np.array([[value, 0], [1, -1]])
    downcast = pivot_search._downcast_lossless(vectors)
    metadata = pivot_search._IndexMetadata(np.zeros((1, 2)), vectors.dtype.str)
    restored = metadata.unpack(pa.array([downcast.tobytes()]), len(vectors))
    assert downcast.itemsize == size
    assert restored.dtype == vectors.dtype and np.array_equal(restored, vectors)


def test_bounds_prune_most_shards_and_annuli_for_clustered_vectors(spark, monkeypatch):
    vectors = make_clustered_vectors(4000, 3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = frame(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = PivotIndex.build(vectors_df, annulus_rows=16)
    min_score = np.sort(vectors @ vectors[0])[-5] - 1e-9
    query = pa.record_batch(
        {"query": [0], "id": [0], "vector": [vectors[0]], "floor": [min_score]}
    )
    assert len(list(index.geometry.route(query, index.directory))) < 4
    (block,) = index.geometry.route(query.drop_columns("floor"), index.directory)
    original_products = pivot_search._products
    scored_vectors = []
    monkeypatch.setattr(
        pivot_search,
        "_products",
        lambda a, b: scored_vectors.extend(b) or original_products(a, b),
    )
    hits = index.geometry.search(index.annuli.toArrow(), block, 5, skip_own=False)
    assert set(hits["vec_id"].to_pylist()) == set(np.argsort(vectors @ vectors[0])[-5:])
    assert len(scored_vectors) < 400
