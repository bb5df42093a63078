"""Test cross-polytope LSH against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagloom.llm import queries, vector_dedup
from tagloom.llm.vector_dedup import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tagloom.session import run_concurrently
from tests.llm.support import records, reference_component_ids, with_clashing_columns
from tests.support import assert_same_rows, frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)), expected)


@pytest.mark.parametrize("count", [100, 10**5, 10**9])
def test_recall_at_threshold_holds_for_any_dataset_size(count):
    rng = np.random.default_rng(9)
    lsh = CrossPolytopeLSH.tuned(count, 64, 0.93, 0.99, 4, 0)
    left = l2_normalize(rng.normal(size=(500, 64)))
    right = make_vectors_at_cosine(rng, left, 0.93)
    collided = np.zeros(500, bool)
    for table in range(lsh.tables):
        left_keys = lsh.keys(left, table)
        right_keys = lsh.keys(right, table)
        collided |= ((left_keys == right_keys[0]) | (right_keys == left_keys[0])).any(
            axis=0
        )
    assert collided.mean() >= 0.97
    assert lsh.tables < CrossPolytopeLSH.tuned(count, 64, 0.93, 0.99, 1, 0).tables


def make_anisotropic_vectors(rng, count, num_duplicates):
    """Return vectors with mean cosine 0.7, then near-duplicates of the first ones at cosine 0.931."""
    residuals = l2_normalize(rng.normal(size=(count, 63)))
    residuals = np.vstack(
        [residuals, make_vectors_at_cosine(rng, residuals[:num_duplicates], 0.77)]
    )
    return np.hstack(
        [np.full((len(residuals), 1), math.sqrt(0.7)), math.sqrt(0.3) * residuals]
    )


@pytest.mark.parametrize("count", [10_000, 40_000, 1_000_000])
def test_anisotropy_does_not_inflate_false_positive_candidates(count):
    vectors = make_anisotropic_vectors(np.random.default_rng(12), 3000, 500)
    scopes = np.zeros(3500, np.int64)
    sample = pa.table({"vector": vectors[1000:3000].tolist(), "scope": scopes[:2000]})
    lsh = CrossPolytopeLSH.tuned(count, 64, 0.93, 0.99, 4, 0).fitted(
        sample, count, 0.93, 0.99
    )
    collided, false_positives = False, 0
    for table in range(lsh.tables):
        keys = lsh.keys(lsh.residuals(vectors, scopes), table)
        left_keys = keys[:, :500]
        right_keys = keys[:, 3000:]
        collided |= ((left_keys == right_keys[0]) | (right_keys == left_keys[0])).any(
            axis=0
        )
        false_positives += np.isin(keys[:, :1500], keys[0, 1500:3000]).sum()
    assert collided.mean() >= 0.97 and false_positives / 1500**2 * count < 100


def test_finds_injected_near_duplicates_in_anisotropic_vectors(spark, tmp_path):
    vectors = make_anisotropic_vectors(np.random.default_rng(13), 5000, 200)
    columns = {
        "vec_id": range(5200),
        "embedding": vectors.tolist(),
        "label": [1] * 5200,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result = (
        queries.similar_embeddings(spark, str(tmp_path)).toArrow().sort_by("vec_id")
    )
    actual = result["n_links"].to_numpy()
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.97 * expected.sum() >= 0.97 * 400


def make_clusters_with_edge_cases():
    rng = np.random.default_rng(10)
    centers = l2_normalize(rng.normal(size=(60, 40)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.tile(centers[0], (150, 1)), rng.uniform(0.94, 0.999, (150, 1))
    )
    vectors = [
        *centers,
        *dense_cluster * 7,
        *make_vectors_at_cosine(rng, centers, 0.99),
        *[centers[1]] * 100,
    ]
    rows = [(vector.tolist(), 1) for vector in vectors]
    rows += [(centers[0].tolist(), label) for label in (2, 2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 40,
        [math.nan] * 40,
        [math.inf, 1.0],
        [1.0, None],
    ]
    rows += [
        (vector, 1)
        for vector in [*invalid_vectors, *invalid_vectors, [3.0, 4.0], [3.0, 4.0, 0.1]]
    ]
    rows_with_ids = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    return [*rows_with_ids, *rows_with_ids[5:8], (None, *rows[9]), (None, [1.0], 5)]


def make_pairs_near_threshold():
    rng = np.random.default_rng(11)
    left = l2_normalize(rng.normal(size=(600, 64)))
    right = make_vectors_at_cosine(rng, left, np.repeat([0.9301, 0.9299], 300)[:, None])
    return [
        (vec_id, vector.tolist(), None) for vec_id, vector in enumerate([*left, *right])
    ]


@pytest.fixture(scope="module")
def results(cramped):
    clusters_df = with_clashing_columns(
        frame(cramped, make_clusters_with_edge_cases(), EMBEDDINGS_SCHEMA)
    )
    pairs_df = frame(cramped, make_pairs_near_threshold(), EMBEDDINGS_SCHEMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_dedup, "BLOCK_NODES", 16)
        return run_concurrently(
            cramped,
            lambda: find_near_duplicate_vectors(
                clusters_df, within="label", recall=0.9999
            ).toArrow(),
            lambda: records(find_near_duplicate_vectors(pairs_df)),
        )


def test_links_and_components_match_brute_force_with_dense_clusters_and_edge_cases(
    results,
):
    ids, vectors, labels = zip(*make_clusters_with_edge_cases())
    padded = np.array([((vector or []) + [0] * 40)[:40] for vector in vectors], float)
    with np.errstate(invalid="ignore"):
        adjacency = l2_normalize(padded) @ l2_normalize(padded).T >= 0.93
    adjacency &= np.array(labels, float)[:, None] == np.array(labels, float)
    np.fill_diagonal(adjacency, False)
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = zip(ids, adjacency.sum(axis=1).tolist(), components)
    assert_same_rows(
        results[0],
        [
            (vec_id, n, component, vec_id == component)
            for vec_id, n, component in expected
        ],
    )


def test_links_nearly_all_pairs_just_above_threshold_and_none_below(results):
    linked_pair_ids = [row["vec_id"] % 600 for row in results[1] if row["n_links"]]
    assert max(linked_pair_ids) < 300 and len(linked_pair_ids) >= 0.97 * 600
