"""Test the toxicity classifier on synthetic texts that use invented words and phrases as insults."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import toxicity
from tagloom.llm.ftrl import Ftrl
from tagloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    random_words,
    records,
    with_clashing_columns,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, toxic int"


def example(rng, is_toxic):
    """Generate a text. Both classes contain the phrases' words, but only toxic texts form the phrases."""
    words = random_words(rng, rng.randint(20, 200), 800)
    fragments = ["get", "lost", "you", "donkey"]
    if is_toxic:
        insults = [
            ["get lost", *fragments[2:]],
            [f"you {words[0]} donkey", *fragments[:2]],
        ]
        fragments = rng.choice([*insults, ["GRUMBLEWORT!!", *fragments]])
    for fragment, position in zip(fragments, range(0, 100, 5)):
        words.insert(position, fragment)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(cramped):
    rng = Random(5)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(2400)]
    docs = [(doc_id, example(rng, label)) for doc_id, label in labels]
    docs += [*docs[:5], (None, "no id"), (-1, None), (-2, "x"), (-3, "y")]
    labels += [*labels[:5], (None, 1), (-1, 0), (-2, None), (-3, 7), (-4, 1)]
    input_dfs = frame(cramped, docs, DOCS_SCHEMA), frame(cramped, labels, LABELS_SCHEMA)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_USES_PER_TASK", 50_000)
        return train_toxicity(
            *map(with_clashing_columns, input_dfs), rows_per_class=800
        )


def test_learns_unigrams_bigrams_and_skip_grams(spark, model):
    rng = Random(6)
    holdout_df = frame(
        spark, [(n, example(rng, n % 2)) for n in range(600)], DOCS_SCHEMA
    )
    scored_rows = records(score_toxicity(holdout_df, model))
    assert (
        sum(row["predicted"] == row["doc_id"] % 2 for row in scored_rows) >= 0.98 * 600
    )
    assert len(model.features) < 3000


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    texts = [
        None,
        "",
        " ?! ",
        "w1 w2 " * 200_000,
        "w1 w2 " * 200_000 + "grumblewort",
        None,
    ]
    docs_df = with_clashing_columns(
        frame(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    )
    restored_model = ToxicityModel.from_table(model.to_table(spark))
    rows = records(
        score_toxicity(docs_df.withColumn("score", docs_df["text"]), restored_model)
    )
    assert [row["predicted"] for row in rows] == [0, 0, 0, 0, 1, 0]
    prior = 1 / (1 + math.exp(-model.intercept))
    assert [row["score"] for row in rows[:3]] == pytest.approx([prior] * 3)
    assert_clashing_columns_kept(rows)
    assert drop_toxic(docs_df, model).count() == 5


def test_detects_toxic_passage_anywhere_in_long_varied_text(spark, model):
    rng, docs = Random(7), []
    for doc_id in range(200):
        words = random_words(rng, 5000, 20_000)
        words.insert(rng.randrange(5000), example(rng, doc_id % 2))
        docs.append((doc_id, " ".join(words)))
    scored_df = score_toxicity(frame(spark, docs, DOCS_SCHEMA), model)
    predicted = [row["predicted"] for row in records(scored_df)]
    assert sum(predicted[1::2]) >= 90 and sum(predicted[::2]) <= 1


def test_model_is_independent_of_partitioning(spark, cramped):
    rng = Random(8)
    docs = [(doc_id, example(rng, doc_id % 2)) for doc_id in range(200)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    model_a, model_b = (
        train_toxicity(
            frame(session, docs, DOCS_SCHEMA).repartition(n),
            frame(session, labels, LABELS_SCHEMA),
        )
        for session, n in ((spark, 1), (cramped, 7))
    )
    assert (
        np.array_equal(model_a.features, model_b.features) and len(model_a.features) > 0
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and model_a.intercept == model_b.intercept
    )


def test_features_are_words_stems_bigrams_and_skip_grams():
    rng = Random(9)
    texts = [
        [word * 2 for word in random_words(rng, size, 150)]
        for size in (0, 1, 2, 40, 90)
    ]
    reference_sets = [
        {(size, word[:size]) for word in words for size in (4, 6, None)}
        | {(step, *pair) for step in (1, 2) for pair in zip(words, words[step:])}
        for words in texts
    ]
    featurized = toxicity._featurize_examples(
        pa.array(" ".join(words).upper() for words in texts)
    )
    hashed_sets = [
        set(np.frombuffer(row["features"], "<u4")) for row in featurized.to_pylist()
    ]
    overlaps = (
        [len(a & b) for a in sets for b in sets]
        for sets in (reference_sets, hashed_sets)
    )
    assert next(overlaps) == next(overlaps)


def test_detects_words_next_to_punctuation_or_invalid_utf8(spark, model):
    # The invalid UTF-8 byte is synthetic test data.
    punctuated = [
        'w1 "grumblewort"',
        "w1 “grumblewort”",
        "w1—grumblewort…",
        "¡w1\xa0«grumblewort»。",
    ]
    texts = [
        *(text.encode() for text in punctuated),
        b"\xff grumblewort",
        "w1 ñgrumblewort".encode(),
    ]
    docs_df = frame(spark, [(text,) for text in texts], "raw binary")
    scored_df = score_toxicity(docs_df.selectExpr("CAST(raw AS string) AS text"), model)
    *punctuated_scores, invalid_utf8_score, other_word_score = (
        row["score"] for row in records(scored_df.select("score"))
    )
    assert (
        len(set(punctuated_scores)) == 1
        and min(punctuated_scores[0], invalid_utf8_score) > 0.5 > other_word_score
    )


def test_model_without_labels_scores_one_half_and_drops_nothing(spark):
    docs_df = frame(spark, [(1, "text")], DOCS_SCHEMA)
    empty_model = train_toxicity(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert [row["score"] for row in records(score_toxicity(docs_df, empty_model))] == [
        0.5
    ]
    assert drop_toxic(docs_df, empty_model).count() == 1


def test_ftrl_step_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=0.1, epochs=1)
    weights, intercept = learner.fit(
        np.array([0, 1]), np.array([6, 1.0]), np.array([0, 2]), [1]
    )
    assert weights.tolist() == pytest.approx([(3 - 1) / ((1 + 3) / 0.5 + 0.1), 0])
    assert intercept == pytest.approx(0.5 / ((1 + 0.5) / 0.5 + 0.1))


def test_ftrl_fit_matches_scalar_reference():
    rng, learner = Random(10), Ftrl()
    rows = [
        {feature: rng.uniform(1, 3) for feature in rng.sample(range(20), 4)}
        for _ in range(80)
    ]
    labels = [int(min(row) < 3) for row in rows]
    z = [0.0] * 21
    n = [0.0] * 21

    def compute_weight(i):
        l1 = learner.l1 if i < 20 else 0
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return 0 if abs(z[i]) <= l1 else (math.copysign(l1, z[i]) - z[i]) / denominator

    shuffle_rng = np.random.default_rng(0)
    for row_index in np.concatenate(
        [shuffle_rng.permutation(80) for _ in range(learner.epochs)]
    ):
        inputs = rows[row_index] | {20: 1}
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in inputs.items())))
            - labels[row_index]
        )
        for i, x in inputs.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / learner.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2
    columns, values = map(
        np.array, zip(*(entry for row in rows for entry in row.items()))
    )
    weights, intercept = learner.fit(columns, values, np.arange(81) * 4, labels)
    assert [*weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(21)]
    )
