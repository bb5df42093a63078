"""Test the filter audit against applying the filters in every order. All texts are synthetic."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tagloom.llm.filter_audit import (
    SYMBOLS,
    audit_filter_orders,
    evaluate_quality_filters,
    with_text_metrics,
)
from tagloom.llm.transducer import METRIC_NAMES, TextMetricsCounter, distinct_word_mask
from tagloom.llm.words import WORD_PATTERN, find_words
from tests.llm.support import (
    assert_clashing_columns_kept,
    records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame

DOCS_SCHEMA = "doc_id long, lang string, text string"
TEXT_FRAGMENTS = [
    *"aAZ#| \t\n\x0b\x0c\r\0\x1c\x85\xa0É漢😀",
    "eight by",
    "abcdefgh",
    "abcdefghi",
]


def measures(text):
    words = re.findall(WORD_PATTERN, text)
    n_uppercase, n_symbols = (
        len(re.findall(f"[{char_class}]", text)) for char_class in ("A-Z", SYMBOLS)
    )
    return len(words), len(set(words)), n_uppercase, len(text), n_symbols


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_text_metrics_match_regex_reference(texts):
    actual = TextMetricsCounter(SYMBOLS)(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        measures(text or "") for text in texts
    ]


def test_distinct_word_mask_handles_hash_collisions():
    long_word = "x" * 30
    words = find_words(
        pa.array(
            [
                f"a a\0 b a {long_word}y {long_word}z {long_word}y y{long_word} {long_word}",
                "a b a",
                "",
            ]
        )
    )
    mask = distinct_word_mask(words, np.zeros(len(words.starts), np.uint64))
    assert [doc_mask.sum() for doc_mask in np.split(mask, words.bounds[1:-1])] == [
        7,
        2,
        0,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join),
    st.integers(1, 20),
)
def test_text_metrics_are_independent_of_block_size(text, block_bytes):
    (actual,) = TextMetricsCounter(SYMBOLS, block_bytes)(pa.array([text])).to_pylist()
    assert tuple(actual.values()) == measures(text)


def test_peak_memory_stays_below_input_size_for_large_text():
    line, repeats = " ".join(f"Wé{i}#" for i in range(5000)) + "\n", 600
    texts = pa.array([line * repeats])
    tracemalloc.start()
    (actual,) = TextMetricsCounter(SYMBOLS)(texts).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = dict(
        zip(METRIC_NAMES, (count * repeats for count in measures(line)), strict=True)
    )
    assert actual == expected | {"n_distinct_words": 5000} and peak_bytes < texts.nbytes


def test_text_metrics_handle_invalid_utf8_and_preserve_other_columns(spark):
    docs_df = with_clashing_columns(
        spark.sql("SELECT string(X'41FF2042') AS text, -1 AS n_words")
    )
    (row,) = records(with_text_metrics(docs_df).drop("text"))
    assert tuple(row[name] for name in METRIC_NAMES) == measures("A� B")
    assert_clashing_columns_kept([row])


def test_quality_filters_handle_boundaries_nulls_ties_duplicates_and_long_text(cramped):
    boundary_text = " ".join(f"w{i % 100}" for i in range(200))
    long_text = " ".join(map(str, range(400_000)))
    docs = [
        (1, "en", boundary_text),
        (2, "en", boundary_text + " w0"),
        (3, None, boundary_text[3:]),
        (4, "de", long_text + "|"),
    ]
    docs += [
        (5, "en", "AAA" + "é" * 97),
        (6, "en", "AAA" + "é" * 96),
        (7, "", None),
        (8, "en", ""),
    ]
    docs += [
        (1, "en", boundary_text),
        (None, "en", boundary_text),
        *((doc_id, "de", boundary_text) for doc_id in range(10, 40)),
    ]
    expected = []
    for doc_id, lang, text in docs:
        metrics = n_words, n_distinct, n_uppercase, n_chars, n_symbols = measures(
            text or ""
        )
        same_text_ids = [
            other_id
            for other_id, _, other_text in docs
            if (other_text or "") == (text or "") and other_id
        ]
        failures = (
            n_words < 200,
            2 * n_distinct < n_words,
            100 * n_uppercase > 3 * n_chars,
            n_symbols > 0,
        )
        expected.append(
            (
                doc_id,
                lang or "",
                *metrics,
                *failures,
                doc_id is not None and doc_id > min(same_text_ids),
            )
        )
    docs_df = with_clashing_columns(frame(cramped, docs, DOCS_SCHEMA)).withColumn(
        "part", lit(0)
    )
    assert_same_rows(evaluate_quality_filters(docs_df, part_column="lang"), expected)


def test_audit_matches_applying_filters_in_every_order(spark):
    rng, filter_names = Random(0), "WXYZ"
    langs = rng.choices(["en", "de", None], [30, 10, 1], k=300)
    docs = [
        (lang, "".join(rng.sample(filter_names[1:], rng.randint(0, 3))))
        for lang in langs
    ]
    docs = [(*doc, rng.choice([True, False, None])) for doc in docs]
    expected, total_removed = [], Counter()
    for lang in set(langs):
        lang_docs = [doc for doc in docs if doc[0] == lang]
        for order in permutations(filter_names):
            remaining = lang_docs
            for step, name in enumerate(order, 1):
                removed = [good for _, failed, good in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failing = [failed for _, failed, _ in lang_docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count(name),
                )
                expected.append(
                    (lang, "".join(order), step, *counts, removed.count(True))
                )
                total_removed[lang, name] += len(removed)
    docs_df = with_clashing_columns(
        frame(spark, docs, "lang string, failed string, good boolean")
    )
    filters = {name: when(col("failed").contains(name), True) for name in filter_names}
    audit_df = audit_filter_orders(docs_df, filters, "lang", {"good_lost": col("good")})
    assert_same_rows(
        audit_df,
        [(*row, total_removed[row[0], row[1][row[2] - 1]]) for row in expected],
    )


def test_order_labels_use_a_delimiter_when_filter_names_are_ambiguous(spark):
    filters = {"a": col("id") < 2, "aa": col("id") < 3}
    audit_df = audit_filter_orders(spark.range(5), filters, lit(""))
    expected = [("a>aa", 1, 2), ("a>aa", 2, 1), ("aa>a", 1, 3), ("aa>a", 2, 0)]
    assert_same_rows(audit_df.select("filter_order", "step", "removed"), expected)
    with pytest.raises(ValueError, match="cannot hold"):
        audit_filter_orders(spark.range(5), {"a>b": lit(True)}, lit(""))


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    evaluated_df = evaluate_quality_filters(frame(spark, [], DOCS_SCHEMA))
    assert audit_filter_orders(evaluated_df, {"A": col("too_short")}).isEmpty()
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filter_orders(evaluated_df, dict.fromkeys("ABCDEFG", col("too_short")))
