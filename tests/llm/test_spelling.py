"""Test spelling variant grouping against an all-pairs reference, using synthetic words and typos."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from os.path import commonprefix
from random import Random

import pytest

from tagloom.llm.frames import materialize
from tagloom.llm.spelling import (
    group_spelling_variants,
    extract_words,
    build_signature_buckets,
    with_letter_vector,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame


def is_one_edit_apart(left, right):
    longer, shorter = sorted((left, right), key=len, reverse=True)
    prefix_len = len(commonprefix([left, right]))
    len_diff = len(longer) - len(shorter)
    return (
        left != right
        and len_diff <= 1
        and longer[prefix_len + 1 :] == shorter[prefix_len + 1 - len_diff :]
    )


def brute_force(occurrences, min_length=7, min_count=2, dominance=10):
    all_counts = Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in all_counts.items() if n >= min_count}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word in filter(neighbors.get, counts):
        best = min(neighbors[word], key=lambda other: (-counts[other], other))
        if counts[best] >= dominance * counts[word]:
            corrections[word] = best
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, n, len(neighbors[word]), counts.get(correction)


def make_words_df(spark, words):
    return frame(spark, [(word,) for word in words], "word string")


@pytest.mark.parametrize(("parts", "bucket_size"), [(3, 3), (4, 128), (7, 20)])
def test_dense_vocabulary_matches_brute_force(cramped, parts, bucket_size):
    rng = Random(parts)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(0, 6))) for _ in range(2500)]
    thresholds = {"min_length": 0, "min_count": 1, "dominance": 2}
    actual_df = group_spelling_variants(
        make_words_df(cramped, words),
        parts=parts,
        bucket_size=bucket_size,
        **thresholds,
    )
    assert_same_rows(actual_df, brute_force(words, **thresholds))


def test_handles_chains_ties_nulls_long_words_and_clashing_columns(spark):
    long_word = "ab" * 100_000
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinx": 20,
        "xpelinx": 2,
        "xpelinxx": 1,
    }
    counts |= {"tiedbya": 20, "tiedbyé": 20, "tiedbyz": 2, "nearmiss": 19, "nearmis": 2}
    counts |= {
        None: 3,
        "": 3,
        "short": 50,
        long_word: 20,
        long_word[:777] + long_word[778:]: 2,
        long_word[::-1]: 2,
    }
    counts |= {long_word + "c": 2, "c" + long_word[1:]: 2}
    words = list(Counter(counts).elements())
    words_df = with_clashing_columns(make_words_df(spark, words)).selectExpr(
        "*", "0 AS n", "'' AS vector"
    )
    expected = list(brute_force(words))
    assert ("xpelinx", "spelinx", "spelling", 2, 1, 20) in expected
    assert ("tiedbyz", "tiedbya", "tiedbya", 2, 2, 20) in expected
    assert_same_rows(group_spelling_variants(words_df), expected)


def test_anagrams_with_common_prefix_respect_bucket_size(spark):
    words_df = make_words_df(
        spark, ("common" + "".join(suffix) for suffix in permutations("abcdefg"))
    )
    buckets_df = build_signature_buckets(
        materialize(with_letter_vector(words_df)), parts=4, bucket_size=30
    )
    assert buckets_df.groupBy("bucket").count().filter("count > 30").isEmpty()


def test_repeated_bucket_splits_preserve_matches_for_long_anagrams(spark):
    prefix = "x" * 500
    words = [
        prefix + "".join(suffix)
        for size in (3, 4)
        for suffix in permutations("abcde", size)
    ]
    words += [prefix + "abcd"] * 30 + ["ordinary", "ordinery"]
    actual_df = group_spelling_variants(
        make_words_df(spark, words), min_count=1, bucket_size=8
    )
    assert_same_rows(actual_df, brute_force(words, min_count=1))


def test_empty_input_returns_empty_result(spark):
    assert group_spelling_variants(make_words_df(spark, [])).isEmpty()


def test_extract_words_matches_greedily_and_lowercases_only_ascii(spark):
    docs = [(1, "ÉCOLE d'Été×2 aĀbc"), (2, None), (None, ""), (3, "x")]
    rows = records(
        extract_words(
            with_clashing_columns(frame(spark, docs, DOCS_SCHEMA)), min_length=2
        )
    )
    assert [row["word"] for row in rows] == ["École", "Été×", "bc"]
    assert_clashing_columns_kept(rows)
