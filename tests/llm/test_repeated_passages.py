"""Test sparse suffix array deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from random import Random

import pytest

from tagloom.llm.repeated_passages import PassageSearch, remove_repeated_passages
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    make_near_duplicate,
    random_words,
    records,
    with_clashing_columns,
)
from tests.support import frame

SEARCHES = {
    "production": PassageSearch(),
    "crowded grams": PassageSearch(crowded=3),
    "short windows": PassageSearch(min_words=9, gram_words=2, crowded=300),
}


def brute_force(rows, length):
    def sort_key(row):
        digest = hashlib.sha256((row[1] or "").encode()).digest()
        return math.inf if row[0] is None else row[0], digest

    tokens_by_row = {
        row: re.findall(r"\S+\s*", row[1] or "", re.ASCII)
        for row in sorted(rows, key=sort_key)
    }
    occurrences_by_window = defaultdict(list)
    for row, tokens in tokens_by_row.items():
        words = [token.rstrip(" \t\n") for token in tokens]
        for start in range(len(words) - length + 1):
            occurrences_by_window[tuple(words[start : start + length])].append(
                (row, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for index, (row, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[row].update(range(start, start + length))
            removed[row].update(range(start, start + length) if index else ())
    for row, tokens in tokens_by_row.items():
        retained_text = "".join(
            token for pos, token in enumerate(tokens) if pos not in removed[row]
        )
        clean_text = row[1] and re.match(r"\s*", row[1], re.ASCII)[0] + retained_text
        yield row, (len(tokens), len(repeated[row]), removed[row], clean_text)


@pytest.fixture(scope="module")
def documents():
    rng = Random(3)
    passages = [random_words(rng, count) for count in (49, 50, 51, 80, 80, 80, 300)]
    long_passage = random_words(rng, 40_000)

    def make_filler():
        return random_words(rng, rng.randint(0, 70), vocabulary=3)

    texts = [
        *(
            " ".join(make_filler() + rng.choice(passages) + make_filler())
            for _ in range(70)
        ),
        *(
            "\t".join(make_near_duplicate(rng, passages[-1], 4)) + " \n"
            for _ in range(8)
        ),
        *(
            " ".join(words)
            for words in (
                long_passage,
                long_passage[-60:],
                passages[3] * 3,
                ["é"] * 200,
            )
        ),
        *["  " + " ".join(random_words(rng, 120))] * 30,
        *(None, None, "", " ", "short", "short", " ".join(passages[1]).upper()),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:9],
        (None, " ".join(long_passage[:99])),
        (5, " ".join(passages[2])),
    ]


@pytest.fixture(scope="module")
def results(cramped, documents, side_by_side):
    docs_df = with_clashing_columns(frame(cramped, documents, DOCS_SCHEMA))
    return side_by_side(
        test_every_repeated_window_is_found_and_all_but_its_first_are_cut,
        lambda name: records(remove_repeated_passages(docs_df, SEARCHES[name])),
    )


@pytest.mark.parametrize("name", SEARCHES)
def test_every_repeated_window_is_found_and_all_but_its_first_are_cut(
    results, documents, name
):
    rows = results[name].result()
    expected = dict(brute_force(documents, SEARCHES[name].min_words))
    assert len(rows) == len(documents)
    for row in rows:
        removed_positions = {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        }
        assert len(removed_positions) == row["removed_words"]
        actual = (
            row["n_words"],
            row["repeated_words"],
            removed_positions,
            row["clean_text"],
        )
        assert actual == expected[row["doc_id"], row["text"]]
    assert_clashing_columns_kept(rows)
