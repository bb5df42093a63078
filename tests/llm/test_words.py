"""Test the word tokenization and hashing shared by all text operators."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.arrays import rebatch_by_group
from tagloom.llm.words import find_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x0b\x1cé\xa0\0", max_size=60), min_size=1))
def test_splits_on_whitespace_and_hashes_match_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = find_words(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens = [
        bytes(words.content[start:end]) for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_words_that_differ_only_in_order_hash_differently():
    text = "".join(8 * character for character in "abc acb bac")
    assert len(set(find_words(pa.array([text])).hashes())) == 3


def test_no_group_is_split_between_batches():
    keys = [[1, 1], [1, 2], [], [2], [2, 3]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3]]
