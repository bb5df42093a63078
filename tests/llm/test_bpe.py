"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import bpe
from tagloom.llm.merges import MergeTable
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    records,
    with_clashing_columns,
)
from tests.support import frame

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aaehinst'  \n\t\x1c\x85\xa0 　 ÀàÉİΣς7!😀́\0",
    *(
        "the",
        "ing",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|",
        "漢字",
    ),
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    vocabulary = bpe.Vocabulary(name)
    return (
        vocabulary,
        bpe.Encoder(vocabulary),
        Tokenizer.from_file(str(tokenizer_path(name))),
    )


def assert_matches_reference_tokenizer(name, texts):
    _, encoder, reference = both(name)
    ids, offsets = encoder(pa.array(texts, pa.string()))
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert (
            ids[start:stop].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(), max_size=30).map("".join))
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_across_code_points_and_word_lengths(name):
    rng = Random(7)
    texts = [f"A{char}b {char}{char} 1{char}" for char in map(chr, range(0x2100))]
    texts += [
        "".join(rng.choices("aeinrst", k=length)) for length in [*range(90), 5000] * 3
    ]
    texts += [char * length for char in "a!. " for length in range(1, 80)]
    assert_matches_reference_tokenizer(name, texts)


def test_merge_runs_only_for_words_with_incompatible_candidate_tokens(monkeypatch):
    a, b, c, bc, ab, aa = range(6)
    table = MergeTable(
        np.array([(b, c, bc), (a, b, ab), (a, a, aa)]), np.array([a, b, c]), 6
    )
    left, right = np.array([(ab, c), (a, bc), (aa, a), (a, aa), (a, b)]).T
    assert table.compatible(left, right).tolist() == [False, True, True, False, False]
    original_merge, merged_words = table._merge, []
    monkeypatch.setattr(
        table,
        "_merge",
        lambda *args: (merged_words.extend(args[-1]), original_merge(*args)),
    )
    tokens, _ = table.encode(
        np.array([a, b, a, a, b, c], np.int32), np.array([0, 3, 6])
    )
    assert tokens.tolist() == [ab, a, a, bc] and merged_words == [1]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_dataframe_with_edge_case_rows(spark, name):
    vocabulary, _, reference = both(name)
    texts = [
        None,
        "",
        " ",
        "It's  Ünï<|endoftext|>漢 😀\n",
        "same",
        "same",
        "long text, " * 70_000,
    ]
    docs_df = with_clashing_columns(
        frame(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    )
    rows = records(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    for text, row in zip(texts, rows, strict=True):
        assert (
            row["tokens"] == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["tokens"], skip_special_tokens=False
        )
        assert name.startswith("word") or row["decoded"] == (text or "")
    assert_clashing_columns_kept(rows)


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark):
    vocabulary, _, reference = both("byte_bpe_50k.json")
    partial_emoji_id = reference.encode("😀").ids[0]
    letter_id = reference.token_to_id("a")
    token_rows = [
        (None,),
        ([-1, None, letter_id, 10**6],),
        ([partial_emoji_id, letter_id],),
    ]
    decoded_df = bpe.decode(frame(spark, token_rows, "tokens array<int>"), vocabulary)
    assert [row["decoded"] for row in records(decoded_df)] == ["", "a", "�a"]


def test_rejects_tokenizer_config_incompatible_with_chunking(tmp_path):
    spec = json.loads(tokenizer_path(TOKENIZER_FILES[1]).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary(str(tmp_path / "prefixed.json"))
