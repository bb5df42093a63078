"""Test sequence packing against a token-by-token reference. All token ids are synthetic."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np
import pytest

from tagloom.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import records, with_clashing_columns
from tests.support import assert_same_rows, frame, settings

END, PAD = 2, 0


def pack_token_ids(token_ids):
    return None if token_ids is None else np.array(token_ids, "<u2").tobytes()


def make_docs_df(spark, docs):
    return frame(
        spark,
        [(doc_id, pack_token_ids(ids)) for doc_id, ids in docs],
        "doc_id long, tokens binary",
    )


def brute_force(docs, window):
    ids_with_eos = [[*(ids or []), END] for _, ids in docs]
    stream = [
        (doc_index, start)
        for doc_index, ids in enumerate(ids_with_eos)
        for start in range(len(ids))
    ]
    for (sequence_id, doc_index), positions in groupby(
        range(len(stream)), lambda i: (i // window, stream[i][0])
    ):
        first, *rest = positions
        start, length, ids = stream[first][1], len(rest) + 1, ids_with_eos[doc_index]
        piece = pack_token_ids(ids[start : start + length])
        yield docs[doc_index][0], start, length, len(
            ids
        ), sequence_id, first % window, piece


@pytest.mark.parametrize("window", [1, 16, 4096])
def test_packed_pieces_match_brute_force(spark, window):
    rng = Random(window)
    docs = [
        (doc_id, rng.choices(range(65536), k=rng.randrange(40)))
        for doc_id in range(300)
    ]
    docs[50:50] = [
        (None, [7]),
        (1, None),
        (1, []),
        (2, [5] * 15),
        (2, [5] * 15),
        (3, [9] * 30_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        docs_df = with_clashing_columns(make_docs_df(spark, docs)).selectExpr(
            "*", "0 AS partition"
        )
        pieces_df = pack_documents(docs_df, "<u2", END, window)
        assert_same_rows(pieces_df, brute_force(docs, window))


def test_packing_handles_empty_partitions_without_gaps_or_shuffle(spark, capsys):
    docs_df = (
        spark.range(0, 100, 1, 20)
        .filter("id % 40 < 3")
        .selectExpr("id doc_id", "X'0700' tokens")
    )
    pieces_df = pack_documents(docs_df, "<u2", END, 5)
    assert_same_rows(
        pieces_df,
        brute_force([(doc_id, [7]) for doc_id in range(100) if doc_id % 40 < 3], 5),
    )
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("last", "tail"), [([], [END, END]), ([4], [END, 4, END] + [PAD] * 5)]
)
def test_last_sequence_is_padded_unless_length_is_a_power_of_two(spark, last, tail):
    pieces_df = pack_documents(
        make_docs_df(spark, [(1, [5, 5]), (2, [6] * 5), (3, last)]), "<u2", END, 8
    )
    full_seq, tail_seq = records(
        assemble_sequences(pieces_df, "<u2", PAD, 8).orderBy("sequence_id")
    )
    assert full_seq["tokens"] == pack_token_ids(
        [5, 5, END, 6, 6, 6, 6, 6]
    ) and tail_seq["tokens"] == pack_token_ids(tail)
    assert [tuple(piece.values()) for piece in full_seq["boundaries"]] == [
        (0, 3, 1, 0),
        (3, 5, 2, 0),
    ]
    assert tail_seq["boundaries"][0] == {
        "offset": 0,
        "length": 1,
        "doc_id": 2,
        "start": 5,
    }


@pytest.mark.parametrize(
    ("sizes", "lengths"),
    [
        ([20, 0, 22], [16, 16, 8, 4, 1]),
        ([2, 3], [4, 2, 1]),
        ([30, 0], [16, 16]),
        ([], []),
    ],
)
def test_split_tail_avoids_padding(spark, sizes, lengths):
    docs = [(doc_id, list(range(10, 10 + size))) for doc_id, size in enumerate(sizes)]
    pieces_df = pack_documents(
        make_docs_df(spark, docs), "<u2", END, 16, split_tail=True
    )
    sequences = records(
        assemble_sequences(pieces_df, "<u2", PAD, 16).orderBy("sequence_id")
    )
    assert [(row["sequence_id"], row["n_tokens"]) for row in sequences] == list(
        enumerate(lengths)
    )
    tokens_by_doc = {doc_id: pack_token_ids([*ids, END]) for doc_id, ids in docs}
    assert b"".join(row["tokens"] for row in sequences) == b"".join(
        tokens_by_doc.values()
    )
    for row in sequences:
        for offset, length, doc_id, start in map(dict.values, row["boundaries"]):
            piece = row["tokens"][2 * offset : 2 * (offset + length)]
            assert piece == tokens_by_doc[doc_id][2 * start : 2 * (start + length)]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_docs_df(spark, []), "<u2", END).isEmpty()
