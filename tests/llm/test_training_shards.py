"""Test token shards: bijective shuffling, lossless round trips and resumable reads."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest

from tagloom.llm import training_shards
from tagloom.llm.permutation import FeistelPermutation
from tagloom.llm.training_shards import read_layout, read_sequences, write_shards
from tagloom.session import run_concurrently
from tagloom.storage.files import Folder
from tests.llm.support import records, with_clashing_columns
from tests.support import frame

END_TOKEN_ID = 65_535
PACKED_SCHEMA = "doc_id long, tokens binary"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.backward(slots), indices)


def test_large_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(5000)
    slots_a, slots_b = (
        FeistelPermutation(3 * 10**13, key).forward(indices) for key in "ab"
    )
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError, match="less than 5"):
        FeistelPermutation(5, "").forward([5])


def reference_slot(index, size, key):
    half_bits = max(-(-(size - 1).bit_length() // 2), 1)
    digest = hashlib.sha512(key.encode()).digest()
    left, right = divmod(index, 1 << half_bits)
    for offset in range(0, 64, 8):
        mixed = right ^ int.from_bytes(digest[offset : offset + 8], "little")
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (mixed ^ mixed >> 31) % (1 << half_bits)
    slot = right << half_bits | left
    return slot if slot < size else reference_slot(slot, size, key)


def test_shard_files_match_scalar_reference(spark, tmp_path):
    sequences = np.uint16([*range(150), END_TOKEN_ID, END_TOKEN_ID]).reshape(-1, 4)
    order = sorted(range(38), key=lambda i: reference_slot(i, 38, "a"))
    docs_df = frame(spark, [(1, np.uint16(range(150)).tobytes())], PACKED_SCHEMA)
    index = records(
        write_shards(docs_df, str(tmp_path), "<u2", END_TOKEN_ID, "a", 4, 16, passes=1)
    )
    shards = [
        np.fromfile(path, "<u2").tolist()
        for path in sorted({row["path"] for row in index})
    ]
    assert shards == [
        sequences[order[start : start + 16]].ravel().tolist() for start in (0, 16, 32)
    ]


def test_rejects_hadoop_only_filesystem_before_reading_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "uri", lambda _folder: "webhdfs://host/shards")
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "binary(raise_error('was read')) AS tokens"
    )
    with pytest.raises(ValueError, match="cannot write shards"):
        write_shards(docs_df, str(tmp_path), "<u2", END_TOKEN_ID)


@pytest.fixture(scope="module")
def documents():
    rng = Random(8)
    lengths = [*(rng.randint(0, 60) for _ in range(150)), 15, 16, 3000]
    rows = list(
        enumerate(
            np.uint16(rng.choices(range(END_TOKEN_ID), k=k)).tobytes() for k in lengths
        )
    )
    return [*rows, *rows[:3], (None, b"\1\0"), (None, None), (7, b"")]


@pytest.fixture(scope="module")
def written(spark, cramped, documents, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token shards")

    def write(name, session, rows, key, **options):
        docs_df = with_clashing_columns(frame(session, rows, PACKED_SCHEMA))
        return records(
            write_shards(
                docs_df,
                str(output_dir / name),
                "<u2",
                END_TOKEN_ID,
                key,
                16,
                100,
                **options,
            )
        )

    index, *_ = run_concurrently(
        spark,
        partial(write, "first", spark, documents, "a"),
        partial(write, "again", cramped, documents[::-1], "a", passes=1),
        partial(write, "other", spark, documents, "b"),
    )
    return output_dir, index


def test_round_trip_preserves_all_documents(written, documents):
    path = str(written[0] / "first")
    layout = read_layout(path)
    sequences = np.array(list(read_sequences(path)))
    slots = FeistelPermutation(layout.sequences, layout.key).forward(
        np.arange(layout.sequences)
    )
    stream = sequences[slots].ravel()
    assert set(stream[layout.tokens - 1 :]) == {END_TOKEN_ID}
    restored_docs = np.split(
        stream, np.flatnonzero(stream[: layout.tokens] == END_TOKEN_ID) + 1
    )[:-1]
    assert Counter(doc[:-1].tobytes() for doc in restored_docs) == Counter(
        t or b"" for _, t in documents
    )


def test_index_offsets_point_to_fixed_size_sequences(written):
    output_dir, index = written
    assert sorted(row["slot"] for row in index) == list(range(len(index)))
    assert (
        sum(row["n_tokens"] for row in index)
        == read_layout(str(output_dir / "first")).tokens
    )
    shards = [file.read_bytes() for file in sorted(output_dir.glob("first/*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {100 * 32}
    for row in index:
        assert (
            zlib.crc32(shards[row["shard"]][row["byte_offset"] :][:32]) == row["crc32"]
        )


@pytest.mark.parametrize("slot", [1, 99, 100, 250, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    path = str(written[0] / "first")
    assert np.array_equal(
        list(read_sequences(path, slot)), list(read_sequences(path))[slot:]
    )


def test_output_depends_on_key_but_not_on_input_order_or_job_config(written):
    baseline, same_key, different_key = (
        [file.read_bytes() for file in sorted(written[0].glob(f"{name}/*.bin"))]
        for name in ("first", "again", "other")
    )
    assert baseline == same_key != different_key


def test_numbered_copies_are_shuffled_independently(spark, tmp_path):
    rows = [(n, np.uint16(n).tobytes(), copy) for n in range(300) for copy in range(2)]
    docs_df = frame(spark, rows, f"{PACKED_SCHEMA}, copy int")
    write_shards(
        docs_df, str(tmp_path), "<u2", END_TOKEN_ID, identity=("doc_id", "copy")
    )
    (sequence,) = read_sequences(str(tmp_path))
    ids = sequence[sequence != END_TOKEN_ID]
    assert len(ids) == 600 and np.sum(ids[1:] == ids[:-1]) < 10


def test_heavily_duplicated_row_does_not_skew_sort_tasks(spark):
    skewed_df = spark.range(8000, numPartitions=4).selectExpr("id * (id % 2) AS id")
    stream_df = training_shards._build_token_stream(
        skewed_df.selectExpr("id", "binary(string(id)) AS tokens"), "a"
    )
    lane_counts = Counter(
        row["lane"] for row in records(stream_df) if row["tokens"] == b"0"
    )
    assert lane_counts.total() == 4000 and max(lane_counts.values()) < 4000 / 6


def test_rejects_directory_with_existing_output(spark, written):
    with pytest.raises(FileExistsError):
        write_shards(
            frame(spark, [], PACKED_SCHEMA),
            str(written[0] / "first"),
            "<u2",
            END_TOKEN_ID,
        )
