"""End-to-end tests of the queries and corpus pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagloom.llm import queries, statements
from tagloom.llm.frames import materialize
from tests.llm.support import (
    assert_clashing_columns_kept,
    records,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir, frame

SAMPLE_DATA_DIR = data_dir("sf0.01")
TOKEN = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')


def table(name):
    return pq.read_table(f"{SAMPLE_DATA_DIR}/{name}.parquet")


def encode_with_reference_tokenizer(texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return tokenizer, [encoding.ids for encoding in encodings]


def sort_by_doc_id(rows):
    return rows.sort_by("doc_id").to_pylist()


def check_source_mix(rows):
    sources = rows.group_by(["source", "target", "source_size"])
    sources = (
        sources.aggregate([("taken", "sum"), ("size", "max")])
        .sort_by("source")
        .to_pylist()
    )
    total_size = sum(source["source_size"] for source in sources)
    assert sum(source["target"] for source in sources) == pytest.approx(
        1.5 * total_size
    )
    assert all(
        abs(s["taken_sum"] - s["target"]) <= s["size_max"] / 2 + 1 for s in sources
    )
    weighted_sources = zip(sources, [3, 1, 2] * len(sources))
    ratios = [
        s["target"] / weight
        for s, weight in weighted_sources
        if s["target"] < 2 * s["source_size"]
    ]
    assert ratios == pytest.approx(ratios[:1] * len(ratios))


def check_chat_perspectives(rows):
    speakers_sql = """
        SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role != 'system'
    """
    assert_same_rows(
        rows.select(["conv_id", "perspective"]), run_sql(SAMPLE_DATA_DIR, speakers_sql)
    )


def check_toxicity_scores(rows):
    held_out = [
        row
        for row in rows.join(table("labels"), "doc_id").to_pylist()
        if row["held_out"]
    ]
    confusion = Counter((row["toxic"], row["predicted"]) for row in held_out)
    assert (
        confusion[1, 1] >= confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def check_secret_findings(rows):
    expected = [
        TOKEN.sub("[REDACTED]", row["text"])
        for row in sort_by_doc_id(table("documents"))
    ]
    assert [row["redacted_text"] for row in sort_by_doc_id(rows)] == expected


def check_passage_dedup(rows):
    clean_texts = [
        row["clean_text"]
        for row in sort_by_doc_id(rows)
        if row["n_words"] - row["removed_words"] >= 50
    ]
    assert len(clean_texts) == len(set(clean_texts)) and len(rows) == len(
        table("documents")
    )


def check_training_order(rows):
    _, token_ids = encode_with_reference_tokenizer(
        table("documents")["text"].to_pylist()
    )
    assert sum(rows["n_tokens"].to_pylist()) == sum(len(ids) + 1 for ids in token_ids)


def check_token_digests(rows):
    tokenizer, token_ids = encode_with_reference_tokenizer(
        row["text"] for row in sort_by_doc_id(table("documents"))
    )
    for row, ids in zip(sort_by_doc_id(rows), token_ids, strict=True):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def check_similar_embeddings(rows):
    link_counts_sql = """
        SELECT a.vec_id, count(b.vec_id) AS n_links FROM embeddings a LEFT JOIN embeddings b
        ON a.label = b.label AND a.vec_id != b.vec_id
        AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.93 GROUP BY 1
    """
    assert_same_rows(
        rows.select(["vec_id", "n_links"]), run_sql(SAMPLE_DATA_DIR, link_counts_sql)
    )


def check_packed_pieces(rows):
    docs = table("documents")
    _, token_ids = encode_with_reference_tokenizer(docs["text"].to_pylist())
    tokens_with_eos = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(docs["doc_id"].to_pylist(), token_ids, strict=True)
    }
    num_full_sequences, remainder = divmod(
        sum(map(len, tokens_with_eos.values())), 4096
    )
    sequence_lengths = [4096] * num_full_sequences + [
        2**bit for bit in range(11, -1, -1) if remainder & 2**bit
    ]
    packed_counts = Counter()
    for row in rows.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        doc_tokens, start = tokens_with_eos[row["doc_id"]], packed_counts[row["doc_id"]]
        assert (
            0
            <= row["offset"]
            == packed_counts.total() - sum(sequence_lengths[: row["sequence_id"]])
        )
        assert (row["start"], row["doc_tokens"]) == (start, len(doc_tokens))
        assert 0 < row["length"] <= sequence_lengths[row["sequence_id"]] - row["offset"]
        assert row["ids_crc32"] == zlib.crc32(
            np.array(doc_tokens[start:][: row["length"]], "<u4")
        )
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_with_eos.items()
    }


def check_against(sql, rows):
    assert_same_rows(rows, run_sql(SAMPLE_DATA_DIR, sql))


CHECKS = {
    "similar_documents": partial(check_against, statements.SIMILAR_DOCUMENTS_SQL),
    "similar_embeddings": check_similar_embeddings,
    "secret_findings": check_secret_findings,
    "source_mix": check_source_mix,
    "chat_perspectives": check_chat_perspectives,
    "toxicity_scores": check_toxicity_scores,
    "nearest_vectors": partial(check_against, statements.NEAREST_VECTORS_SQL),
    "passage_dedup": check_passage_dedup,
    "training_order": check_training_order,
    "token_digests": check_token_digests,
    "packed_pieces": check_packed_pieces,
    "filter_interactions": partial(check_against, statements.FILTER_INTERACTIONS_SQL),
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "labels", "embeddings", "conversations"):
        pq.write_table(table(name).slice(0, 0), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def on_given_tables(spark, side_by_side):
    return side_by_side(
        test_on_the_given_tables,
        lambda name: getattr(queries, name)(spark, SAMPLE_DATA_DIR).toArrow(),
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir, side_by_side):
    def run_query(name):
        query = corpus_pipeline.run if name == "pipeline" else getattr(queries, name)
        return query(spark, empty_dir).toArrow()

    return side_by_side(test_empty_tables_give_empty_results, run_query)


@pytest.mark.parametrize("name", CHECKS)
def test_on_the_given_tables(on_given_tables, name):
    CHECKS[name](on_given_tables[name].result())


@pytest.mark.parametrize("name", ["pipeline", *CHECKS])
def test_empty_tables_give_empty_results(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == 0


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    scores = queries.toxicity_scores(spark, input_dir).filter("held_out").toArrow()
    labelled_scores = scores.join(
        pq.read_table(f"{input_dir}/labels.parquet"), "doc_id"
    ).to_pylist()
    confusion = Counter((row["toxic"], row["predicted"]) for row in labelled_scores)
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = queries.read_table(spark, SAMPLE_DATA_DIR, "documents")
    long_text = " ".join(f"w{i}" for i in range(50_000))
    edge_cases = [
        (None,) * 5,
        (-1, "", None, "src1", 0),
        *[(-2, long_text, "en", None, None)] * 2,
    ]
    docs_df = with_clashing_columns(
        docs_df.union(frame(spark, edge_cases, docs_df.schema.toDDL()))
    )
    stage_outputs = [records(docs_df)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, SAMPLE_DATA_DIR))
        stage_outputs.append(records(docs_df))
        assert_clashing_columns_kept(stage_outputs[-1])
    raw, filtered, deduplicated, redacted, mixed, encoded = stage_outputs
    assert all(list(rows[0]) == list(raw[0]) for rows in stage_outputs[:-1])

    labels = {row["doc_id"]: row["toxic"] for row in table("labels").to_pylist()}
    retained_counts = Counter(labels.get(row["doc_id"]) for row in filtered)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] <= 0.2 * label_counts[1]
        and retained_counts[0] >= 0.99 * label_counts[0]
    )

    docs_by_id = {row["doc_id"]: row for row in filtered if row["doc_id"] is not None}
    pq.write_table(
        pa.Table.from_pylist(list(docs_by_id.values())), tmp_path / "documents.parquet"
    )
    component_ids = run_sql(str(tmp_path), statements.SIMILAR_DOCUMENTS_SQL)[
        "component_id"
    ].to_pylist()
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {None, -1, -2, *component_ids}
    )

    expected_texts = {
        row["doc_id"]: row["text"] and TOKEN.sub("[REDACTED]", row["text"])
        for row in deduplicated
    }
    assert {row["doc_id"]: row["text"] for row in redacted} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in redacted if row["n_chars"])

    word_counts = [
        sum(len((row["text"] or "").split()) for row in rows)
        for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.06)
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}

    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    _, token_ids = encode_with_reference_tokenizer(
        expected_texts[row["doc_id"]] for row in encoded
    )
    assert [row["tokens"] for row in encoded] == token_ids


def test_secret_filter_dictionary_includes_words_from_long_documents(
    spark, monkeypatch
):
    original_redact = corpus_pipeline.redact_secrets
    models = []

    def redact_spy(docs_df, model, **kwargs):
        models.append(model)
        return original_redact(docs_df, model, **kwargs)

    monkeypatch.setattr(corpus_pipeline, "redact_secrets", redact_spy)
    # The token is a dummy value, not a real credential.
    template = "window " * 5000 + 'farthest farthest token = "{}"'
    token = hashlib.sha1().hexdigest()
    docs_df = frame(
        spark,
        [(template.format(token), "web", 0)],
        "text string, source string, n_chars int",
    )
    expected = template.format("[REDACTED]")
    redacted_df = corpus_pipeline.without_secrets(spark, docs_df, SAMPLE_DATA_DIR)
    assert_same_rows(redacted_df, [(expected, "web", len(expected))])
    lookup_words = ("window", "farthest", "wind", "lonely", "zzzz")
    assert [word for word in lookup_words if word in models[0].dictionary] == [
        "window",
        "farthest",
    ]
