"""Queries that run the operators with production settings on a directory of corpus tables."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    crc32,
    floor,
    isnull,
    lit,
    transform,
    xxhash64,
)

from tagloom.llm import bpe
from tagloom.llm.arrays import from_binary_array
from tagloom.llm.chat import render_speaker_perspectives
from tagloom.llm.filter_audit import audit_filter_orders, evaluate_quality_filters
from tagloom.llm.frames import make_batched_udf, materialize
from tagloom.llm.jaccard_join import find_near_duplicate_groups
from tagloom.llm.mixing import plan_mixes, word_count
from tagloom.llm.packing import pack_documents
from tagloom.llm.pivot_search import PivotIndex
from tagloom.llm.repeated_passages import remove_repeated_passages
from tagloom.llm.secret_scan import (
    SecretFilter,
    build_word_dictionary,
    scan_secrets,
    train_secret_filter,
)
from tagloom.llm.starter_findings import generate_synthetic_findings
from tagloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tagloom.llm.training_shards import write_shards
from tagloom.llm.vector_dedup import find_near_duplicate_vectors
from tagloom.llm.vectors import is_finite
from tagloom.operators.joins import lookup
from tagloom.operators.running import with_row_number
from tagloom.storage.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
PACKING_END_TOKEN = 2
FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def build_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``MIX_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = materialize(
        docs.select("source").distinct().withColumn("last", isnull("source"))
    )
    ranked_df = with_row_number(sources_df, [], ["last", "source"], "rank")
    weight_idx = ((col("rank") - 1) % len(MIX_WEIGHTS)).cast("int")
    return ranked_df.select(
        "source", lit(list(MIX_WEIGHTS))[weight_idx].alias("weight")
    )


def build_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity classifier, excluding the held-out labels."""
    labels_df = read_table(docs.sparkSession, sf_dir, "labels")
    return train_toxicity(docs, labels_df.filter(~is_held_out()))


def build_secret_filter(docs: DataFrame) -> SecretFilter:
    """Train a secret filter on synthetic findings, for a corpus with no reviewed findings yet."""
    dictionary = build_word_dictionary(docs)
    return train_secret_filter(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, sf_dir, "documents")
    size = word_count("text").alias("size")
    digest = xxhash64("text").alias("digest")
    doc_sizes_df = materialize(docs.select("doc_id", "source", size, digest))
    plan_df = plan_mixes(
        doc_sizes_df,
        build_source_weights(doc_sizes_df),
        [MIX_SHARE],
        max_epochs=MIX_MAX_EPOCHS,
        size=col("size"),
        identity=("doc_id", "digest"),
    )
    mix_exprs = (
        "targets[0] AS target",
        "size * copies[0] AS taken",
        "copies[0] AS copies",
    )
    return plan_df.selectExpr("doc_id", "size", "source_size", *mix_exprs, "source")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as a training example from each speaker's perspective."""
    return render_speaker_perspectives(
        read_table(spark, sf_dir, "conversations"), speaker_column="role"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(docs, build_toxicity_model(docs, sf_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets and redacted text, using ``source`` as the file path."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs, build_secret_filter(docs), path_column="source").drop(
        "text", "source"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize all embeddings to steps of 1/256 and return the top 5 matches for every 50th."""
    embeddings_df = read_table(spark, sf_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = embeddings_df.select("vec_id", quantized.alias("embedding"))
    return PivotIndex.build(vectors).top_k(vectors.filter("vec_id % 50 = 0"), 5)


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("text")


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards and return the location of each sequence."""
    vocabulary = bpe.Vocabulary(TOKENIZER_FILE)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded_df = bpe.encode(docs, vocabulary, packing=vocabulary.packing)
    output_dir = f"{new_scratch_path(spark)}/shards"
    return write_shards(
        encoded_df, output_dir, vocabulary.packing, vocabulary.specials[END_OF_TEXT]
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(TOKENIZER_FILE)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    decoded_df = bpe.decode(
        bpe.encode(docs, vocabulary, packing="<u4"), vocabulary, packing="<u4"
    )
    return decoded_df.selectExpr(
        "doc_id",
        "length(tokens) div 4 AS n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, at cosine threshold 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), 0.93, within="label"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into unpadded sequences of up to 4096 tokens and return chunk locations."""
    vocabulary = bpe.Vocabulary(TOKENIZER_FILE)
    token_dtype = vocabulary.packing

    def compute_checksums(tokens: pa.Array) -> pa.Array:
        ids, offsets = from_binary_array(tokens, token_dtype)
        ids_uint32 = ids.astype("<u4")
        return pa.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded_df = bpe.encode(docs, vocabulary, packing=token_dtype)
    checksum = make_batched_udf(spark, lambda: compute_checksums, "long")(
        "tokens"
    ).alias("ids_crc32")
    return pack_documents(
        encoded_df, token_dtype, PACKING_END_TOKEN, split_tail=True
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what the five ``FILTERS`` remove per language, at each step of every ordering."""
    flagged_df = evaluate_quality_filters(
        read_table(spark, sf_dir, "documents"), part_column="lang"
    )
    label_aggs = (bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labels_df = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    return audit_filter_orders(
        lookup(flagged_df, labels_df, "doc_id"),
        {filter_id: col(flag_column) for filter_id, flag_column in FILTERS.items()},
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )
