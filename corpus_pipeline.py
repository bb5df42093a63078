"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage is materialized as Parquet and read back by the next, so losing an executor recomputes
at most part of one stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tagloom.llm import bpe, queries
from tagloom.llm.frames import materialize_result
from tagloom.llm.jaccard_join import drop_near_duplicates
from tagloom.llm.mixing import mix
from tagloom.llm.secret_scan import REDACTED, redact_secrets
from tagloom.llm.toxicity import drop_toxic
from tagloom.session import session_builder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null and empty texts score the same as a text with no in-vocabulary words, and a long text gets
    the score of its most toxic passage. Duplicate rows are kept or dropped together. All columns
    pass through unchanged, regardless of name.
    """
    return drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per cluster of near-duplicate texts.

    Null texts and texts with no words are never clustered, and long texts are compared in full.
    All columns pass through unchanged, regardless of name.
    """
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept, including duplicates.

    Null and empty texts are unchanged, and long texts are scanned in full. All other columns pass
    through unchanged, regardless of name. The filter's vocabulary is built from all of ``docs``.
    """
    redacted_df = redact_secrets(
        docs, queries.build_secret_filter(docs), path_column="source"
    )
    redacted_length = when(col("text").contains(REDACTED), length("text"))
    return redacted_df.withColumn("n_chars", redacted_length.otherwise(col("n_chars")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    Null and empty texts count as zero words, long texts are never truncated, and duplicate rows
    are sampled together. All columns pass through unchanged, regardless of name.
    """
    weights = queries.build_source_weights(docs)
    return mix(docs, weights, queries.MIX_SHARE, max_epochs=queries.MIX_MAX_EPOCHS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the documents, replacing ``text`` with ``tokens``, ``n_tokens`` and ``decoded``.

    Null text is treated as empty, long texts are encoded in full, and duplicate rows are kept.
    Existing columns with those three names are overwritten; all others pass through unchanged.
    """
    vocabulary = bpe.Vocabulary(queries.TOKENIZER_FILE)
    tokens_df = bpe.encode(docs, vocabulary).drop("text")
    return bpe.decode(
        tokens_df.withColumn("n_tokens", size("tokens").cast("long")), vocabulary
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the full ``documents`` table. An empty table yields an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
