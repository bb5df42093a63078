"""Search term rankings and approximate frequency counts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, translate, trim

from tagloom.operators.joins import lookup
from tagloom.operators.ranking import top_k
from tagloom.operators.sketches import FrequentItems
from tagloom.plans.profiles.accounts import accounts
from tagloom.sources.log import searches
from tagloom.sources.tables import LOG_TOPIC, InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import Store

TERM_COUNTER = FrequentItems("term", capacity=1000)
TERM_SUMMARY = Store(
    "term_summary", "term string, count bigint", merge=TERM_COUNTER.merge
)


def top_terms_by_band(tables: InputTables, k: int) -> DataFrame:
    """Return the top ``k`` search terms by distinct accounts for each declared age band.

    Terms are normalized by trimming spaces and lowercasing ASCII letters.
    """
    normalized_term = translate(trim("term"), ascii_uppercase, ascii_lowercase).alias(
        "term"
    )
    terms = (
        searches(tables.read(LOG_TOPIC), "uid")
        .select("uid", normalized_term)
        .filter("term != ''")
    )
    terms_with_band = lookup(
        terms.distinct(), accounts(tables).dropna(), "uid", "inner"
    )
    counts = terms_with_band.groupBy("band", "term").agg(count("*").alias("user_count"))
    ranked = top_k(counts, ["band"], [desc("user_count"), "term"], k, "term_rank")
    return ranked.select("band", "term_rank", "term", "user_count")


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search terms by distinct accounts for each declared age band."""
    return top_terms_by_band(InputTables(spark, data_dir), 10)


def _update_term_summary(batch: Batch, terms: DataFrame) -> None:
    batch.write(TERM_SUMMARY, TERM_COUNTER.build(terms))


def start_term_tracking(tables: InputTables, job: Job) -> None:
    """Track the most frequent search terms in a bounded-size sketch."""
    job.for_each_batch(
        searches(tables.stream(LOG_TOPIC)).select("term"), _update_term_summary
    )


def read_frequent_terms(
    spark: SparkSession, output: str, share: float = 0.01
) -> DataFrame:
    """Return the terms that may account for at least ``share`` of all searches so far."""
    return TERM_COUNTER.frequent(TERM_SUMMARY.read(spark, output), share)


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the terms making up at least 1% of searches, to within 0.1% of all searches."""
    return read_frequent_terms(spark, run_once(start_term_tracking, spark, data_dir))
