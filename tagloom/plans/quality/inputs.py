"""Report how many input records are invalid, and why."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tagloom.functions.clock import parse_clock, local_to_epoch_ms
from tagloom.operators.joins import stack
from tagloom.session import run_concurrently
from tagloom.sources.changes import check_envelopes, images
from tagloom.sources.log import check_messages
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.sources.verdicts import raw_if_rejected, filter_rejected
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table

_VALIDATORS_BY_TOPIC = {LOG_TOPIC: check_messages, CHANGES_TOPIC: check_envelopes}


def _quarantine_topic(tables: InputTables, output: str, topic: str) -> DataFrame:
    messages_df = tables.read(topic)
    raw_col = raw_if_rejected(struct(*messages_df.columns))
    validated_df = materialize(
        _VALIDATORS_BY_TOPIC[topic](messages_df).select("seq", "verdict", raw_col)
    )
    overwrite_table(
        filter_rejected(validated_df).select("raw.*", "verdict"),
        output,
        f"quarantined_{topic}",
    )
    return validated_df.select(lit(topic).alias("topic"), "verdict", "seq")


def write_quarantine(tables: InputTables, output: str) -> DataFrame:
    """Quarantine the rejected rows of both topics unchanged, and count all rows by verdict."""
    tasks = (
        partial(_quarantine_topic, tables, output, topic)
        for topic in _VALIDATORS_BY_TOPIC
    )
    validated_df = stack(*run_concurrently(tables.spark, *tasks))
    report_df = validated_df.groupBy("topic", "verdict").agg(
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return overwrite_table(report_df, output, "input_quality")


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages of both topics, grouped by the first validation check they fail."""
    return write_quarantine(InputTables(spark, data_dir), new_scratch_path(spark))


def time_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order image's ``operate_time`` to epoch ms and report its format in ``form``."""
    orders_df = images(
        InputTables(spark, data_dir).read(CHANGES_TOPIC), "order_info", "operate_time"
    )
    format_sql = """
        CASE WHEN operate_time IS NULL THEN 'missing'
             WHEN operate_ms IS NULL THEN 'invalid'
             WHEN contains(operate_time, ':') THEN 'datetime'
             ELSE 'date' END AS form
    """
    parsed_df = orders_df.withColumn(
        "operate_ms", local_to_epoch_ms(parse_clock(col("operate_time")))
    )
    return parsed_df.selectExpr("seq", "id", "operate_time", format_sql, "operate_ms")
