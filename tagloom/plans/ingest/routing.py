"""Route CDC changes to the fact topics specified by the routing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tagloom.plans.ingest.rules import Router
from tagloom.sources.tables import InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import read_topics

FACT_ROUTER = Router(
    "fact", ("sink_table", "table_name", "source_type"), "op = source_type"
)

_FACT_MESSAGE_SCHEMA = "seq bigint, ts_ms bigint, data map<string, string>"


def _publish_facts(batch: Batch, routed: DataFrame) -> None:
    data_sql = "map_from_arrays(columns, transform(columns, name -> row[name]))"
    message_sql = f"to_json(struct(seq, ts_ms, rule_seq, {data_sql} AS data)) AS value"
    batch.route(routed.selectExpr("sink_table AS topic", message_sql))


def start_fact_routing(tables: InputTables, job: Job, live_rules: bool = False) -> None:
    """Send each change to the topic of every fact rule that matches its table and operation.

    With ``live_rules``, a rule edit takes effect in the batch that reads it. A topic that gains a
    source is backfilled with that source's earlier changes. New columns apply to new messages only.
    """
    FACT_ROUTER.start(tables, job, _publish_facts, live_rules)


def read_fact_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read all fact topics as one row per message and column."""
    cells = read_topics(spark, output, _FACT_MESSAGE_SCHEMA).select(
        "*", explode("data").alias("column_name", "cell")
    )
    return cells.selectExpr(
        "coalesce(topic, '') AS sink_table", "seq", "column_name", "ts_ms", "cell"
    )


def fact_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fact routing once and return all routed data."""
    return read_fact_cells(spark, run_once(start_fact_routing, spark, data_dir))
