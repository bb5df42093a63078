"""Forward a job's JSON output to Kafka or the console."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.operators.joins import stack
from tagloom.sources.kafka import create_kafka_writer
from tagloom.sources.tables import InputTables
from tagloom.streaming.job import Job

# Compressed files have an additional codec extension.
_JSON_LINES_GLOB = "*.{json,txt,json.*,txt.*}"


def read_published_messages(
    spark: SparkSession, location: str, folders: Sequence[str]
) -> DataFrame:
    """Stream the JSON lines in the given folders of an output location as ``topic`` and ``value``.

    A message's topic is the name of its folder, without a leading ``topic=``.
    """

    def read_folder(folder: str) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, pathGlobFilter=_JSON_LINES_GLOB
        )
        topic = lit(folder.removeprefix("topic=")).alias("topic")
        return reader.text(f"{location}/{folder}").select(topic, "value")

    return stack(*map(read_folder, folders))


def start_relay(
    tables: InputTables,
    job: Job,
    folders: Sequence[str],
    servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Send the named JSON outputs to Kafka, or print them if no server is given.

    Without ``topic``, each line goes to the topic that its folder is named after. Kafka delivery
    is at-least-once: a batch that was in flight when the job stopped is sent again.
    """
    messages = read_published_messages(tables.spark, job.output, folders)
    if servers is None:
        job.start(messages.writeStream.format("console").option("truncate", False))
    else:
        job.start(create_kafka_writer(messages, servers, topic))
