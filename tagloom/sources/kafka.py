"""Kafka sources and sinks. The session requires the ``spark-sql-kafka`` package."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, SCHEMAS

# For direct reads, ``seq`` is offset * MAX_PARTITIONS + partition: unique per topic and increasing
# within a partition, the only ordering Kafka guarantees. Jobs that need topic-wide ordering should
# read the output of ``topic-landing``, where ``seq`` also increases across partitions.
MAX_PARTITIONS = 1 << 16

RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def partition_from_seq(seq: Column) -> Column:
    """Extract the Kafka partition from the ``seq`` of a row read directly from Kafka records."""
    return pmod(seq, lit(MAX_PARTITIONS)).cast("int")


def decode_records(records: DataFrame, name: str) -> DataFrame:
    """Decode Kafka records into the log schema, or from Debezium JSON into the CDC schema.

    An existing ``seq`` column is preserved.
    """
    offset_seq = col("offset") * MAX_PARTITIONS + col("partition")
    seq = col("seq") if "seq" in records.columns else offset_seq.alias("seq")
    payload = col("value").cast("string")
    if name == LOG_TOPIC:
        key = col("key").cast("string")
        return records.select(seq, "timestamp", key, payload).toDF(
            "seq", "arrived_at", "msg_key", "value"
        )
    if name == CHANGES_TOPIC:
        envelope = from_json(payload, SCHEMAS[CHANGES_TOPIC]).dropFields("seq")
        return records.select(seq, inline(array(envelope)))
    raise ValueError(f"{name} is a table, and only topics can be read from Kafka")


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic source. ``options``, such as security settings or rate limits, go to the connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options. Reads start at the earliest offset by default."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all messages retained in the topic as a batch."""
        return decode_records(
            spark.read.load(format="kafka", **self.reader_options()), name
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Stream raw Kafka records. New partitions are discovered automatically."""
        return spark.readStream.load(format="kafka", **self.reader_options())

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream the topic's decoded records."""
        return decode_records(self.records(spark), name)


@dataclass(frozen=True)
class KafkaArchiveSource:
    """A folder of Parquet files containing raw Kafka records, such as a topic archive."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all archived messages as a batch."""
        return decode_records(spark.read.schema(RECORD_SCHEMA).parquet(self.path), name)

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream the decoded records, starting from the oldest file."""
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        records = spark.readStream.load(
            self.path, "parquet", RECORD_SCHEMA, **rate_limit
        )
        return decode_records(records, name)


def producer_options(servers: str, topic: str | None = None) -> dict[str, str]:
    """Return options for an idempotent producer that waits for acks from all in-sync replicas."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    return {**options, "topic": topic} if topic else options


def create_kafka_writer(
    messages: DataFrame, servers: str, topic: str | None = None
) -> DataStreamWriter:
    """Create a writer that sends each ``value`` to ``topic``, defaulting to the row's ``topic`` column."""
    return messages.writeStream.format("kafka").options(
        **producer_options(servers, topic)
    )
