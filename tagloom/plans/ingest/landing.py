"""Land a multi-partition Kafka topic as files, with a global arrival order.

Offsets are not comparable across partitions: a new message on a low-traffic partition has a smaller
offset than an old message on a high-traffic one. Each batch is therefore ordered by broker time,
partition and offset, and numbering continues from the previous batch, so ``seq`` always increases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.operators.running import (
    running_max,
    with_row_number,
    with_running_aggregates,
)
from tagloom.sources.kafka import KafkaSource, decode_records
from tagloom.sources.tables import LOG_TOPIC, SCHEMAS, InputTables
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.store import Store
from tagloom.streaming.watermarks import advance_clock, get_previous_clock

_LAST_SEQ = "last_seq"


@dataclass(frozen=True)
class LandedTopic:
    """A topic stored in the output location of a landing job."""

    output: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all rows landed so far."""
        return Store(name, SCHEMAS[name]).read(spark, self.output)

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream rows as they are landed."""
        return Store(name, SCHEMAS[name]).stream(spark, self.output)


def start_topic_landing(tables: InputTables, job: Job, table: str = LOG_TOPIC) -> None:
    """Copy an input from Kafka to files, assigning sequence numbers across all partitions."""
    source = tables.sources.get(table)
    if not isinstance(source, KafkaSource):
        raise ValueError(f"{table} is not read from Kafka")

    def process_batch(batch: Batch, records: DataFrame) -> None:
        # Use the running maximum so that a broker clock moving backwards cannot reorder a partition.
        monotonic_ts = running_max("timestamp")
        timestamped = with_running_aggregates(
            materialize(records), ["partition"], ["offset"], stamped=monotonic_ts
        )
        ranked = with_row_number(
            timestamped, [], ["stamped", "partition", "offset"], "seq"
        )
        sequenced = ranked.withColumn(
            "seq", col("seq") + (get_previous_clock(batch, _LAST_SEQ) or 0)
        )
        landed = batch.write(
            Store(table, SCHEMAS[table]), decode_records(sequenced, table)
        )
        advance_clock(batch, _LAST_SEQ, landed, "seq")

    job.for_each_batch(source.records(tables.spark), process_batch)
