"""The shop's input tables and topics, with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tagloom.storage.files import Folder

LOG_TOPIC = "topic_log"
CHANGES_TOPIC = "topic_db"

SCHEMAS = {
    LOG_TOPIC: "seq bigint, arrived_at timestamp, msg_key string, value string",
    CHANGES_TOPIC: (
        "seq bigint, op string, before string, after string, "
        "source struct<db string, table string, ts_ms bigint, file string, pos bigint, "
        "row int, snapshot string>, ts_ms bigint"
    ),
    "sku_info": "id string, spu_id string, tm_id string, category3_id string, sku_name string",
    "spu_info": "id string, tm_id string, category3_id string, spu_name string",
    "base_trademark": "id string, tm_name string",
    "base_category3": "id string, name string, category2_id string",
    "base_category2": "id string, name string, category1_id string",
    "base_category1": "id string, name string",
    "category_compare_dic": "id bigint, category_name string, search_category string",
    "dim_base_dic": "row_key string, dic_name string",
    "table_process": (
        "rule_seq bigint, kind string, source_table string, source_type string, "
        "sink_table string, sink_columns string, sink_family string, sink_row_key string, "
        "op string"
    ),
    "score_weight": (
        "weight_id bigint, factor string, label string, rate int, w_18_24 int, w_25_29 int, "
        "w_30_34 int, w_35_39 int, w_40_49 int, w_50 int"
    ),
}

# Spark's minimum file split is 4 MB, but far less compressed JSON is enough to saturate a core.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


class Source(Protocol):
    """Interface for reading a table or topic declared in ``SCHEMAS``."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all existing rows as a batch."""

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream all rows from the beginning, including new ones as they arrive."""


@dataclass(frozen=True)
class FileSource:
    """A source backed by a single file, or by a folder whose files are added in ``seq`` order."""

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all existing rows as a batch."""
        df = spark.read.load(self.path, self.file_format, SCHEMAS[name])
        return self._on_all_cores(df) if name in (LOG_TOPIC, CHANGES_TOPIC) else df

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream all rows, starting from the oldest file."""
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if Folder(spark, path).file_size() is not None:
            # File streams require a folder or a glob, so turn a single file's path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._on_all_cores(reader.load(path, self.file_format, SCHEMAS[name]))

    def _on_all_cores(self, messages: DataFrame) -> DataFrame:
        """Repartition a single file that is too small for Spark to split. Folders are unaffected."""
        spark = messages.sparkSession
        size_bytes = Folder(spark, self.path).file_size() or 0
        num_tasks = min(
            spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
        )
        num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
        return (
            messages.repartition(num_tasks, "seq")
            if num_tasks >= 2 * num_splits
            else messages
        )


@dataclass(frozen=True)
class InputTables:
    """A job's inputs, read from ``folder/<name>.parquet`` unless overridden in ``sources``."""

    spark: SparkSession
    folder: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    files_per_batch: int | None = None

    def _source(self, name: str) -> Source:
        if name in self.sources:
            return self.sources[name]
        if self.folder is None:
            raise ValueError(
                f"no source for {name}, and no folder of tables to find it in"
            )
        return FileSource(
            f"{self.folder}/{name}.parquet", files_per_batch=self.files_per_batch
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or topic as a batch."""
        return self._source(name).read(self.spark, name)

    def stream(self, name: str) -> DataFrame:
        """Stream a topic from the beginning."""
        return self._source(name).stream(self.spark, name)
