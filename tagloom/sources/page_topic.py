"""Expose the log split job's cleaned page views as the log source for downstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _to_log_rows(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "CAST(get_json_object(value, '$.seq') AS bigint) AS seq",
        "_metadata.file_modification_time AS arrived_at",
        "CAST(NULL AS string) AS msg_key",
        "value",
    )


@dataclass(frozen=True)
class PageTopicSource:
    """A source for the ``page`` topic under a log split job's output path."""

    output: str

    def read(self, spark: SparkSession, _name: str) -> DataFrame:
        """Read all existing page records as a batch."""
        return _to_log_rows(
            spark.read.text(f"{self.output}/topic=page", recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession, _name: str) -> DataFrame:
        """Stream page records as they are written."""
        return _to_log_rows(
            spark.readStream.text(f"{self.output}/topic=page", recursiveFileLookup=True)
        )
