"""Helpers for validated rows, whose ``verdict`` is ``ok`` or the name of the first failed check.

Rejected rows also keep their original content in ``raw``, so that a job can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def raw_if_rejected(content: Column) -> Column:
    """Build the ``raw`` column, which is null for accepted rows to keep them small."""
    return when(col("verdict") != "ok", content).alias("raw")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without ``verdict`` and ``raw``."""
    return validated_df.filter("verdict = 'ok'").drop("verdict", "raw")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("verdict != 'ok'")
