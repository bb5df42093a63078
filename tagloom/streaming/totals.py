"""Incrementally maintained reports that account for late rows, updates and deletes.

Each batch computes the previous and current contributions of the affected keys and stores the
delta. The report is the sum of all deltas.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.streaming.job import Batch
from tagloom.streaming.store import Store

# Key columns of a time-windowed report, as populated by ``window_columns``.
WINDOW_KEYS = {"stt": "string", "edt": "string", "cur_date": "string"}


class AdditiveReport:
    """A report with additive measures. Keys and measures map column names to SQL types."""

    def __init__(self, name: str, keys: Mapping[str, str], measures: Mapping[str, str]):
        self.keys, self.measures = keys, measures
        schema = ", ".join(
            f"{column} {sql_type}" for column, sql_type in {**keys, **measures}.items()
        )
        self.store = Store(name, schema, merge=self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        """Sum the measures per key, dropping keys whose measures all net to zero."""
        sum_exprs = (
            expr(f"CAST(coalesce(sum({name}), 0) AS {sql_type}) AS {name}")
            for name, sql_type in self.measures.items()
        )
        any_nonzero = " OR ".join(f"{name} != 0" for name in self.measures)
        return df.groupBy(*self.keys).agg(*sum_exprs).filter(any_nonzero)

    def correct(self, batch: Batch, before: DataFrame, after: DataFrame) -> None:
        """Retract the contributions in ``before`` and add those in ``after``."""
        additions_df = after.select(*self.keys, *self.measures)
        negated_exprs = (f"-{name} AS {name}" for name in self.measures)
        retractions_df = before.selectExpr(*self.keys, *negated_exprs)
        batch.write(self.store, self._add_up(additions_df.unionByName(retractions_df)))

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the report's current totals."""
        return self.store.read(spark, output)
