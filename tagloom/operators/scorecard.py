"""Rule-based age scorecard with a manually set weight per factor, label and age band."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, lit, when

from tagloom.functions.scores import build_band_array, to_scores
from tagloom.operators.dedupe import get_first_per_key
from tagloom.operators.joins import lookup
from tagloom.storage.scratch import materialize

WILDCARD_LABEL = "*"

# For these factors a null or empty label uses the wildcard weights. For others it is not scored.
FACTORS_SCORING_BLANKS = ("search", "alt_brand")

MAX_INLINED_WEIGHTS = 1000


@dataclass(frozen=True)
class Scorecard:
    """A snapshot of the score weights, taken at load time.

    Up to ``MAX_INLINED_WEIGHTS`` weights are inlined as literals in the plan, so scoring needs no
    join. A larger set is materialized and joined.
    """

    inlined: dict[str, dict[str, list[int]]] | None
    table: DataFrame | None

    @classmethod
    def load(
        cls, weights: DataFrame, max_inlined: int = MAX_INLINED_WEIGHTS
    ) -> Scorecard:
        """Load a ``score_weight`` table, keeping the lowest ``weight_id`` per factor and label."""
        points = build_band_array("CAST(w_{band} AS bigint) * rate").alias("points")
        table = weights.select("weight_id", "factor", "label", points)
        rows = table.take(max_inlined + 1)
        if len(rows) > max_inlined:
            return cls(
                None,
                materialize(
                    get_first_per_key(table, ["factor", "label"], ["weight_id"])
                ),
            )
        inlined: dict[str, dict[str, list[int]]] = {}
        for row in sorted(rows, key=lambda row: row.weight_id):
            inlined.setdefault(row.factor, {}).setdefault(row.label, row.points)
        return cls(inlined, None)

    def score(self, df: DataFrame, **signals: tuple[str, Column]) -> DataFrame:
        """Add six score columns for each signal, given as a ``(factor, label)`` pair."""
        point_columns, score_columns = {}, {}
        scored = df
        for signal, (factor, label) in signals.items():
            fallback_label = (
                WILDCARD_LABEL if factor in FACTORS_SCORING_BLANKS else None
            )
            label = when(label != "", label).otherwise(fallback_label)
            if self.table is None:
                points = self._from_constants(factor, label)
            else:
                scored, points = self._from_table(scored, factor, label, f"_{signal}")
            point_columns[f"_{signal}"] = when(isnotnull(label), points)
            score_columns |= to_scores(f"_{signal}", signal)
        return (
            scored.withColumns(point_columns)
            .withColumns(score_columns)
            .drop(*point_columns)
        )

    def _from_constants(self, factor: str, label: Column) -> Column:
        weights_json = json.dumps(self.inlined.get(factor, {}))
        points_by_label = from_json(lit(weights_json), "map<string, array<bigint>>")
        return coalesce(points_by_label[label], points_by_label[WILDCARD_LABEL])

    def _from_table(
        self, df: DataFrame, factor: str, label: Column, points_col: str
    ) -> tuple[DataFrame, Column]:
        weights = self.table.filter(col("factor") == factor)
        default_points = (
            weights.filter(col("label") == WILDCARD_LABEL).select("points").scalar()
        )
        label_points = weights.selectExpr("label AS _label", f"points AS {points_col}")
        joined = lookup(df.withColumn("_label", label), label_points, "_label").drop(
            "_label"
        )
        return joined, coalesce(points_col, default_points)
