"""Fixed-point arithmetic on age band scores.

Each signal's scores are stored as six double columns, ``<signal>_18_24`` to ``<signal>_50``.
Floating-point addition can break an exact tie, so scores are summed and compared as *points*: an
array of six integers in thousandths, youngest band first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

from tagloom.functions.demographics import AGE_BANDS

POINTS_PER_SCORE = 1000


def band_columns(*signals: str) -> list[str]:
    """Return the six score column names for each signal."""
    return [f"{signal}_{band}" for signal in signals for band in AGE_BANDS]


def band_schema(*signals: str) -> str:
    """Return the DDL schema for the signals' score columns."""
    return ", ".join(f"{name} double" for name in band_columns(*signals))


def build_band_array(template: str) -> Column:
    """Build an array with one SQL expression per band; ``{i}`` is its index, ``{band}`` its name."""
    exprs = (template.format(i=i, band=band) for i, band in enumerate(AGE_BANDS))
    return expr(f"array({', '.join(exprs)})")


def to_points(*signals: str) -> Column:
    """Sum the signals' scores per band and convert them to points, treating nulls as 0."""
    sum_template = " + ".join(f"coalesce({signal}_{{band}}, 0)" for signal in signals)
    return build_band_array(
        f"CAST(rint(({sum_template}) * {POINTS_PER_SCORE}) AS bigint)"
    )


def sum_points(points_col: str) -> Column:
    """Return an aggregate expression that sums a points column element-wise."""
    return build_band_array(f"coalesce(sum({points_col}[{{i}}]), 0)")


def to_scores(points_col: str, signal: str, mean_of: str = "1") -> dict[str, Column]:
    """Convert a points column to a signal's score columns, divided by the count in ``mean_of``."""
    divisor = f"greatest({mean_of}, 1) * {POINTS_PER_SCORE}"
    return {
        name: expr(f"{points_col}[{i}] / ({divisor})")
        for i, name in enumerate(band_columns(signal))
    }


def top_age_band(points_col: str) -> Column:
    """Return the age band with the most points, breaking ties by the youngest band."""
    max_index = expr(
        f"CAST(array_position({points_col}, array_max({points_col})) AS int) - 1"
    )
    return get(build_band_array("'{band}'"), max_index)
