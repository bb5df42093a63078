"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, size

from tagloom.llm.arrays import from_list_array


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length, which is clamped to at least 1."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max(width or 1, 1)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: str = "<f8"
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
