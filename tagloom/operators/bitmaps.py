"""Mergeable id bitmaps for computing exact distinct counts without rescanning the source rows.

A set of ids is a sparse bitmap with one row per 64-bit word. Aggregating with ``bit_or`` per word
gives the union of any number of sets, and summing ``bit_count`` gives its cardinality. Ids that
differ only in a sequential numeric suffix share words, and any other id gets its own word, so no
dictionary encoding is needed and ids never collide. A large set is distributed across many rows and
tasks, while a small one takes far less than the 4 kB of each built-in Spark bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr


def bitmap_position(column: str) -> tuple[Column, Column]:
    """Return a string id's bitmap word key (null for a null id) and its bit mask in that word."""
    suffix = rf"regexp_extract({column}, r'[0-9]{{1,15}}+\z', 0)"
    suffix_value = f"coalesce(try_cast({suffix} AS bigint), 0)"
    prefix = f"left({column}, length({column}) - length({suffix}))"
    word_key = expr(
        f"concat({prefix}, ':', length({suffix}), ':', {suffix_value} div 64)"
    )
    return word_key, expr(f"shiftleft(1L, int({suffix_value} % 64))")


def bitmap_cardinality(bits_column: str) -> Column:
    """Return an aggregate expression that counts the ids in already merged bitmap words."""
    return F.sum(bit_count(bits_column))
