"""Parse values from untrusted strings. Invalid input yields null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    lit,
    sha2,
    unhex,
    when,
)

MONEY_TYPE = "decimal(16,2)"
MONEY_TOTAL_TYPE = "decimal(26,2)"
MAX_EPOCH_MS = 10**13

_DECIMAL_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} != ''")


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return text.try_cast("bigint")


def epoch_ms(value: Column) -> Column:
    """Parse integer epoch milliseconds in the range 0 to ``MAX_EPOCH_MS``."""
    ms = whole_number(value)
    return when(ms.between(0, MAX_EPOCH_MS), ms)


def epoch_date(text: Column) -> Column:
    """Parse a date encoded as days since the Unix epoch."""
    return date_from_unix_date(text.try_cast("int"))


def money(text: Column) -> Column:
    """Parse a monetary amount, rounding half up to two decimal places."""
    return text.try_cast(MONEY_TYPE)


def positive_number(text: Column) -> Column:
    """Parse a finite double greater than zero."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when((number > 0) & (number < float("inf")), number)


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of a string, for use as a deduplication key."""
    return unhex(sha2(text, 256))


def label_ranges(
    value: Column, lower_bounds: Mapping[int, str], below: str | None = None
) -> Column:
    """Bucket ``value`` by inclusive lower bound, returning ``below`` if it is under all of them."""
    label = when(value < min(lower_bounds), lit(below).cast("string"))
    for lower_bound in sorted(lower_bounds, reverse=True):
        label = label.when(value >= lower_bound, lower_bounds[lower_bound])
    return label
