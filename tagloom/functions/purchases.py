"""Time-of-day and price band labels for orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tagloom.functions.clock import local_ms_to_hour
from tagloom.functions.values import label_ranges

# Start hour of each time slot: before dawn, early morning, morning, noon, afternoon,
# evening and night. Like the price bands, these labels are lookup keys for the score weights.
TIME_SLOT_STARTS = {
    0: "凌晨",
    6: "早晨",
    9: "上午",
    12: "中午",
    14: "下午",
    18: "晚上",
    22: "夜间",
}

# Labels for the low, mid and high price bands, and the two thresholds between them.
LOW_PRICE = "低价商品"
MID_PRICE = "中价商品"
HIGH_PRICE = "高价商品"
LOW_MID_AMOUNT, MID_HIGH_AMOUNT = 1000, 4000


def time_slot(clock: Column) -> Column:
    """Return the time-of-day slot for a local timestamp in milliseconds."""
    return label_ranges(local_ms_to_hour(clock), TIME_SLOT_STARTS)


def price_band(amount: Column) -> Column:
    """Return an order's price band. An amount equal to a threshold falls in the higher band."""
    lower_bounds = {LOW_MID_AMOUNT: MID_PRICE, MID_HIGH_AMOUNT: HIGH_PRICE}
    return label_ranges(amount, lower_bounds, below=LOW_PRICE)


def line_price_band(amount: Column) -> Column:
    """Return an order line's price band, as defined by the alternative purchase model.

    An amount equal to a threshold falls in the lower band, null is treated as 0, and a
    negative amount falls in the high band.
    """
    amount = coalesce(amount, lit(0))
    return (
        when(amount.between(0, LOW_MID_AMOUNT), LOW_PRICE)
        .when(amount.between(LOW_MID_AMOUNT, MID_HIGH_AMOUNT), MID_PRICE)
        .otherwise(HIGH_PRICE)
    )
