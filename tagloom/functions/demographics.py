"""Demographic labels derived from self-reported account attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofmonth, floor, lit, month, year

from tagloom.functions.values import label_ranges

# Compute ages as of a fixed date, not the current date, so that replays produce the same labels.
DEFAULT_AS_OF = date(2025, 5, 12)

# An account without a gender is assumed to be shared by a household.
HOUSEHOLD_GENDER = "home"

# Inclusive lower bound of each age band, in ascending order.
AGE_BAND_STARTS = {
    18: "18_24",
    25: "25_29",
    30: "30_34",
    35: "35_39",
    40: "40_49",
    50: "50",
}
AGE_BANDS = tuple(AGE_BAND_STARTS.values())

# Start date (month * 100 + day) of each zodiac sign, Aquarius to Capricorn.
ZODIAC_STARTS = {
    120: "水瓶座",
    219: "双鱼座",
    321: "白羊座",
    420: "金牛座",
    521: "双子座",
    622: "巨蟹座",
    723: "狮子座",
    823: "处女座",
    923: "天秤座",
    1024: "天蝎座",
    1123: "射手座",
    1222: "摩羯座",
}


def _month_day(date_col: Column) -> Column:
    return month(date_col) * 100 + dayofmonth(date_col)


def age(birthday: Column, as_of: date = DEFAULT_AS_OF) -> Column:
    """Return the age in whole years on ``as_of``, truncated toward zero.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    birth_yyyymmdd = year(birthday).cast("bigint") * 10_000 + _month_day(birthday)
    return ((int(f"{as_of:%Y%m%d}") - birth_yyyymmdd) / 10_000).cast("int")


def declared_band(birthday: Column, as_of: date = DEFAULT_AS_OF) -> Column:
    """Return the age band for a birthday, or null for minors."""
    return label_ranges(age(birthday, as_of), AGE_BAND_STARTS)


def birth_decade(birthday: Column) -> Column:
    """Return the birth year rounded down to the decade."""
    return (floor(year(birthday) / 10) * 10).cast("int")


def zodiac_sign(birthday: Column) -> Column:
    """Return the zodiac sign for a birthday. Capricorn wraps around into January."""
    last_sign = ZODIAC_STARTS[max(ZODIAC_STARTS)]
    return label_ranges(_month_day(birthday), ZODIAC_STARTS, below=last_sign)


def gender_tag(gender: Column) -> Column:
    """Return the self-reported gender, defaulting to ``HOUSEHOLD_GENDER`` when null."""
    return coalesce(gender, lit(HOUSEHOLD_GENDER))
