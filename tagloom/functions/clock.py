"""Date and time arithmetic on millisecond timestamps.

*Epoch* timestamps are milliseconds since 1970 in UTC, like an event's ``ts``. *Local* timestamps
(the ``clock`` parameters) are milliseconds since 1970 in the shop's wall-clock time, like an
order's ``create_time``. Dates, hours and formatted strings are derived from local timestamps, so
they never depend on the session or system time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    get_json_object,
    lit,
    pmod,
    struct,
    timestamp_millis,
    to_json,
    translate,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
LOCAL_UTC_OFFSET_MS = 8 * HOUR_MS

_DATE_OR_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_to_window(timestamp_ms: Column, window_ms: int) -> Column:
    """Return the start of the ``window_ms`` tumbling window that contains ``timestamp_ms``."""
    return timestamp_ms - pmod(timestamp_ms, lit(window_ms))


def epoch_to_local_ms(epoch_ms: Column) -> Column:
    """Convert an epoch timestamp to a local timestamp."""
    return epoch_ms + LOCAL_UTC_OFFSET_MS


def local_to_epoch_ms(clock: Column) -> Column:
    """Convert a local timestamp to an epoch timestamp."""
    return clock - LOCAL_UTC_OFFSET_MS


def day_start_epoch_ms(day: date) -> int:
    """Return the epoch timestamp of local midnight at the start of ``day``."""
    return (day - date(1970, 1, 1)).days * DAY_MS - LOCAL_UTC_OFFSET_MS


def local_ms_to_date(clock: Column) -> Column:
    """Return the date of a local timestamp."""
    return date_from_unix_date(floor(clock / DAY_MS).cast("int"))


def epoch_to_local_date(epoch_ms: Column) -> Column:
    """Return the local date of an epoch timestamp."""
    return local_ms_to_date(epoch_to_local_ms(epoch_ms))


def local_ms_to_hour(clock: Column) -> Column:
    """Return the hour of day (0 to 23) of a local timestamp."""
    return floor(pmod(clock, lit(DAY_MS)) / HOUR_MS)


def clock_text(clock: Column, pattern: str | None = None) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss`` or with a Spark datetime ``pattern``."""
    if pattern is None:
        return (_epoch() + floor(clock / SECOND_MS).cast("interval second")).cast(
            "string"
        )
    # Use to_json because, unlike date_format, it accepts an explicit time zone.
    options = {"timeZone": "UTC", "timestampFormat": pattern}
    json_str = to_json(struct(timestamp_millis(clock).alias("text")), options)
    return get_json_object(json_str, "$.text")


def parse_clock(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` to a local timestamp, else null."""
    timestamp = when(
        text.rlike(_DATE_OR_DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    )
    return (timestamp - _epoch()).cast("bigint") * SECOND_MS


def date_partition_key(date_col: Column) -> Column:
    """Format a date as the ``yyyyMMdd`` key of its daily partition."""
    return translate(date_col.cast("string"), "-", "")


def window_columns(start_local_ms: Column, window_ms: int | Column) -> list[Column]:
    """Return a report window's start (``stt``), end (``edt``) and date (``cur_date``) columns."""
    return [
        clock_text(start_local_ms).alias("stt"),
        clock_text(start_local_ms + window_ms).alias("edt"),
        local_ms_to_date(start_local_ms).cast("string").alias("cur_date"),
    ]
