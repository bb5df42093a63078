"""Binlog positions, the only ordering of changes that the database guarantees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, when

_MAX_ROW_INDEX = 2**31 - 1


class LogPosition(NamedTuple):
    """A binlog position, ordered by file, event offset and row index within the event."""

    file: str
    pos: int
    row: int

    @classmethod
    def parse(cls, text: str, whole_event: bool = False) -> LogPosition:
        """Parse ``FILE:POS[:ROW]``. ``ROW`` defaults to 0, or to the maximum index if ``whole_event``."""
        file, *numeric_parts = text.split(":")
        if (
            not file
            or len(numeric_parts) not in (1, 2)
            or not all(map(str.isdigit, numeric_parts))
        ):
            raise ValueError(
                f"expected a log position as FILE:POS or FILE:POS:ROW, not {text!r}"
            )
        pos, row, *_ = *map(int, numeric_parts), _MAX_ROW_INDEX if whole_event else 0
        return cls(file, pos, row)

    def column(self) -> Column:
        """Return the position as a struct literal comparable with ``log_position``."""
        return struct(*map(lit, self)).cast("struct<file string, pos bigint, row int>")


def log_position() -> Column:
    """Return an envelope's binlog position, or null if any component is missing."""
    is_complete = expr(
        "source.file != '' AND source.pos IS NOT NULL AND source.row IS NOT NULL"
    )
    return when(is_complete, struct("source.file", "source.pos", "source.row"))
