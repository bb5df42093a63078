"""Dead-letter outputs for invalid input, so that no record is dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.sources.verdicts import filter_rejected
from tagloom.streaming.job import Batch
from tagloom.streaming.store import Store


def get_rejects_store(output: Store) -> Store:
    """Return the dead-letter store that holds an output's rejected input."""
    return Store(
        f"{output.name}_rejected", "seq bigint, verdict string, raw string", "json"
    )


def set_aside(batch: Batch, output: Store, checked: DataFrame) -> None:
    """Write rejected rows unchanged, with their ``verdict``. Skip tombstones, which have no payload."""
    batch.write(
        get_rejects_store(output),
        filter_rejected(checked).filter("verdict != 'tombstone'"),
    )
