"""Shared pipeline for jobs that join CDC row images with each other."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tagloom.session import run_concurrently
from tagloom.sources.changes import FieldsByTable, validate_changes, exclude_deletes
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.streaming.incremental import IncrementalTable, append_increment
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.rejects import set_aside
from tagloom.streaming.store import State, Store

_CHANGE_HISTORY = State("changes", layout=("table_name", "ts_ms"))


@dataclass(frozen=True)
class MatchedOutput:
    """An output store, its required fields, and a function deriving new rows from row images."""

    store: Store
    wanted: FieldsByTable
    new_rows: Callable[[Batch, IncrementalTable], DataFrame]


def start_matching(tables: InputTables, job: Job, *outputs: MatchedOutput) -> None:
    """Parse the change stream once, store its row images for later joins and write all outputs.

    Invalid changes are written to the first output's dead-letter store.
    """
    required_fields: dict[str, list[str]] = {}
    for output in outputs:
        for table, fields in output.wanted.items():
            required_fields.setdefault(table, []).extend(fields)

    def process_batch(batch: Batch, validated_df: DataFrame) -> None:
        changes = append_increment(batch, _CHANGE_HISTORY, validated_df)
        images = changes.map(lambda df: exclude_deletes(filter_accepted(df)))

        def write_output(output: MatchedOutput) -> None:
            batch.write(output.store, output.new_rows(batch, images))

        run_concurrently(
            batch.spark,
            partial(set_aside, batch, outputs[0].store, changes.new),
            *(partial(write_output, output) for output in outputs),
        )

    job.for_each_batch(
        validate_changes(tables.stream(CHANGES_TOPIC), required_fields), process_batch
    )
