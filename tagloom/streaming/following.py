"""Incremental reads of other jobs' outputs, without listing their directories.

Spark's file source lists every input file on each trigger. A consumer here watches only the marker
that holds an output's batch count, and opens new batches by ID.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.joins import stack
from tagloom.storage.files import Folder, create_staging_folder
from tagloom.streaming.job import Batch, Job
from tagloom.streaming.store import Store


def _assign_input_batches(batch: Batch, latest_offsets: Sequence[int]) -> list[range]:
    """Return the range of batch IDs to read from each input. A retry gets the same ranges."""
    offset_log = Folder(batch.spark, f"{batch.job.checkpoint}/read_up_to")

    def read_offsets(batch_id: int) -> list[int]:
        if batch_id < 0:
            return [0] * len(latest_offsets)
        (name,) = (offset_log / str(batch_id)).names()
        return [int(offset) for offset in name.split("-")]

    start_offsets = read_offsets(batch.id - 1)
    if not (offset_log / str(batch.id)).exists():
        with create_staging_folder(offset_log) as staging:
            # A marker that is missed during its rename triggers the next batch.
            (
                staging / "-".join(map(str, map(max, start_offsets, latest_offsets)))
            ).create()
            staging.move_to(offset_log / str(batch.id), disposable=True)
        (offset_log / str(batch.id - 2)).remove_if_own()
    return list(map(range, start_offsets, read_offsets(batch.id)))


def consume_stores(
    spark: SparkSession,
    job: Job,
    root: str,
    stores: Sequence[Store],
    step: Callable[..., None],
) -> None:
    """Call ``step`` with each batch and the new rows of each ``announced`` store under ``root``."""

    def process_batch(batch: Batch, _markers: DataFrame) -> None:
        batch_ranges = _assign_input_batches(
            batch, [store.batches(batch.spark, root) for store in stores]
        )
        assignments = zip(stores, batch_ranges, strict=True)
        step(
            batch,
            *(
                store.read_batches(batch.spark, root, batch_ids)
                for store, batch_ids in assignments
            ),
        )

    job.for_each_batch(
        stack(*(store.announcements(spark, root) for store in stores)), process_batch
    )
