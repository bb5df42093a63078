"""Tests for per-partition event-time clocks, using Kafka records archived to files."""

from __future__ import annotations

import json
import os
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagloom.functions.clock import MINUTE_MS
from tagloom.plans.labels.behaviour import read_behaviour_labels
from tagloom.plans.labels.purchases import PURCHASE_LABELS
from tagloom.plans.profiles.bounded import start_bounded_profiles
from tagloom.sources.kafka import MAX_PARTITIONS, KafkaArchiveSource
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, InputTables
from tagloom.streaming.clocks import TopicClock
from tests.support import MIDNIGHT_MS, assert_same_rows, to_sorted_rows


def append_records(folder, records):
    """Append a Parquet file of (partition, offset, message) records to a topic's archive."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    partitions, offsets, messages = zip(*records, strict=True)
    values = [json.dumps(message).encode() for message in messages]
    columns = {
        "partition": pa.array(partitions, pa.int32()),
        "offset": offsets,
        "value": values,
    }
    pq.write_table(pa.table(columns), folder / f"{file_index}.parquet")
    os.utime(folder / f"{file_index}.parquet", (MIDNIGHT_MS / 1000 + file_index,) * 2)


def test_clock_tracks_slowest_partition_across_batch_boundaries(cramped, tmp_path, job):
    rng = Random(0)
    partition_max_ts = [-1, -1, -1]
    records = []
    expected_rows = []
    for offset in range(90):
        # The last partition lags and is idle throughout the second batch.
        partition = rng.choice([0, 1] if 25 <= offset < 65 else [0, 1, 2])
        ts_ms = (
            1000 + 10 * offset - 100 * partition - rng.randrange(50)
            if offset % 7
            else None
        )
        partition_max_ts[partition] = max(partition_max_ts[partition], ts_ms or -1)
        records.append((partition, offset, {"ts_ms": ts_ms}))
        expected_rows.append(
            (
                offset * MAX_PARTITIONS + partition,
                max(min(partition_max_ts), max(partition_max_ts) - 400),
            )
        )
    for start in range(0, 90, 30):
        append_records(tmp_path / "topic", records[start : start + 30])
    stream_df = KafkaArchiveSource(f"{tmp_path}/topic", 1).stream(
        cramped, CHANGES_TOPIC
    )
    actual_rows = []
    TopicClock(3, 400).start(
        job,
        stream_df,
        "ts_ms",
        lambda _, df: actual_rows.extend(to_sorted_rows(df.select("seq", "clock_ms"))),
    )
    job.wait()
    assert sorted(actual_rows) == expected_rows


def test_undeclared_partition_raises_error(narrow, tmp_path, job):
    append_records(tmp_path / "topic", [(2, 0, {"ts_ms": 1})])
    stream_df = KafkaArchiveSource(f"{tmp_path}/topic").stream(narrow, CHANGES_TOPIC)
    TopicClock(2, 400).start(job, stream_df, "ts_ms", lambda *_: None)
    with pytest.raises(StreamingQueryException, match="more than 2 partitions"):
        job.wait()


def test_lagging_partition_drops_only_rows_late_within_that_partition(
    narrow, shop, tmp_path, job
):
    def make_view(minute, uid):
        return {
            "common": {"mid": "m", "os": "iOS", "uid": uid},
            "ts": MIDNIGHT_MS + minute * MINUTE_MS,
        }

    def make_change(minute, table, key):
        row = json.dumps({"id": key, "order_id": key})
        source = {"db": "shop", "table": table}
        return {
            "op": "c",
            "after": row,
            "source": source,
            "ts_ms": MIDNIGHT_MS + minute * MINUTE_MS,
        }

    batches = [
        {
            LOG_TOPIC: [(0, 0, make_view(30, "fast")), (1, 0, make_view(0, "slow"))],
            CHANGES_TOPIC: [
                (0, 0, make_change(30, "order_info", "fast")),
                (0, 1, make_change(30, "order_detail", "fast")),
                (1, 0, make_change(0, "order_info", "slow")),
            ],
        },
        {
            LOG_TOPIC: [(1, 1, make_view(5, "slow")), (1, 2, make_view(4, "late"))],
            CHANGES_TOPIC: [(1, 1, make_change(1, "order_detail", "slow"))],
        },
    ]
    tables = InputTables(
        narrow,
        shop.folder,
        {topic: KafkaArchiveSource(f"{tmp_path}/{topic}") for topic in batches[0]},
    )
    for batch in batches:
        for topic, records in batch.items():
            append_records(tmp_path / topic, records)
        options = {
            "log_partitions": 2,
            "change_partitions": 2,
            "max_lag_ms": 40 * MINUTE_MS,
        }
        job.run(start_bounded_profiles, tables, **options)
    snapshots_df = read_behaviour_labels(narrow, job.output).select("uid", "pv")
    assert_same_rows(snapshots_df, [("fast", 1), ("slow", 1), ("slow", 2)])
    assert_same_rows(
        PURCHASE_LABELS.read(narrow, job.output).select("id"), [("fast",), ("slow",)]
    )
