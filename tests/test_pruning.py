"""Test that a batch reads only the state it needs, regardless of history size."""

from __future__ import annotations

from pathlib import Path

import pytest

from tagloom.functions.clock import SECOND_MS
from tagloom.operators.time_joins import RangeJoinSpec, fan_out_join
from tagloom.storage import pruning
from tagloom.streaming import incremental, store
from tagloom.streaming.incremental import IncrementalTable, new_matches, lookup_history
from tagloom.streaming.job import Batch, Job
from tests.support import MIDNIGHT_MS, assert_same_rows, get_bytes_read, frame

LAYOUTS = {
    "serial ids": store.State("rows", key="serial"),
    "random ids": store.State("rows", key="random"),
    "times": store.State("rows", layout=("ts",)),
}


def history(offsets_df):
    """Build a row with an incompressible payload for each offset, in seconds before midnight."""
    return offsets_df.selectExpr(
        "concat('order_', 9000000 - id) AS serial",
        "md5(string(id)) AS random",
        f"{MIDNIGHT_MS} - {SECOND_MS} * id AS ts",
    )


def measure_parquet_reads(spark):
    """Return a session configured to measure Parquet bytes read accurately.

    Vectored reads bypass the byte counter, and buffered read-ahead inflates it.
    """
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", "512")
    return session


@pytest.mark.parametrize("name", LAYOUTS)
def test_bytes_read_stay_similar_when_history_grows_tenfold(spark, tmp_path, name):
    session = measure_parquet_reads(spark)
    state = LAYOUTS[name]
    bytes_read = []
    for num_rows in (30_000, 300_000):
        job = Job(f"{tmp_path}/output", f"{tmp_path}/{num_rows}")
        # The larger history has more input partitions, each spanning the full key range.
        offsets_df = spark.range(num_rows).repartition(num_rows // 30_000)
        Batch(spark, job, 0).write(state, history(offsets_df))
        keys_df = history(session.range(7).union(session.range(num_rows - 1, num_rows)))
        bytes_before = get_bytes_read(session)
        result = lookup_history(
            Batch(session, job, 1), state, keys_df, keys_df.columns
        ).toArrow()
        bytes_read.append(get_bytes_read(session) - bytes_before)
        assert_same_rows(result, keys_df.toArrow())
    assert (
        bytes_read[1] < 1.6 * bytes_read[0]
        and bytes_read[1] < 130_000 * keys_df.count()
    )


def test_large_batch_is_sorted_across_files(spark, job, monkeypatch):
    monkeypatch.setattr(store, "FILE_BYTES", 100_000)
    df = history(spark.range(8000).repartition(4))
    Batch(spark, job, 0).write(LAYOUTS["times"], df)
    stored_df = Batch(spark, job, 1).earlier(LAYOUTS["times"])
    ts_ranges = sorted(
        spark.read.parquet(file).selectExpr("min(ts)", "max(ts)").first()
        for file in stored_df.inputFiles()
    )
    assert len(ts_ranges) > 2 and all(
        prev[1] < curr[0] for prev, curr in zip(ts_ranges, ts_ranges[1:])
    )
    assert_same_rows(stored_df, df.toArrow())


def test_time_range_pruning_stays_selective_with_many_timestamps_and_outliers(spark):
    dense_df = spark.range(MIDNIGHT_MS, MIDNIGHT_MS + 40_000, 2)
    new_df = dense_df.union(
        frame(spark, [(0,), (MIDNIGHT_MS - 500_000,), (10**13,), (None,)], "id bigint")
    )
    stored_df = spark.range(MIDNIGHT_MS - 1_000_000, MIDNIGHT_MS + 1_000_000)
    pruned_df = pruning.prune_by_time_range(stored_df, "id", new_df, "id", -1, 1)
    assert pruned_df.count() == 40_001 + 3


@pytest.mark.parametrize(("earlier_changes", "counts"), [(3, 0), (300, 1)])
def test_fan_out_join_is_used_only_for_rows_with_many_matches(
    spark, monkeypatch, earlier_changes, counts
):
    def make_df(num_rows, time_col):
        return spark.range(num_rows).selectExpr(
            "string(id div 1000) AS key", f"id % 2 AS {time_col}"
        )

    def spy_fan_out_join(*args):
        calls.append(args)
        return fan_out_join(*args)

    calls = []
    monkeypatch.setattr(incremental, "fan_out_join", spy_fan_out_join)
    lines = IncrementalTable(make_df(5, "t"), make_df(7, "t"))
    changes = IncrementalTable(make_df(2, "u"), make_df(earlier_changes, "u"))
    joined_df = new_matches(
        lines, changes, RangeJoinSpec.within("key", "t", "u", 5), light=True
    )
    assert joined_df.count() == 5 * (2 + earlier_changes) + 7 * 2
    assert len(calls) == counts


def test_buffered_rows_are_not_read_when_batch_has_no_changes(spark):
    unreadable_df = spark.range(1).selectExpr(
        "'k' AS key", "bigint(raise_error('was read')) AS t"
    )
    lines = IncrementalTable(
        frame(spark, [("k", 1)], "key string, t bigint"), unreadable_df
    )
    history_df = frame(spark, [("k", 0)], "key string, u bigint")
    changes = IncrementalTable(history_df.limit(0), history_df)
    assert_same_rows(
        new_matches(lines, changes, RangeJoinSpec.within("key", "t", "u", 5)),
        [("k", 1, 0)],
    )


def test_large_files_are_written_once_and_support_data_skipping(spark, job):
    session = measure_parquet_reads(spark)
    state = LAYOUTS["times"]
    Batch(spark, job, 0).write(state, history(spark.range(300_000).repartition(2)))
    files = list(Path(job.checkpoint).rglob("*.parquet"))
    assert [file.parent.name for file in files] == ["batch=0"] * 2
    keys_df = history(session.range(150_000, 150_008))
    bytes_before = get_bytes_read(session)
    result = lookup_history(
        Batch(session, job, 1), state, keys_df, keys_df.columns
    ).toArrow()
    assert (
        get_bytes_read(session) - bytes_before
        < sum(file.stat().st_size for file in files) / 20
    )
    assert_same_rows(result, keys_df.toArrow())
