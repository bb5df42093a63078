"""Tests for commits, compaction, overwrites and cleanup in stores, sinks and scratch space."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.plans.ingest.event_dedup import FIRST_EVENTS, start_exact_dedup
from tagloom.sources.tables import InputTables
from tagloom.storage import scratch, sinks
from tagloom.streaming import store
from tagloom.streaming.job import Batch, Job
from tests.support import MIDNIGHT_MS, assert_same_rows, frame

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def list_visible_entries(directory):
    return sorted(
        path.name for path in Path(directory).iterdir() if path.name[0] not in "._"
    )


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "'k' AS key", "CAST(raise_error('lost') AS bigint) AS n"
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = store.Store("sums", SCHEMA, merge=add_up)
    root = str(tmp_path)
    assert table.read(spark, root).collect() == []
    table.append(root, 0, frame(spark, [("k", 1)], SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.append(root, 1, make_failing_df(spark))
    assert [path.name for path in (tmp_path / "sums").iterdir()] == ["batch=0"]
    for _attempt in range(2):
        table.append(root, 1, frame(spark, [("k", 10)], SCHEMA))
        assert_same_rows(table.read_before(spark, root, 1), [("k", 1)])
    assert_same_rows(table.read(spark, root), [("k", 11)])


def test_batch_awaits_async_writes_and_propagates_failures(spark, job):
    failed_state = store.State("lost")
    committed_state = store.State("kept")
    with pytest.raises(Exception, match="lost"), Batch(spark, job, 0) as batch:
        batch.write_meanwhile(failed_state, make_failing_df(spark))
        batch.write_meanwhile(committed_state, frame(spark, [("k", 1)], SCHEMA))
    assert list_visible_entries(f"{job.checkpoint}/state/lost") == []
    assert_same_rows(Batch(spark, job, 1).earlier(committed_state), [("k", 1)])


@pytest.mark.parametrize("split_by", [None, "key"])
def test_compaction_preserves_results_and_reduces_files_read(
    spark, tmp_path, monkeypatch, split_by
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    table = store.Store("sums", SCHEMA, merge=add_up, split_by=split_by)
    root = str(tmp_path)
    for batch_id in range(7):
        table.append(
            root, batch_id, frame(spark, [("k", 2**batch_id)], SCHEMA).coalesce(1)
        )
    assert_same_rows(table.read(spark, root), [("k", 127)])
    assert len(table.read(spark, root).inputFiles()) == 3
    assert_same_rows(add_up(table.read_before(spark, root, 3)), [("k", 7)])
    assert_same_rows(add_up(spark.read.parquet(f"{root}/sums")), [("k", 127)])


def test_state_cleanup_deletes_only_current_run_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    state = store.State("sums", merge=add_up)
    root = str(tmp_path)
    frame(spark, [("k", 1)], SCHEMA).write.parquet(f"{root}/sums/batch=0")
    for batch_id in (1, 2):
        state.append(root, batch_id, frame(spark, [("k", 1)], SCHEMA))
    assert list_visible_entries(tmp_path / "sums") == ["batch=0", "batch=2"]
    assert state.superseded(spark, root, 2) == [f"{root}/sums/batch=0"]
    shutil.rmtree(f"{root}/sums/batch=0")
    assert_same_rows(add_up(state.read_before(spark, root, 3)), [("k", 3)])


def test_topic_names_cannot_escape_output_directory(spark, tmp_path):
    topics = ["plain", "../up", "_hidden", "007"]
    messages_df = frame(
        spark, [(topic, '{"n":1}') for topic in topics], "topic string, value string"
    )
    for _attempt in range(2):
        store.append_to_topics(f"{tmp_path}/out", 0, messages_df)
    assert list_visible_entries(tmp_path) == ["out"]
    actual_df = store.read_topics(spark, f"{tmp_path}/out", "n int")
    assert_same_rows(actual_df, [(1, topic) for topic in topics])


def test_rejects_existing_output_with_new_checkpoint_location(
    spark, shop, job, tmp_path
):
    shop.event(MIDNIGHT_MS, uid="1")
    tables = InputTables(spark, shop.deliver())
    start_exact_dedup(tables, job)
    job.wait()
    conflicting_job = Job(job.output, str(tmp_path / "another checkpoint"))
    start_exact_dedup(tables, conflicting_job)
    with pytest.raises(StreamingQueryException, match="another restart location"):
        conflicting_job.wait()
    assert FIRST_EVENTS.read(spark, job.output).count() == 1


def test_overwrite_table_is_atomic(spark, tmp_path):
    initial_df = sinks.overwrite_table(
        frame(spark, [("k", 1)], SCHEMA), str(tmp_path), "table"
    )
    updated_df = sinks.overwrite_table(
        initial_df.withColumn("n", col("n") + 1), str(tmp_path), "table"
    )
    with pytest.raises(Exception, match="lost"):
        sinks.overwrite_table(make_failing_df(spark), str(tmp_path), "table")
    assert_same_rows(updated_df, [("k", 2)])
    (archive_path,) = tmp_path.glob(f"{sinks.ARCHIVE_DIR}/*/table")
    assert_same_rows(spark.read.parquet(str(archive_path)), [("k", 1)])


def test_overwrites_only_covered_day_partitions(spark, tmp_path):
    def write_partitions(rows, **options):
        df = frame(spark, rows, "ds string, run int")
        return sinks.overwrite_day_partitions(df, str(tmp_path), "days", **options)

    assert write_partitions([]).count() == 0
    write_partitions([("20250101", 1), ("20250102", 1), ("20250103", 1)])
    rerun_df = write_partitions([("20250102", 2)])
    assert_same_rows(rerun_df, [("20250101", 1), ("20250102", 2), ("20250103", 1)])
    range_overwrite_df = write_partitions(
        [("20250102", 3)], covers=lambda day: day >= "20250102"
    )
    assert_same_rows(range_overwrite_df, [("20250101", 1), ("20250102", 3)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path.from_uri(file_uri)
        assert path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
