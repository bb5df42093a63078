"""Tests for account erasure, verified by reading every label file line by line."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from tagloom import cli
from tagloom.functions.clock import DAY_MS, HOUR_MS
from tagloom.plans.ingest.relay import read_published_messages
from tagloom.plans.labels.demographics import (
    DEMOGRAPHIC_LABELS,
    start_demographic_labels,
)
from tagloom.plans.profiles import erasure
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.streaming.job import Job
from tests.support import MIDNIGHT_MS, assert_same_rows, frame

ERASED_UIDS = {"7", "用户 8"}
# Synthetic account IDs per batch. The second batch contains only accounts to erase.
UID_BATCHES = [
    ["7", "7", "07", "7 ", "-1", "", None, "9"],
    ["7", "用户 8"],
    ["9", "9"],
    [],
]


@pytest.fixture
def labels(tmp_path):
    root = tmp_path / "old labels"
    for store, account_column in erasure.LABEL_SETS.values():
        for batch_id, uids in enumerate(UID_BATCHES):
            folder = root / store.name / f"batch={batch_id}"
            folder.mkdir(parents=True)
            extra_fields = (
                f'"ts_ms": {batch_id}, "added": {{"uid": "7", "price": 45.90}}'
            )
            lines = (
                f'{{"{account_column}":{json.dumps(uid)}, {extra_fields}}}\n'
                for uid in uids
            )
            (folder / "part-0.json").write_text("".join(lines))
    return root


def read_stored_lines(root):
    for label_set, (store, account_column) in erasure.LABEL_SETS.items():
        for file in Path(root, store.name).glob("batch=*/part-*"):
            for line in file.read_text().splitlines():
                yield label_set, json.loads(line)[account_column], file, line


def content(root, without=()):
    retained_records = (
        record for record in read_stored_lines(root) if record[1] not in without
    )
    return Counter(
        (name, file.parent.name, line) for name, _, file, line in retained_records
    )


def run_erasure(spark, labels_dir, output_dir):
    accounts_df = frame(
        spark,
        [(uid,) for uid in [*ERASED_UIDS, *ERASED_UIDS, "unknown", None]],
        "uid string",
    )
    erasure.copy_excluding_accounts(accounts_df, str(labels_dir), str(output_dir))
    return output_dir / erasure.ERASED_COPY_DIR


def test_erasure_removes_only_requested_accounts_and_preserves_source(
    cramped, labels, tmp_path
):
    original_content = content(labels)
    copy_dir = run_erasure(cramped, labels, tmp_path / "out")
    assert content(labels) == original_content
    assert content(copy_dir) == content(labels, without=ERASED_UIDS)
    assert len(list(copy_dir.glob("*/batch=*"))) == len(UID_BATCHES) * len(
        erasure.LABEL_SETS
    )
    erased_records = [
        record for record in read_stored_lines(labels) if record[1] in ERASED_UIDS
    ]
    expected_counts = {
        erasure.RECEIPT_DIR: Counter((name, uid) for name, uid, _, _ in erased_records),
        erasure.FILES_TO_EXPIRE_DIR: Counter(
            (name, file) for name, _, file, _ in erased_records
        ),
    }
    for table, parse_key in (
        (erasure.RECEIPT_DIR, str),
        (erasure.FILES_TO_EXPIRE_DIR, Path.from_uri),
    ):
        rows = cramped.read.parquet(str(copy_dir / table)).collect()
        assert {
            (name, parse_key(key)): count for name, key, count in rows
        } == expected_counts[table]


def test_erasure_is_atomic_and_idempotent(spark, labels, tmp_path, monkeypatch):
    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(erasure, "stack", raise_interrupted)
        run_erasure(spark, labels, tmp_path / "out")
    assert not list((tmp_path / "out").iterdir())
    copy_dir = run_erasure(spark, labels, tmp_path / "out")
    with pytest.raises(FileExistsError):
        run_erasure(spark, labels, tmp_path / "out")
    second_copy_dir = run_erasure(spark, copy_dir, tmp_path / "again")
    assert (
        content(second_copy_dir)
        == content(copy_dir)
        == content(labels, without=ERASED_UIDS)
    )
    assert spark.read.parquet(
        str(second_copy_dir / erasure.FILES_TO_EXPIRE_DIR)
    ).isEmpty()


def test_erasure_raises_when_labels_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_erasure(spark, tmp_path / "mistyped", tmp_path / "out")


def test_find_deleted_accounts_uses_latest_version(spark, shop):
    histories = {
        "deleted": [("c", 0), ("d", HOUR_MS)],
        "back": [("d", 0), ("c", HOUR_MS)],
        "late image": [("d", HOUR_MS), ("u", 0)],
        "late delete": [("u", HOUR_MS), ("d", 0)],
        "tie": [("c", 0), ("d", 0)],
    }
    for uid, history in histories.items():
        for op, offset_ms in history:
            shop.change("user_info", MIDNIGHT_MS + offset_ms, op, id=uid)
    shop.change("order_info", MIDNIGHT_MS + DAY_MS, "d", id="back")
    deleted_df = erasure.find_deleted_accounts(
        InputTables(spark, shop.deliver()).read(CHANGES_TOPIC)
    )
    assert_same_rows(deleted_df, [("deleted",), ("late image",), ("tie",)])


def test_job_resumes_with_erased_copy_as_output(spark, shop, job, tmp_path):
    def add_user_and_run(uid, label_job):
        shop.change("user_info", MIDNIGHT_MS + uid * DAY_MS, id=uid)
        shop.change("user_info_sup_msg", MIDNIGHT_MS + uid * DAY_MS, uid=uid)
        label_job.run(start_demographic_labels, InputTables(spark, shop.deliver()))

    add_user_and_run(1, job)
    shop.change("user_info", MIDNIGHT_MS + 2 * DAY_MS, "d", id=1)
    tables_dir = shop.deliver()
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "erased-copy",
            "--tables",
            tables_dir,
            "--labels",
            job.output,
            "--output",
            output_dir,
        ]
    )
    copy_dir = f"{output_dir}/{erasure.ERASED_COPY_DIR}"
    assert DEMOGRAPHIC_LABELS.batches(spark, copy_dir) == 1
    add_user_and_run(2, Job(copy_dir, job.checkpoint))
    assert DEMOGRAPHIC_LABELS.batches(spark, copy_dir) == 2
    assert_same_rows(
        DEMOGRAPHIC_LABELS.read_batches(spark, copy_dir, range(2)).select("uid"),
        [("2",)],
    )


@pytest.mark.parametrize(("codec", "ending"), [("snappy", ".snappy"), ("gzip", ".gz")])
def test_erased_copy_preserves_compression_codec(
    spark, shop, job, tmp_path, codec, ending
):
    for uid in range(400):
        shop.change("user_info", MIDNIGHT_MS, id=uid)
        shop.change("user_info_sup_msg", MIDNIGHT_MS, uid=uid)
    job_with_compression = Job(job.output, job.checkpoint, compression=codec)
    job_with_compression.run(
        start_demographic_labels, InputTables(spark, shop.deliver())
    )
    copy_dir = run_erasure(spark, job.output, tmp_path / "out")
    expected_rows = (
        DEMOGRAPHIC_LABELS.read(spark, job.output).filter("uid != '7'").toArrow()
    )
    assert len(expected_rows) == 399
    assert_same_rows(DEMOGRAPHIC_LABELS.read(spark, str(copy_dir)), expected_rows)
    for root in (job.output, copy_dir):
        files = Path(root, DEMOGRAPHIC_LABELS.name).glob("batch=*/part-*")
        assert {file.suffix for file in files} == {ending}
    relayed_counts = []
    messages_df = read_published_messages(spark, job.output, [DEMOGRAPHIC_LABELS.name])
    job.stage("relay").for_each_batch(
        messages_df, lambda _batch, df: relayed_counts.append(df.count())
    )
    job.wait()
    assert relayed_counts == [400]
