"""Tests for the CLI and for connector logic that runs without external servers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from datetime import UTC, datetime, timedelta

import pytest

import tagloom.plans
from tagloom import cli
from tagloom.commands import BATCH_JOBS, STREAMING_JOBS
from tagloom.functions.clock import HOUR_MS
from tagloom.plans.ingest.landing import start_topic_landing
from tagloom.plans.labels.demographics import DEMOGRAPHIC_LABELS
from tagloom.sources import jdbc, kafka
from tagloom.sources.changes import images
from tagloom.sources.page_topic import PageTopicSource
from tagloom.sources.tables import CHANGES_TOPIC, LOG_TOPIC, FileSource, InputTables
from tests.support import MIDNIGHT_MS, assert_same_rows, data_dir, expected, frame

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
NOON = datetime(2025, 4, 20, 12, tzinfo=UTC)


def test_every_job_has_a_command():
    jobs = set()
    for module in pkgutil.walk_packages(tagloom.plans.__path__, "tagloom.plans."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        jobs |= {
            job for name, job in functions if name.startswith(("start_", "write_"))
        }
    plan_jobs = {job for job in jobs if job.__module__.startswith("tagloom.plans")}
    assert plan_jobs == {*STREAMING_JOBS.values(), *BATCH_JOBS.values()}
    assert "profiles" in cli.build_parser().format_help()


def test_streaming_job_applies_cli_options(spark, shop, job):
    shop.change("user_info", MIDNIGHT_MS, id=1, birthday=0)
    shop.change("user_info_sup_msg", MIDNIGHT_MS, uid=1)
    source = f"{CHANGES_TOPIC}={shop.deliver()}/{CHANGES_TOPIC}.parquet"
    path_args = [
        "--source",
        source,
        "--output",
        job.output,
        "--checkpoint",
        job.checkpoint,
    ]
    cli.main(["demographic-labels", *path_args, "--as-of", "2030-01-01"])
    assert DEMOGRAPHIC_LABELS.read(spark, job.output).first().age == 60


def test_export_applies_corrections_from_all_batches(spark, shop, job, tmp_path):
    for ts in (MIDNIGHT_MS + HOUR_MS, MIDNIGHT_MS):
        shop.event(ts, uid="1")
        shop.deliver()
    path_args = [
        "--tables",
        shop.folder,
        "--output",
        job.output,
        "--checkpoint",
        job.checkpoint,
    ]
    cli.main(["logins", *path_args, "--files-per-batch", "1"])
    cli.main(
        ["export", "logins", "--from", job.output, "--output", str(tmp_path / "plain")]
    )
    assert spark.read.parquet(f"{job.output}/logins").count() == 3
    exported_df = spark.read.parquet(f"{tmp_path}/plain/logins")
    assert_same_rows(exported_df, expected(shop.folder, "user_login_stats"))


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["category-hierarchy"], "category_hierarchy"),
        (["report", "channel_uv"], "channel_uv"),
    ],
)
def test_batch_jobs_and_reports_are_published(spark, tmp_path, command, table):
    folder = data_dir("sf0.001")
    cli.main([*command, "--tables", folder, "--output", str(tmp_path)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}"), expected(folder, table))


def test_parse_source_infers_source_type_from_prefix():
    options = {"option": "value"}
    assert cli.parse_source("hdfs:///in", options, 2) == FileSource(
        "hdfs:///in", "parquet", 2
    )
    assert cli.parse_source("json:hdfs:///in", options) == FileSource(
        "hdfs:///in", "json"
    )
    assert cli.parse_source("pages:/out", options) == PageTopicSource("/out")
    assert cli.parse_source("kafka://a:1,b:2/log", options).reader_options() == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "log",
        "startingOffsets": "earliest",
        **options,
    }
    assert cli.parse_source("jdbc:any:shop", options).reader_options("sku_info") == {
        "url": "jdbc:any:shop",
        "fetchsize": "10000",
        "dbtable": "sku_info",
        **options,
    }


def test_decodes_kafka_records_to_log_rows(spark):
    rows = [(b"m1", b"{}", 1, 7, NOON), (None, None, 0, 8, NOON)]
    log_df = kafka.decode_records(frame(spark, rows, KAFKA_RECORD_SCHEMA), LOG_TOPIC)
    assert (
        log_df.dtypes == InputTables(spark, data_dir("sf0.001")).read(LOG_TOPIC).dtypes
    )
    assert [row[2:] for row in log_df.orderBy("seq").collect()] == [
        ("m1", "{}"),
        (None, None),
    ]


def test_decodes_nested_kafka_records_to_cdc_envelopes(spark):
    value = b'{"op":"c","after":{"id":7},"source":{"db":"shop","table":"user_info"},"ts_ms":5}'
    rows = [
        (None, payload, 0, offset, NOON)
        for offset, payload in enumerate([value, None, b"?"])
    ]
    envelopes_df = kafka.decode_records(
        frame(spark, rows, KAFKA_RECORD_SCHEMA), CHANGES_TOPIC
    )
    assert (
        envelopes_df.dtypes
        == InputTables(spark, data_dir("sf0.001")).read(CHANGES_TOPIC).dtypes
    )
    assert envelopes_df.count() == 3
    assert_same_rows(images(envelopes_df, "user_info"), [(0, "c", 5, "7")])


def test_landing_assigns_increasing_seq_across_partitions_and_batches(
    spark, job, tmp_path, monkeypatch
):
    folder = str(tmp_path / "records")
    one_second = timedelta(seconds=1)
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    monkeypatch.setattr(kafka.KafkaSource, "records", lambda *_: reader.parquet(folder))
    hot_partition_rows = [
        (None, b"b", 0, 900, NOON + one_second),
        (None, b"c", 0, 901, NOON - one_second),
    ]
    for rows in (
        [*hot_partition_rows, (None, b"a", 1, 0, NOON)],
        [(None, b"d", 1, 1, NOON)],
    ):
        frame(spark, rows, KAFKA_RECORD_SCHEMA).write.parquet(folder, mode="append")
        job.run(
            start_topic_landing,
            InputTables(spark, sources={LOG_TOPIC: kafka.KafkaSource("", "log")}),
        )
    landed_df = cli.parse_source(f"landed:{job.output}", {}).read(spark, LOG_TOPIC)
    assert_same_rows(landed_df.select("seq", "value"), list(enumerate("abcd", 1)))


def test_database_tables_are_cast_to_their_declared_schema(spark):
    df = frame(
        spark, [("unused", "Acme", 7)], "logo_url string, tm_name string, id bigint"
    )
    assert_same_rows(
        jdbc.cast_to_declared_schema(df, "base_trademark"), [("7", "Acme")]
    )
