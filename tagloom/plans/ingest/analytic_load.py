"""Load typed order details into an append-only analytic table of line-delimited JSON."""

from __future__ import annotations

import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.changes import images
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import Store

DEFAULT_TABLE = "order_details"

_AMOUNT_FIELDS = (
    "order_price",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
)
_FIELDS = ("order_id", "sku_id", "sku_name", "sku_num", *_AMOUNT_FIELDS)
_SCHEMA = (
    "seq bigint, ts_ms bigint, id string, order_id string, sku_id string, sku_name string, "
    "sku_num bigint, " + ", ".join(f"{field} decimal(16,2)" for field in _AMOUNT_FIELDS)
)

_logger = logging.getLogger(__name__)


def make_analytic_store(name: str = DEFAULT_TABLE) -> Store:
    """Return the JSON store for the order details table with the given name."""
    return Store(name, _SCHEMA, "json")


def start_analytic_load(
    tables: InputTables,
    job: Job,
    table: str = DEFAULT_TABLE,
    retries: int = 3,
    pause_s: float = 1.0,
) -> None:
    """Append every order detail row image to the table, retrying with exponential backoff.

    Writes are committed by batch ID, so retrying one that already succeeded adds no duplicates.
    """
    store = make_analytic_store(table)

    def write_with_retry(batch: Batch, details: DataFrame) -> None:
        for attempt in range(retries):
            try:
                batch.write(store, details)
                return
            except (OSError, Py4JJavaError, PySparkException) as exc:
                _logger.warning("retrying batch %d of %s: %s", batch.id, table, exc)
                time.sleep(pause_s * 2**attempt)
        batch.write(store, details)

    job.for_each_batch(
        images(tables.stream(CHANGES_TOPIC), "order_detail", *_FIELDS), write_with_retry
    )


def olap_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytic table after loading all order details."""
    return make_analytic_store().read(
        spark, run_once(start_analytic_load, spark, data_dir)
    )
