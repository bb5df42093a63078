"""Stream enrichment using key lookups against the stored dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tagloom.operators.joins import lookup
from tagloom.plans.dimensions.sync import read_rows_by_key, start_dimension_sync
from tagloom.sources.changes import images
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.scratch import materialize
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.store import Store


class DimLookup(NamedTuple):
    """A lookup that adds ``columns`` from ``table`` by joining the ``key`` column to its row key."""

    table: str
    key: str
    columns: Sequence[str]


DETAIL_LOOKUPS = (
    DimLookup("dim_sku_info", "sku_id", ("sku_name", "spu_id", "tm_id")),
    DimLookup("dim_spu_info", "spu_id", ("spu_name",)),
    DimLookup("dim_base_trademark", "tm_id", ("tm_name",)),
)
ENRICHED_DETAILS = Store(
    "enriched_details",
    "seq bigint, detail_id string, sku_id string, sku_name string, spu_id string, tm_id string, "
    "spu_name string, tm_name string",
)


def enrich(df: DataFrame, dimensions: str, lookups: Sequence[DimLookup]) -> DataFrame:
    """Apply lookups in order, so later ones can join on added columns. Unmatched keys yield nulls."""
    for table, join_key, columns in lookups:
        df = materialize(df)
        row_keys = df.select(col(join_key).alias("row_key")).dropna()
        dim_cells = read_rows_by_key(df.sparkSession, dimensions, table, row_keys)
        pivot_exprs = (
            F.max(when(col("column_name") == name, col("cell"))).alias(name)
            for name in columns
        )
        df = lookup(
            df,
            dim_cells.groupBy(col("row_key").alias(join_key)).agg(*pivot_exprs),
            join_key,
        )
    return df


def start_detail_enrichment(tables: InputTables, job: Job, dimensions: str) -> None:
    """Write each order detail enriched with its SKU, product and brand.

    ``dimensions`` is the output path of the dimension sync. Every batch reads its latest state.
    """

    def process_batch(batch: Batch, details: DataFrame) -> None:
        batch.write(ENRICHED_DETAILS, enrich(details, dimensions, DETAIL_LOOKUPS))

    stream = images(tables.stream(CHANGES_TOPIC), "order_detail", "sku_id")
    job.for_each_batch(
        stream.selectExpr("seq", "id AS detail_id", "sku_id"), process_batch
    )


def line_dim_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order detail, enriched from the fully synced dimension tables."""
    dimensions = run_once(start_dimension_sync, spark, data_dir)
    output = run_once(start_detail_enrichment, spark, data_dir, dimensions=dimensions)
    return ENRICHED_DETAILS.read(spark, output)
