"""Produce all three label sets in one application, with one query each on the log and CDC topics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.functions.demographics import DEFAULT_AS_OF
from tagloom.functions.scores import build_band_array, to_points, to_scores
from tagloom.operators.joins import stack
from tagloom.plans.labels.behaviour import (
    BEHAVIOUR_LABELS,
    BEHAVIOUR_SIGNALS,
    start_behaviour_labels,
)
from tagloom.plans.labels.demographics import (
    DEMOGRAPHIC_LABELS,
    build_demographic_output,
)
from tagloom.plans.labels.purchases import (
    CHAINED_PURCHASE_LABELS,
    CHAINED_SIGNALS,
    PURCHASE_LABELS,
    PURCHASE_SIGNALS,
    PurchaseModel,
    build_purchase_output,
)
from tagloom.sources.tables import InputTables
from tagloom.streaming.job import Job, run_once
from tagloom.streaming.matching import start_matching


def start_all_labels(
    tables: InputTables,
    job: Job,
    model: PurchaseModel = PurchaseModel.LOOKUP,
    launches: bool = True,
    guests: bool = True,
    scored: bool = True,
    as_of: date = DEFAULT_AS_OF,
) -> None:
    """Write behaviour, purchase and demographic labels, parsing each topic once."""
    start_behaviour_labels(tables, job.stage("log"), launches, guests, scored)
    purchase_output = build_purchase_output(tables, model)
    start_matching(
        tables, job.stage("changes"), purchase_output, build_demographic_output(as_of)
    )


def read_all_labels(
    spark: SparkSession, output: str, model: PurchaseModel = PurchaseModel.LOOKUP
) -> DataFrame:
    """Read one row per label written with the given model, with its total score per band."""
    purchase_store = PURCHASE_LABELS
    purchase_signals = PURCHASE_SIGNALS.values()
    if model == PurchaseModel.CHAINED:
        purchase_store = CHAINED_PURCHASE_LABELS
        purchase_signals = CHAINED_SIGNALS
    label_dfs = []
    for store, detail_column, points in (
        (BEHAVIOUR_LABELS, "pv", to_points(*BEHAVIOUR_SIGNALS)),
        (purchase_store, "order_detail_id", to_points(*purchase_signals)),
        (DEMOGRAPHIC_LABELS, "age", build_band_array("0L")),
    ):
        labels = store.read(spark, output).withColumnRenamed("user_id", "uid")
        label_set = lit(store.name).alias("label_set")
        label_dfs.append(
            labels.select(
                label_set, "uid", "ts_ms", detail_column, points.alias("points")
            )
        )
    return stack(*label_dfs).withColumns(to_scores("points", "total")).drop("points")


def all_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the label application once and return an overview of its output."""
    return read_all_labels(spark, run_once(start_all_labels, spark, data_dir))
