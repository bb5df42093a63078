"""Current accounts and their self-reported attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at

from tagloom.functions.demographics import (
    DEFAULT_AS_OF,
    birth_decade,
    declared_band,
    gender_tag,
)
from tagloom.functions.values import positive_number
from tagloom.operators.joins import stack
from tagloom.operators.ranking import exact_medians
from tagloom.plans.labels.demographics import BODY_FIELDS
from tagloom.sources.changes import get_current_snapshot
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.storage.scratch import materialize

TAGS = ("gender", "band", "user_level")

# Conversion factors to centimetres or kilograms. 斤 is the Chinese jin (half a kilogram).
UNIT_FACTORS = {"height": {"cm": 1.0, "m": 100.0}, "weight": {"kg": 1.0, "斤": 0.5}}


def accounts(
    tables: InputTables, *fields: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each current account's ``uid``, declared age ``band`` and the requested fields."""
    fields_to_parse = dict.fromkeys(["birthday", *fields])
    band = declared_band(col("birthday"), as_of).alias("band")
    users = get_current_snapshot(
        tables.read(CHANGES_TOPIC), "user_info", *fields_to_parse
    )
    return users.select(expr("id AS uid"), band, *fields)


def read_tagged_accounts(tables: InputTables) -> DataFrame:
    """Return each current account with the ``TAGS`` columns used to describe audiences."""
    users = accounts(tables, "gender", "user_level")
    return users.withColumn("gender", gender_tag(col("gender"))).select("uid", *TAGS)


def normalize_body_units(measurements: DataFrame) -> DataFrame:
    """Convert ``height`` to centimetres and ``weight`` to kilograms; invalid values become null."""
    converted = {}
    for measure, units in UNIT_FACTORS.items():
        factors = map_from_arrays(lit(list(units)), lit(list(units.values())))
        factor = try_element_at(factors, f"unit_{measure}")
        converted[measure] = positive_number(col(measure)) * factor
    return measurements.withColumns(converted)


def body_measures_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median height and weight per gender and birth decade."""
    tables = InputTables(spark, data_dir)
    measurements = get_current_snapshot(
        tables.read(CHANGES_TOPIC), "user_info_sup_msg", *BODY_FIELDS
    )
    users = accounts(tables, "gender", "birthday").join(
        normalize_body_units(measurements).withColumnRenamed("id", "uid"), "uid"
    )
    group_cols = ["gender", "decade"]
    user_measurements = materialize(
        users.select(
            gender_tag(col("gender")).alias("gender"),
            birth_decade(col("birthday")).alias("decade"),
            *UNIT_FACTORS,
        )
    )
    unpivoted = user_measurements.unpivot(
        group_cols, list(UNIT_FACTORS), "measure", "value"
    )
    medians = exact_medians(unpivoted, [*group_cols, "measure"], "value")
    return (
        stack(user_measurements.select(*group_cols), medians)
        .groupBy(*group_cols)
        .agg(
            expr("count_if(measure IS NULL) AS user_count"),
            expr("max(median) FILTER (WHERE measure = 'height') AS median_height_cm"),
            expr("max(median) FILTER (WHERE measure = 'weight') AS median_weight_kg"),
        )
    )
