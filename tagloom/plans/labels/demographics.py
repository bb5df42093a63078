"""Demographic labels (``base6``): age, decade, zodiac sign, gender, height and weight.

An account change and a body measurement change produce a label when captured within five
minutes of each other. Every matching pair is emitted, so an account has one label per version.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.functions.clock import MINUTE_MS
from tagloom.functions.demographics import (
    DEFAULT_AS_OF,
    age,
    birth_decade,
    gender_tag,
    zodiac_sign,
)
from tagloom.operators.time_joins import RangeJoinSpec, interval_join
from tagloom.sources.changes import parse_multi_table_images, filter_by_table
from tagloom.sources.tables import InputTables
from tagloom.streaming.incremental import IncrementalTable, new_matches
from tagloom.streaming.job import Batch, Job, run_once
from tagloom.streaming.matching import MatchedOutput, start_matching
from tagloom.streaming.store import Store

BODY_FIELDS = ("height", "unit_height", "weight", "unit_weight")
_ACCOUNT_FIELDS = (
    "user_level",
    "login_name",
    "phone_num",
    "email",
    "gender",
    "birthday",
)

DEMOGRAPHIC_FIELDS = {
    "user_info": ("name", *_ACCOUNT_FIELDS),
    "user_info_sup_msg": BODY_FIELDS,
}
BODY_JOIN_SPEC = RangeJoinSpec.within("uid", "ts_ms", "body_ms", 5 * MINUTE_MS)

DEMOGRAPHIC_SCHEMA = (
    "uname string, user_level string, login_name string, phone_num string, email string, "
    "gender string, birthday date, ts_ms bigint, age int, decade int, zodiac_sign string, "
    "height string, unit_height string, weight string, unit_weight string"
)
DEMOGRAPHIC_LABELS = Store(
    "base6",
    f"user_seq bigint, sup_seq bigint, uid string, {DEMOGRAPHIC_SCHEMA}",
    "json",
    announced=True,
)


def account_side(images: DataFrame) -> DataFrame:
    """Select the account row images for the interval join."""
    return filter_by_table(images, "user_info").selectExpr(
        "seq AS user_seq", "id AS uid", "name AS uname", *_ACCOUNT_FIELDS, "ts_ms"
    )


def body_side(images: DataFrame) -> DataFrame:
    """Select the body measurement row images for the interval join."""
    return filter_by_table(images, "user_info_sup_msg").selectExpr(
        "seq AS sup_seq", "id AS uid", *BODY_FIELDS, "ts_ms AS body_ms"
    )


def build_demographic_labels(joined: DataFrame, as_of: date) -> DataFrame:
    """Derive labels from joined account and body measurement row images."""
    birthday = col("birthday")
    derived_columns = {
        "gender": gender_tag(col("gender")),
        "age": age(birthday, as_of),
        "decade": birth_decade(birthday),
        "zodiac_sign": zodiac_sign(birthday),
    }
    return joined.withColumns(derived_columns).drop("body_ms")


def demographic_labels(envelopes: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the labels for an entire change stream in batch mode."""
    images = parse_multi_table_images(envelopes, DEMOGRAPHIC_FIELDS)
    joined = interval_join(account_side(images), body_side(images), BODY_JOIN_SPEC)
    return build_demographic_labels(joined, as_of)


def build_demographic_output(as_of: date) -> MatchedOutput:
    """Define the demographic labels as an output of a matching job."""

    def build_new_labels(_batch: Batch, images: IncrementalTable) -> DataFrame:
        joined = new_matches(
            images.map(account_side), images.map(body_side), BODY_JOIN_SPEC
        )
        return build_demographic_labels(joined, as_of)

    return MatchedOutput(DEMOGRAPHIC_LABELS, DEMOGRAPHIC_FIELDS, build_new_labels)


def start_demographic_labels(
    tables: InputTables, job: Job, as_of: date = DEFAULT_AS_OF
) -> None:
    """Write demographic labels from the change stream, with ages computed on the ``as_of`` date."""
    start_matching(tables, job, build_demographic_output(as_of))


def user_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job once and return its demographic labels."""
    return DEMOGRAPHIC_LABELS.read(
        spark, run_once(start_demographic_labels, spark, data_dir)
    )
