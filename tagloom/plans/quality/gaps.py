"""Detect lost or out-of-order CDC events by comparing before images with prior after images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tagloom.operators.running import WindowFrame, running_max, with_running_aggregates
from tagloom.sources.changes import (
    VERSION_ORDER,
    changes,
    check_envelopes,
    with_parsed_row,
)
from tagloom.sources.tables import CHANGES_TOPIC, InputTables
from tagloom.sources.verdicts import filter_accepted
from tagloom.storage.scratch import materialize

_DIFFERING_FIELDS_SQL = """
    array_sort(filter(array_union(map_keys(claimed), map_keys(captured)),
                      name -> NOT claimed[name] <=> captured[name]))
"""
_ISSUE_SQL = """
    CASE WHEN op = 'c' THEN IF(previous.op != 'd', 'double_insert', NULL)
         WHEN previous IS NULL OR previous.op = 'd' THEN 'no_row'
         WHEN claimed IS NULL THEN 'no_before'
         WHEN size(differing) > 0 THEN 'mismatch' END
"""


def find_change_gaps(envelopes_df: DataFrame) -> DataFrame:
    """Return changes inconsistent with the row's previous version, deduplicating redeliveries."""
    grouped_changes = changes(envelopes_df).groupBy(
        "table_name", *envelopes_df.drop("seq").columns
    )
    versions_df = filter_accepted(
        check_envelopes(grouped_changes.agg(F.min("seq").alias("seq")))
    )
    state_struct = struct(*VERSION_ORDER, "op", "after").alias("state")
    row_key = ["table_name", "id"]
    history_df = materialize(
        versions_df.select(*row_key, *VERSION_ORDER, "op", "before", state_struct)
    )
    with_previous_df = with_running_aggregates(
        history_df,
        row_key,
        VERSION_ORDER,
        previous=running_max("state", WindowFrame.BEFORE),
    )
    # Nearly every before image is string-equal to the previous after image, so skip parsing those.
    matches_previous = "op != 'c' AND previous.op != 'd' AND before = previous.after"
    candidates_df = with_previous_df.filter(
        f"op != 'r' AND ({matches_previous}) IS NOT TRUE"
    )
    parsed_df = with_parsed_row(candidates_df, None, "claimed", "before")
    parsed_df = with_parsed_row(parsed_df, None, "captured", "previous.after")
    classified_df = parsed_df.withColumn(
        "differing", expr(_DIFFERING_FIELDS_SQL)
    ).withColumn("issue", expr(_ISSUE_SQL))
    return classified_df.filter("issue IS NOT NULL").selectExpr(
        "seq",
        "table_name",
        "id",
        "op",
        "issue",
        "previous.seq AS previous_seq",
        "IF(issue = 'mismatch', array_join(differing, ','), NULL) AS fields",
    )


def change_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all source tables for duplicate inserts, changes to missing rows and bad before images."""
    return find_change_gaps(InputTables(spark, data_dir).read(CHANGES_TOPIC))
