"""Count profiles without materializing them.

An account can have up to snapshots x lines x labels profiles. These reports derive the same counts
from running sums, so their cost scales only with the size of the three label sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tagloom.functions.scores import band_columns, top_age_band, build_band_array
from tagloom.operators.joins import lookup, stack
from tagloom.operators.time_joins import RangeJoinSpec, sum_over_range
from tagloom.plans.profiles.accounts import accounts
from tagloom.plans.profiles.merge import (
    DEFAULT_JOIN_WINDOW,
    make_label_join_spec,
    materialize_profile_inputs,
    with_age_level,
)
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize

_COVERAGE_SQL = """
    CASE WHEN snapshot_count = 0 THEN 'no_snapshot'
         WHEN line_count = 0 THEN 'no_line'
         WHEN label_count = 0 THEN 'no_label'
         WHEN profile_count = 0 THEN 'out_of_reach'
         ELSE 'profiled' END AS status
"""


def count_votes(
    snapshots_df: DataFrame, lines_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Count each account's profiles per age band, as the ``votes`` array.

    Scorecard values have low cardinality, so an account's snapshots share a few distinct score
    vectors. Each line is scored once per vector and weighted by the number of snapshots with that
    vector in its join window, counting each snapshot once per matching label.
    """
    label_counts_df = labels_df.selectExpr("uid", "ts_ms", "1 AS profiles")
    weighted_df = materialize(
        sum_over_range(
            snapshots_df, label_counts_df, make_label_join_spec(), ["profiles"]
        )
    )
    labelled_df = weighted_df.filter("profiles > 0")
    distinct_points_df = labelled_df.select("uid", "behaviour_points").distinct()
    join_spec = RangeJoinSpec.within(
        "uid", "line_ts_ms", "snapshot_ts_ms", DEFAULT_JOIN_WINDOW
    )
    line_points_df = lookup(lines_df, distinct_points_df, "uid", "inner")
    counts_df = sum_over_range(
        line_points_df,
        labelled_df,
        join_spec,
        ["profiles"],
        also_on=["behaviour_points"],
    )
    votes_agg = build_band_array("sum(IF(age_level = '{band}', profiles, 0))").alias(
        "votes"
    )
    return (
        with_age_level(counts_df.filter("profiles > 0")).groupBy("uid").agg(votes_agg)
    )


def age_band_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profile count per age band, the top band and that band's share."""
    return count_votes(
        *materialize_profile_inputs(InputTables(spark, data_dir))
    ).select(
        "uid",
        *(col("votes")[i].alias(name) for i, name in enumerate(band_columns("votes"))),
        top_age_band("votes").alias("age_level"),
        expr(
            "array_max(votes) / aggregate(votes, 0L, (total, n) -> total + n) AS agreement"
        ),
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label and profile counts and, if it has no profile, the first reason.

    Summing ``profile_count`` gives the merge's output row count without running the merge.
    """
    tables = InputTables(spark, data_dir)
    snapshots_df, lines_df, labels_df = materialize_profile_inputs(tables)
    lines_and_labels_df = stack(
        lines_df.selectExpr("uid", "line_ts_ms AS ts_ms", "1 AS line_count"),
        labels_df.selectExpr("uid", "ts_ms", "1 AS label_count"),
    )
    window_counts_df = sum_over_range(
        snapshots_df.drop("behaviour_points"),
        lines_and_labels_df,
        make_label_join_spec(),
        ["line_count", "label_count"],
    )
    per_snapshot_df = window_counts_df.selectExpr(
        "uid", "1 AS snapshot_count", "line_count * label_count AS profile_count"
    )
    count_cols = ["snapshot_count", "line_count", "label_count", "profile_count"]
    totals_df = (
        stack(per_snapshot_df, lines_and_labels_df)
        .groupBy("uid")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    coverage_df = accounts(tables).join(totals_df, "uid", "left").fillna(0, count_cols)
    return coverage_df.selectExpr("uid", *count_cols, _COVERAGE_SQL)
