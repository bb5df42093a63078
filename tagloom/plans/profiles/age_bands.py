"""Age band inference per account, and evaluation of the hand-tuned scoring model."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from tagloom.functions.demographics import AGE_BANDS
from tagloom.functions.purchases import price_band, time_slot
from tagloom.functions.scores import (
    band_columns,
    top_age_band,
    build_band_array,
    sum_points,
    to_points,
    to_scores,
)
from tagloom.operators.joins import lookup
from tagloom.plans.labels.behaviour import (
    BEHAVIOUR_SIGNALS,
    compute_behaviour_scores,
    read_activity_records,
)
from tagloom.plans.labels.purchases import PURCHASE_SIGNALS, purchase_labels
from tagloom.plans.profiles.accounts import accounts
from tagloom.plans.trade.orders import build_enriched_lines
from tagloom.session import run_concurrently
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table

FACTORS = (*BEHAVIOUR_SIGNALS, *PURCHASE_SIGNALS)


def _sum_factor_points(factors: Iterable[str]) -> Column:
    return build_band_array(
        " + ".join(f"coalesce({factor}_points[{{i}}], 0)" for factor in factors)
    )


def _compute_behaviour_points(tables: InputTables, records: DataFrame) -> DataFrame:
    points = (
        to_points(signal).alias(f"{signal}_points") for signal in BEHAVIOUR_SIGNALS
    )
    return compute_behaviour_scores(tables, records, latest_only=True).select(
        "uid", "views", *points
    )


def _compute_purchase_points(tables: InputTables) -> DataFrame:
    points = {
        f"{factor}_points": to_points(signal)
        for factor, signal in PURCHASE_SIGNALS.items()
    }
    return (
        purchase_labels(tables)
        .withColumns(points)
        .groupBy(expr("user_id AS uid"))
        .agg(
            count("*").alias("line_count"),
            *(sum_points(name).alias(name) for name in points),
        )
    )


def infer_age_bands(
    tables: InputTables, *account_fields: str, distinct_views: bool = False
) -> DataFrame:
    """Return each account's points and inferred ``age_level``, null without views or order lines.

    The score is that of the latest snapshot plus the mean over order lines. To stay exact, the
    snapshot points are scaled up instead of dividing, so ``<factor>_points`` and their sum,
    ``points``, are scaled by ``line_count``. ``views`` includes duplicates unless
    ``distinct_views`` is set; this does not affect the inferred band.
    """
    records = read_activity_records(tables)
    behaviour, purchases = run_concurrently(
        tables.spark,
        partial(
            _compute_behaviour_points,
            tables,
            records.distinct() if distinct_views else records,
        ),
        partial(_compute_purchase_points, tables),
    )
    scaled_points = {
        f"{signal}_points": build_band_array(
            f"{signal}_points[{{i}}] * greatest(line_count, 1)"
        )
        for signal in BEHAVIOUR_SIGNALS
    }
    return (
        accounts(tables, *account_fields)
        .join(behaviour, "uid", "left")
        .join(purchases, "uid", "left")
        .fillna(0, ["views", "line_count"])
        .withColumns(scaled_points)
        .withColumn("points", _sum_factor_points(FACTORS))
        .withColumn(
            "age_level", when(expr("views + line_count > 0"), top_age_band("points"))
        )
    )


def write_age_bands(tables: InputTables, output: str) -> DataFrame:
    """Write one row per account with its total score per band and its inferred band."""
    predictions = infer_age_bands(tables, distinct_views=True).withColumnRenamed(
        "views", "pv"
    )
    totals = predictions.withColumns(to_scores("points", "total", mean_of="line_count"))
    result = totals.select(
        "uid", "pv", "line_count", *band_columns("total"), "age_level"
    )
    return overwrite_table(result, output, "age_bands")


def user_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inferred age band of every account."""
    return write_age_bands(InputTables(spark, data_dir), new_scratch_path(spark))


def age_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix of declared versus inferred bands."""
    predictions = infer_age_bands(InputTables(spark, data_dir)).dropna(
        subset=["band", "age_level"]
    )
    cells = predictions.groupBy(array("band", "age_level").alias("cell")).count()
    # There are at most 36 cells, so collect them into one map and look them up from the full grid.
    cell_map = cells.agg(
        map_from_entries(collect_list(struct("cell", "count"))).alias("cells")
    )
    matrix = cell_map.withColumn(
        "declared_band", explode(lit(list(AGE_BANDS)))
    ).withColumn(
        "counts", build_band_array("coalesce(cells[array(declared_band, '{band}')], 0)")
    )
    row_total = " + ".join(f"counts[{i}]" for i in range(len(AGE_BANDS)))
    band_structs = build_band_array(
        "struct('{band}' AS age_level, counts[{i}] AS user_count, "
        f"try_divide(counts[{{i}}], {row_total}) AS share)"
    )
    return matrix.select("declared_band", inline(band_structs))


def score_factor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed and the correct predictions when each factor is left out in turn."""
    predictions = infer_age_bands(InputTables(spark, data_dir)).dropna(
        subset=["age_level"]
    )
    ablations = {
        f"without_{omitted}": _sum_factor_points(f for f in FACTORS if f != omitted)
        for omitted in FACTORS
    }
    rescored = predictions.withColumns(ablations).withColumns(
        {name: top_age_band(name) for name in ablations}
    )
    metrics = (
        expr(f"""struct(
                '{factor}' AS factor,
                count(*) AS user_count,
                count_if(without_{factor} != age_level) AS changed_count,
                count_if(band = age_level) AS hits_with,
                count_if(band = without_{factor}) AS hits_without)""")
        for factor in FACTORS
    )
    return rescored.agg(array(*metrics).alias("outcomes")).select(inline("outcomes"))


def score_weight_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase weights from buyers with a declared birthday.

    A label's ``reach`` in a band is the share of that band's buyers who have the label. Its weights
    are its six reach values, normalized to sum to 1.
    """
    tables = InputTables(spark, data_dir)
    lines = build_enriched_lines(tables, ["user_id", "create_time", "total_amount"])
    buyers = accounts(tables).dropna().withColumnRenamed("uid", "user_id")
    label_cols = {
        "time": time_slot(col("create_time")),
        "price": price_band(col("total_amount")),
        "brand": col("tm_name"),
        "category": col("b1_name"),
        "everyone": lit("all"),
    }
    labelled = (
        lookup(lines, buyers, "user_id", "inner")
        .withColumns(label_cols)
        .unpivot(["user_id", "band"], list(label_cols), "factor", "label")
        .filter("label != ''")
    )
    per_label = labelled.distinct().groupBy("factor", "label")
    counts = materialize(
        per_label.agg(build_band_array("count_if(band = '{band}')").alias("buyers"))
    )
    band_totals = counts.filter("factor = 'everyone'").select("buyers").scalar()
    label_reach = (
        counts.filter("factor != 'everyone'")
        .withColumn("everyone", band_totals)
        .withColumn(
            "reaches", build_band_array("buyers[{i}] / greatest(everyone[{i}], 1)")
        )
        .withColumn("total", aggregate("reaches", lit(0.0), lambda acc, x: acc + x))
    )
    band_structs = build_band_array(
        "struct('{band}' AS band, buyers[{i}] AS buyer_count, reaches[{i}] AS reach, "
        "reaches[{i}] / total AS weight)"
    )
    return label_reach.select("factor", "label", inline(band_structs))
