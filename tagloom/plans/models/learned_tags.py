"""Age band and gender models, trained on the accounts that declare these attributes.

Each job writes its predictions, the fitted model and an evaluation report on held-out accounts.
Given the path of a saved model, it scores with that model instead of retraining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count,
    expr,
    lit,
    when,
)

from tagloom.functions.demographics import AGE_BANDS
from tagloom.functions.scores import top_age_band
from tagloom.operators.ranking import most_frequent
from tagloom.plans.models.classifier import (
    area_under_roc,
    fit_classifier,
    held_out,
    with_probabilities,
)
from tagloom.plans.models.features import extract_trait_events, with_tokens
from tagloom.plans.profiles.accounts import accounts
from tagloom.sources.tables import InputTables
from tagloom.storage.scratch import materialize, new_scratch_path
from tagloom.storage.sinks import overwrite_table, replacing

GENDERS = ("M", "F")


def _classify(
    tables: InputTables,
    declared_class: Column,
    classes: Sequence[str],
    output: str,
    model_name: str,
    saved_model: str | None,
) -> DataFrame:
    """Fit or load a model and return accounts with ``declared``, ``held_out`` and ``probabilities``."""
    users = accounts(tables, "gender").select(
        "uid", declared_class.alias("declared"), held_out(col("uid")).alias("held_out")
    )
    features_df = materialize(with_tokens(users, extract_trait_events(tables)))
    if saved_model is not None:
        return with_probabilities(PipelineModel.load(saved_model), features_df)
    label = array_position(lit(list(classes)), col("declared")) - 1
    training_df = features_df.filter(
        "declared IS NOT NULL AND NOT held_out"
    ).withColumn("label", label)
    model = fit_classifier(training_df, len(classes))
    with replacing(tables.spark, output, model_name) as path:
        model.save(path)
    return with_probabilities(model, features_df)


def evaluate_age_model(predictions: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and for the training set's majority-class baseline."""
    band_counts = (
        predictions.dropna(subset=["declared_band"])
        .groupBy("declared_band")
        .agg(
            expr("count_if(NOT held_out) AS trained"),
            expr("count_if(held_out) AS tested"),
            expr("count_if(held_out AND predicted_band = declared_band) AS hits"),
        )
    )
    return band_counts.agg(
        expr("coalesce(sum(tested), 0) AS held_out_count"),
        expr("try_divide(sum(hits), sum(tested)) AS accuracy"),
        most_frequent("declared_band", "trained").alias("baseline_band"),
        expr(
            "try_divide(min_by(tested, struct(-trained, declared_band)), sum(tested))"
        ).alias("baseline_accuracy"),
    )


def write_learned_age_bands(
    tables: InputTables, output: str, saved_model: str | None = None
) -> DataFrame:
    """Predict every account's age band from its devices, browsing and purchases."""
    scored = _classify(
        tables, col("band"), AGE_BANDS, output, "age_band_model", saved_model
    )
    output_df = scored.select(
        "uid",
        col("declared").alias("declared_band"),
        "held_out",
        top_age_band("probabilities").alias("predicted_band"),
        array_max("probabilities").alias("confidence"),
    )
    predictions = overwrite_table(output_df, output, "learned_age_bands")
    overwrite_table(evaluate_age_model(predictions), output, "age_band_quality", "json")
    return predictions


def evaluate_gender_model(predictions: DataFrame) -> DataFrame:
    """Compute held-out accuracy and area under the ROC curve."""
    holdout_df = predictions.filter("held_out AND declared_gender IS NOT NULL")
    is_female = col("declared_gender") == "F"
    auc = area_under_roc(holdout_df, "p_female", is_female)
    return holdout_df.agg(
        count("*").alias("held_out_count"),
        avg(((col("p_female") >= 0.5) == is_female).cast("int")).alias("accuracy"),
        when(bool_or(is_female) & bool_or(~is_female), auc).alias("area_under_roc"),
    )


def write_learned_genders(
    tables: InputTables, output: str, saved_model: str | None = None
) -> DataFrame:
    """Impute missing genders from each account's browsing and purchases."""
    declared_gender = when(col("gender").isin(*GENDERS), col("gender"))
    scored = _classify(
        tables, declared_gender, GENDERS, output, "gender_model", saved_model
    )
    output_df = scored.withColumn(
        "p_female", col("probabilities")[GENDERS.index("F")]
    ).selectExpr(
        "uid",
        "declared AS declared_gender",
        "held_out",
        "p_female",
        "coalesce(declared, IF(p_female >= 0.5, 'F', 'M')) AS filled_gender",
    )
    predictions = overwrite_table(output_df, output, "learned_genders")
    overwrite_table(
        evaluate_gender_model(predictions), output, "gender_quality", "json"
    )
    return predictions


def age_band_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's predicted age band and the model's confidence in it."""
    return write_learned_age_bands(
        InputTables(spark, data_dir), new_scratch_path(spark)
    )


def gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's probability of being female and its declared or imputed gender."""
    return write_learned_genders(InputTables(spark, data_dir), new_scratch_path(spark))
