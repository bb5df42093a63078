"""The classifier shared by all learned tags: logistic regression on hashed features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, right, transform

NUM_FEATURES = 4096

# Distributed floating-point sums vary slightly between runs, so round for reproducible results.
_DECIMALS = 6


def held_out(uid: Column) -> Column:
    """Return whether an account is in the 20% holdout set: ids ending in 0 or 5."""
    return right(uid, lit(1)).isin("0", "5")


def fit_classifier(examples: DataFrame, classes: int) -> PipelineModel:
    """Fit a model that predicts ``label``, from 0 to ``classes - 1``, from ``tokens``.

    One low-weight placeholder example without features is added per class. The model therefore
    covers classes missing from the data, and predicts uniform probabilities if the data is empty.
    """
    placeholders = examples.sparkSession.range(classes, numPartitions=1).selectExpr(
        "CAST(array() AS array<int>) AS tokens", "id AS label", "0.01D AS weight"
    )
    training_df = examples.selectExpr("tokens", "label", "1D AS weight").unionByName(
        placeholders
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.1, maxIter=50, tol=1e-3
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(training_df)


def with_probabilities(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add ``probabilities``, one per class, to accounts that have ``tokens``."""
    rounded = transform(
        vector_to_array(col("probability")), lambda p: F.round(p, _DECIMALS)
    )
    return model.transform(users).select(*users.columns, rounded.alias("probabilities"))


def area_under_roc(
    predictions: DataFrame, score_col: str, is_positive: Column
) -> float:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one."""
    labelled = predictions.select(score_col, is_positive.cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled)
