"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Tasks count features in a bounded labelled sample and keep only the discriminative features of each
text. Training FTRL-proximal on all these reduced rows gives a sparse model, so it is broadcast and
scoring is a single pass with no shuffle. A text's score is the maximum over its overlapping
windows, so surrounding clean text cannot dilute a toxic passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from tagloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_binary_array,
    offsets_to_row_indices,
    to_binary_array,
)
from tagloom.llm.frames import bounded_sample, make_batched_udf, shared, materialize
from tagloom.llm.ftrl import Ftrl
from tagloom.llm.words import find_words, hash_ngrams, is_letter
from tagloom.operators.joins import stack
from tagloom.session import get_shuffle_partitions
from tagloom.storage.scratch import scratch_scope

# (n-gram length, stride) pairs: bigrams, and skip-grams that skip one word.
_NGRAM_SPECS = ((2, 1), (2, 2))
# Word prefixes of these byte lengths are also features, to match inflections and compounds.
_STEM_LENGTHS = (4, 6)
# UTF-8 prefixes (all but the last byte) of Latin-1, general and CJK punctuation and spaces.
_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe3\x80")
_MIN_DOC_FREQUENCY = 2
_MIN_LOG_COUNT_RATIO = 0.4
_SMOOTHING = 10
_INPUT_NORM = 18
_WINDOW_WORDS = 256
# Online learning makes rare features' weights depend on row order, so average several shuffles.
_NUM_AVERAGED_SHUFFLES = 4
_USES_PER_TASK = 1 << 20
_INTERCEPT_INDEX = -1


def _is_word_byte(content: np.ndarray) -> np.ndarray:
    """Flag digits and letters of any script, so that quotes and dashes cannot obfuscate a word."""
    mask = (
        is_letter(content)
        | ((content >= ord("0")) & (content <= ord("9")))
        | (content > 127)
    )
    for prefix in _PUNCTUATION_PREFIXES:
        starts = np.flatnonzero(content[: -len(prefix)] == prefix[0])
        starts = starts[content[starts + len(prefix) - 1] == prefix[-1]]
        mask[starts[:, None] + np.arange(len(prefix) + 1)] = False
    return mask


def _hash_features(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the texts' word offsets and, per feature type, the start word indices and hashes."""
    words = find_words(pc.utf8_lower(texts), _is_word_byte)
    row_indices = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    word_indices = np.arange(len(row_indices))
    feature_groups = [(word_indices, hashes)]
    for length in _STEM_LENGTHS:
        stems = words._replace(ends=np.minimum(words.ends, words.starts + length))
        feature_groups.append((word_indices, stems.hashes() + length))
    for length, stride in _NGRAM_SPECS:
        ngrams = hash_ngrams(hashes, length, stride) + stride
        valid_starts = np.flatnonzero(
            row_indices[: len(ngrams)] == row_indices[len(row_indices) - len(ngrams) :]
        )
        feature_groups.append((valid_starts, ngrams[valid_starts]))
    return words.bounds, [
        (starts, hashes.astype(np.uint32)) for starts, hashes in feature_groups
    ]


def _input_scale(word_counts: np.ndarray) -> np.ndarray:
    """Return the length-normalized feature value for each word count."""
    return _INPUT_NORM / np.sqrt(word_counts + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        feature_index = pd.Index(self.features)
        prefilter = np.zeros(1 << 20, bool)
        prefilter[self.features >> 12] = True

        def score_batch(texts: pa.Array) -> pa.Array:
            (offsets, feature_groups), matches = _hash_features(texts), []
            for starts, hashes in feature_groups:
                candidates = np.flatnonzero(prefilter.take(hashes >> 12))
                feature_ids = feature_index.get_indexer(hashes[candidates])
                matches.append(
                    np.array([starts[candidates], feature_ids])[:, feature_ids >= 0]
                )
            word_indices, feature_ids = np.concatenate(matches, axis=1)
            # Split each text into equal half-window segments; each adjacent pair forms a window.
            lengths = np.diff(offsets)
            row_indices = offsets_to_row_indices(offsets)[word_indices]
            num_segments = np.maximum(-(-2 * lengths // _WINDOW_WORDS), 2)
            window_offsets = lengths_to_offsets(num_segments - 1)
            segment = (
                (word_indices - offsets[row_indices])
                * num_segments[row_indices]
                // lengths[row_indices]
            )
            window_ids = window_offsets[row_indices] + np.clip(
                [segment - 1, segment], 0, num_segments[row_indices] - 2
            )
            packed_keys = distinct((window_ids << 32 | feature_ids).ravel())
            window_sums = np.bincount(
                packed_keys >> 32,
                self.weights[packed_keys & 0xFFFFFFFF],
                window_offsets[-1],
            )
            max_sums = np.maximum.reduceat(window_sums, window_offsets[:-1])
            margin = (
                max_sums * _input_scale(2 * lengths / num_segments) + self.intercept
            )
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return score_batch

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with the probability that ``text`` is toxic, without truncating it."""
        get_model = shared(spark, self)
        return make_batched_udf(spark, lambda: get_model()._scorer(), "double")(
            make_valid_utf8(text)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to ``feature`` and ``weight`` rows that can be saved as a table."""
        features = np.append(self.features.astype(np.int64), _INTERCEPT_INDEX)
        rows = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.intercept)}
        )
        return spark.createDataFrame(rows)

    @classmethod
    def from_table(cls, table: DataFrame, log_odds_shift: float = 0.0) -> ToxicityModel:
        """Load a model from ``to_table`` output, adding ``log_odds_shift`` to the intercept."""
        rows = table.toArrow().sort_by("feature")
        features = rows["feature"].to_numpy()
        weights = rows["weight"].to_numpy()
        is_feature = features != _INTERCEPT_INDEX
        return cls(
            features[is_feature].astype(np.uint32),
            weights[is_feature],
            weights[~is_feature].sum() + log_odds_shift,
        )


def _featurize_examples(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct ``features``, packed as binary, and its word count, ``words``."""
    offsets, feature_groups = _hash_features(texts)
    row_indices = offsets_to_row_indices(offsets)
    packed_keys = distinct(
        np.concatenate(
            [row_indices[starts] << 32 | hashes for starts, hashes in feature_groups]
        )
    )
    lengths = np.bincount(packed_keys >> 32, minlength=len(texts))
    features = to_binary_array(packed_keys.astype("<u4"), lengths_to_offsets(lengths))
    return pa.StructArray.from_arrays(
        [features, np.diff(offsets)], ["features", "words"]
    )


def _select_discriminative_features(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whole sample's discriminative features and their squared log-count ratios.

    Inputs are scaled by these ratios (Wang and Manning 2012), so that a few predictive words
    outweigh the thousands of others in a text. Counting is range-partitioned by feature hash.
    """
    spark = examples.sparkSession
    num_features = F.length("features") / 4
    toxic_total, total = examples.agg(
        F.sum(num_features * col("label")), F.sum(num_features)
    ).first()
    toxic_rate = ((toxic_total or 0) + 1) / ((total or 0) + 2)
    num_tasks = max(get_shuffle_partitions(spark), int(total or 0) // _USES_PER_TASK)

    def partition_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, offsets = from_binary_array(batch["features"], "<u4")
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                sorted_hashes = np.sort(
                    features[np.repeat(labels == label, np.diff(offsets))]
                )
                split_points = np.searchsorted(
                    sorted_hashes, (np.arange(num_tasks + 1) << 32) // num_tasks
                )
                columns = (
                    np.arange(num_tasks),
                    np.full(num_tasks, label),
                    to_binary_array(sorted_hashes, split_points),
                )
                yield pa.record_batch(list(columns), ["task", "label", "features"])

    def select_features(rows: pa.Table) -> pa.Table:
        features, offsets = from_binary_array(rows["features"], "<u4")
        hashes, inverse, doc_freq = np.unique(
            features, return_inverse=True, return_counts=True
        )
        toxic_freq = np.bincount(
            inverse, np.repeat(rows["label"].to_numpy(), np.diff(offsets)), len(hashes)
        )
        ratio = (toxic_freq / toxic_rate + _SMOOTHING) / (
            (doc_freq - toxic_freq) / (1 - toxic_rate) + _SMOOTHING
        )
        scales = np.log(ratio, dtype=np.float32) ** 2
        is_selected = (doc_freq >= _MIN_DOC_FREQUENCY) & (
            scales >= _MIN_LOG_COUNT_RATIO
        )
        return pa.table(
            {
                "feature": hashes[is_selected].view("<i4"),
                "emphasis": scales[is_selected],
            }
        )

    partitioned = examples.mapInArrow(
        partition_by_hash_range, "task long, label double, features binary"
    )
    selected_df = partitioned.groupBy("task").applyInArrow(
        select_features, "feature int, emphasis float"
    )
    selected = selected_df.toArrow().sort_by("feature")
    return selected["feature"].to_numpy().view("<u4"), selected["emphasis"].to_numpy()


def _fit_model(
    examples: DataFrame, learner: Ftrl, log_odds_shift: float
) -> ToxicityModel:
    spark, (vocabulary, scales) = (
        examples.sparkSession,
        _select_discriminative_features(examples),
    )
    get_vocabulary = shared(spark, vocabulary)

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        feature_index = pd.Index(get_vocabulary())

        def to_column_indices(packed: pa.Array) -> pa.Array:
            features, offsets = from_binary_array(packed, "<u4")
            columns = feature_index.get_indexer(features).astype("<i4")
            return to_binary_array(
                columns[columns >= 0], lengths_to_offsets(columns >= 0)[offsets]
            )

        return to_column_indices

    encoded = examples.withColumn(
        "features", make_batched_udf(spark, make_encoder, "binary")("features")
    )
    rows = encoded.toArrow().sort_by("digest")
    columns, offsets = from_binary_array(rows["features"], "<i4")
    values = scales[columns] * np.repeat(
        _input_scale(rows["words"].to_numpy()), np.diff(offsets)
    )
    learners = (
        replace(learner, seed=learner.seed + i) for i in range(_NUM_AVERAGED_SHUFFLES)
    )
    fits = [
        ftrl.fit(columns, values, offsets, rows["label"].to_numpy())
        for ftrl in learners
    ]
    weights, intercept = (
        np.mean(estimates, axis=0) for estimates in zip(*fits, strict=True)
    )
    nonzero = weights != 0
    return ToxicityModel(
        vocabulary[nonzero], (weights * scales)[nonzero], intercept + log_odds_shift
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rows_per_class: int = 10_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on at most ``rows_per_class`` documents from each of labels 0 and 1.

    The intercept is corrected for the per-class sampling rates. The model stores every weight that
    is nonzero after L1 regularization, at 12 bytes each.

    Labels with a null id, no matching document or a value other than 0 or 1 are ignored. Identical
    texts are deduplicated into one example with their mean label, so duplicates cannot dominate. If
    several texts share an id, the one with the smallest hash is used. Texts are never truncated,
    and other columns are ignored. With no training examples, every score is 0.5.
    """
    labelled = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    )
    labelled = labelled.selectExpr("id", "try_cast(label AS double) AS label")
    text = coalesce(make_valid_utf8(text_column), lit(""))
    texts = docs.select(id_column, text).toDF("id", "text")
    with scratch_scope(spark := docs.sparkSession):
        valid_labels = labelled.where("label IN (0, 1)").join(
            texts.select("id").distinct(), "id"
        )
        valid_labels = materialize(valid_labels.distinct())
        class_counts = {0.0: 0, 1.0: 0} | dict(
            valid_labels.groupBy("label").count().take(2)
        )
        sampled_labels = stack(
            *(
                bounded_sample(
                    valid_labels.where(col("label") == label),
                    total,
                    rows_per_class,
                    "id",
                )
                for label, total in class_counts.items()
            )
        )
        sampled_docs = texts.join(broadcast(sampled_labels), "id")
        featurize_udf = make_batched_udf(
            spark, lambda: _featurize_examples, "features binary, words long"
        )
        key_columns = xxhash64("text").alias(
            "digest"
        ), monotonically_increasing_id().alias("row")
        featurized = materialize(
            sampled_docs.select(
                "id", "label", *key_columns, featurize_udf("text").alias("example")
            )
        )
        # Deduplicate on digests alone, then join the features back for one row per distinct text.
        by_id = featurized.groupBy("id", "label").agg(
            F.min("digest").alias("digest"), min_by("row", "digest").alias("row")
        )
        deduplicated = by_id.groupBy("digest").agg(
            avg("label").alias("label"), F.min("row").alias("row")
        )
        examples = featurized.select("row", "example.*").join(
            broadcast(materialize(deduplicated)), "row"
        )
        clean_factor, toxic_factor = (
            max(class_counts[label] / rows_per_class, 1) for label in (0.0, 1.0)
        )
        return _fit_model(examples, learner, math.log(toxic_factor / clean_factor))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text and is the maximum over its windows of about 256 words,
    regardless of length. Null texts and texts with no words are scored by the intercept alone,
    identical texts get identical scores, and empty input gives empty output. Invalid UTF-8 bytes
    are read as U+FFFD. Existing columns with these two names are overwritten.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, or all rows if the model has no features."""
    if not len(model.features):
        return docs
    return docs.where(model.score(docs.sparkSession, text_column) < threshold)
