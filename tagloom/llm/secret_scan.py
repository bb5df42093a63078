"""Detect and redact credentials, using a random forest to filter out false positives.

High-recall patterns match candidates. A random forest, trained with MLlib on labelled findings,
classifies each one by its length, character transitions, dictionary coverage, path and context
words. The trees are broadcast as arrays, so detection, classification and redaction run in a
single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tagloom.llm.arrays import to_list_array
from tagloom.llm.frames import (
    bounded_sample,
    make_batched_udf,
    shared,
    materialize,
    configure_arrow_batch_size,
    with_struct_fields,
)
from tagloom.llm.secret_features import (
    CANDIDATE_PATTERN,
    FEATURE_NAMES,
    LONGEST_WORD,
    PLACEHOLDER_WORDS,
    SHORTEST_WORD,
    Finding,
    extract_features,
    find_candidates,
)
from tagloom.llm.words import find_words, is_letter, iter_text_slices
from tagloom.storage.scratch import new_scratch_path, scratch_scope

REDACTED = "[REDACTED]"

_TRAINING_TASKS = 8
_BATCHES_PER_FLUSH = 64
_SECRET_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)
_RESULT_SCHEMA = (
    "n_candidates long, n_secrets long, "
    "secrets array<struct<start long, end long, kind string, probability double>>, "
    "redacted_text string"
)


def build_word_dictionary(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Return the words of 4 to 10 ASCII letters that occur at least twice in the distinct texts.

    All texts are read in full, but only their words are shuffled. Duplicate texts count once, so
    copies of a leaked secret do not add it to the dictionary. The result grows with the vocabulary.
    """

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each ``word`` and its ``place``, an occurrence ID shared by duplicate texts."""
        words = find_words(pc.ascii_lower(batch["text"]), is_letter)
        lengths = words.ends - words.starts
        indices = np.flatnonzero((lengths >= SHORTEST_WORD) & (lengths <= LONGEST_WORD))
        base_ids = np.repeat(
            batch["digest"].to_numpy() - words.bounds[:-1], np.diff(words.bounds)
        )
        tokens = words.passages(indices, indices).view(pa.string())
        return pa.record_batch({"word": tokens, "place": base_ids[indices] + indices})

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            tokenize(batch[part])
            for batch in batches
            for part in iter_text_slices(batch["text"])
        )
        while chunk := list(islice(tokenized, _BATCHES_PER_FLUSH)):
            by_word = pa.Table.from_batches(chunk).group_by("word", use_threads=False)
            yield from by_word.aggregate(
                [("place", "min"), ("place", "max")]
            ).to_batches()

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_column).toDF("text").withColumn("digest", xxhash64("text"))
    partial_stats = texts.mapInArrow(
        pre_aggregate, "word string, place_min long, place_max long"
    )
    word_stats = partial_stats.groupBy("word").agg(
        expr("min(place_min) < max(place_max) AS repeated")
    )
    # Exclude words that occur once or contain only hex digits: they may be fragments of secrets.
    words = word_stats.filter("repeated AND word RLIKE '[g-z]'").select("word")
    return sorted(words.toArrow()["word"].to_pylist())


class _PackedDictionary:
    """Word set for dictionary coverage, packed at ten bytes per word as every task holds a copy."""

    def __init__(self, words: Iterable[str]):
        valid_words = (
            word for word in words if word.isascii() and len(word) <= LONGEST_WORD
        )
        self.ordered = np.sort(np.fromiter(valid_words, f"S{LONGEST_WORD}"))

    def __contains__(self, word: str) -> bool:
        index = self.ordered.searchsorted(encoded := word.encode())
        return index < len(self.ordered) and self.ordered[index] == encoded


def _build_feature_matrix(
    findings: Sequence[Finding], dictionary: Container[str]
) -> np.ndarray:
    rows = [extract_features(finding, dictionary) for finding in findings]
    return np.array(rows, np.float64).reshape(-1, len(FEATURE_NAMES))


@dataclass(frozen=True)
class SecretFilter:
    """A random forest stored as arrays with one entry per node. Leaves point to themselves."""

    dictionary: Container[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the probability that each finding is a real secret, averaged over the trees."""
        features = _build_feature_matrix(findings, self.dictionary)
        nodes = np.tile(self.roots, (len(findings), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.share[nodes].mean(axis=1)


def _read_forest(model_data: DataFrame, dictionary: Container[str]) -> SecretFilter:
    """Convert the node table of a saved MLlib random forest into a ``SecretFilter``."""
    nodes = model_data.selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "IF(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
        "IF(nodeData.leftChild < 0, nodeData.id, nodeData.rightChild) AS right",
        "nodeData.impurityStats[0] AS harmless",
        "coalesce(get(nodeData.impurityStats, 1), 0) AS secret",
    )
    sorted_nodes = nodes.toArrow().sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    )
    tree, node, feature, threshold, left, right, negatives, positives = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(node == 0)
    positive_rate = positives / np.maximum(negatives + positives, 1)
    offset = roots[tree]
    return SecretFilter(
        dictionary,
        roots,
        feature,
        threshold,
        offset + left,
        offset + right,
        positive_rate,
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 200_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on at most ``max_findings`` rows.

    ``findings`` has the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``. Rows
    with a null value or label are dropped, other nulls become empty strings, and rows are
    deduplicated. The model has fewer than ``trees * 2**(depth + 1)`` nodes.
    """
    spark = findings.sparkSession
    words = _PackedDictionary([*dictionary, *PLACEHOLDER_WORDS])

    def featurize(batches):
        for batch in batches:
            rows = [Finding(**row) for row in batch.select(Finding._fields).to_pylist()]
            offsets = np.arange(len(rows) + 1) * len(FEATURE_NAMES)
            features = to_list_array(
                _build_feature_matrix(rows, words).ravel(), offsets
            )
            yield pa.record_batch({"features": features, "label": batch["label"]})

    labelled = findings.select(
        *Finding._fields, col("is_secret").cast("double").alias("label")
    )
    with scratch_scope(spark):
        valid_df = materialize(
            labelled.dropna(subset=["value", "label"]).fillna("").distinct()
        )
        if not (total := valid_df.count()):
            raise ValueError("there are no labelled findings to learn from")
        sample = bounded_sample(valid_df, total, max_findings, *valid_df.columns)
        # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
        partitioned = sample.repartitionById(_TRAINING_TASKS, F.hash(*valid_df.columns))
        sorted_df = partitioned.sortWithinPartitions(*valid_df.columns)
        examples = sorted_df.mapInArrow(
            featurize, "features array<double>, label double"
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
        )
        forest = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        model_path = f"{new_scratch_path(spark)}/forest"
        forest.save(model_path)
        return _read_forest(spark.read.parquet(f"{model_path}/data"), words)


def _scan(
    rows: pa.StructArray, model: SecretFilter, threshold: float
) -> pa.StructArray:
    """Scan a batch of texts. ``redacted_text`` is null for unchanged texts, to avoid a copy."""
    texts, paths = rows.flatten()
    # Prefilter with RE2, which skips texts without candidates much faster than Python would.
    has_candidate = pc.match_substring_regex(texts, CANDIDATE_PATTERN).fill_null(False)
    candidates = [
        (row, *candidate)
        for row in pc.indices_nonzero(has_candidate).to_pylist()
        for candidate in find_candidates(texts[row].as_py(), paths[row].as_py() or "")
    ]
    probabilities = model.probabilities([finding for *_, finding in candidates])
    secrets: list[list[tuple]] = [[] for _ in range(len(rows))]
    for (row, start, kind, finding), probability in zip(
        candidates, probabilities, strict=True
    ):
        if probability >= threshold:
            secrets[row].append((start, start + len(finding.value), kind, probability))
    redacted = [
        _redact(texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(secrets)
    ]
    result = {
        "n_candidates": np.bincount(
            [row for row, *_ in candidates], minlength=len(rows)
        ),
        "n_secrets": pa.array(map(len, secrets), pa.int64()),
        "secrets": pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE)),
        "redacted_text": pa.array(redacted, pa.string()),
    }
    return pa.record_batch(result).to_struct_array()


def _redact(text: str, secrets: list[tuple]) -> str:
    starts, ends, *_ = zip(*secrets, strict=True)
    gaps = zip((0, *ends), (*starts, len(text)), strict=True)
    return REDACTED.join(text[start:end] for start, end in gaps)


def _build_scan_column(
    docs: DataFrame,
    model: SecretFilter,
    text_column: str,
    path_column: str | None,
    threshold: float,
) -> Column:
    get_model = shared(docs.sparkSession, model)

    def make_scanner():
        forest = get_model()
        return lambda rows: _scan(rows, forest, threshold)

    path = make_valid_utf8(col(path_column).cast("string")) if path_column else lit("")
    scan_udf = make_batched_udf(docs.sparkSession, make_scanner, _RESULT_SCHEMA)
    return scan_udf(
        struct(make_valid_utf8(text_column).alias("text"), path.alias("path"))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns ``n_candidates``, ``n_secrets``, ``secrets`` and ``redacted_text``.

    ``secrets`` holds the character span (end exclusive), kind and probability of each candidate
    scoring at least ``threshold``, but never its value. Texts are never truncated. Null and empty
    texts have no candidates and are left unchanged, and a null path is treated as empty. Rows are
    scanned independently, so duplicates are preserved and empty input gives empty output. Invalid
    UTF-8 bytes are read as U+FFFD, and that replacement persists in texts that are redacted.
    Existing columns with these four names are overwritten; all others are preserved.
    """
    scanned = with_struct_fields(
        docs, _build_scan_column(docs, model, text_column, path_column, threshold)
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", text_column))


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` detects, keeping the same rows and columns."""
    redacted = _build_scan_column(docs, model, text_column, path_column, threshold)[
        "redacted_text"
    ]
    return docs.withColumn(text_column, coalesce(redacted, text_column))
