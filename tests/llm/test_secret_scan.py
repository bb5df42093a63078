"""Test secret scanning and redaction. All credentials are random, synthetic test data."""

from __future__ import annotations

import string
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tagloom.llm.secret_features import FEATURE_NAMES, Finding, extract_features
from tagloom.llm.secret_scan import (
    REDACTED,
    build_word_dictionary,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tagloom.llm.starter_findings import generate_synthetic_findings
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_clashing_columns_kept,
    records,
    with_clashing_columns,
)
from tests.support import frame

WORDS = (
    "abstract singleton proxy factory bean request handler account service client server stream "
    "buffer window table inter national session manager with from that this"
).split()
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def noise(length, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(Random(seed).choices(alphabet, k=length))


HEX_TOKEN = noise(40, "0123456789abcdef")
PEM_KEY = "-----BEGIN {0}-----\n{1}\n{1}\nQQ==\n-----END {0}-----".format(
    "RSA PRIVATE KEY", noise(64)
)
SECRET_CASES = [
    ('é token = "{}" and so on', HEX_TOKEN),
    ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
    ("push with {} today", "ghp_" + noise(36)),
    ("id {}", "AKIA" + noise(16, string.ascii_uppercase + "234567")),
    ("db_password: {}\nport: 5432", "x7#Qp9!mZ2$k"),
    ("postgres://app:{}@db/shop", noise(14)),
    (
        "Authorization: Bearer {}",
        "eyJ" + ".".join(noise(size) for size in (30, 60, 43)),
    ),
    ("the key\n{}\nends here", PEM_KEY),
    ("SERVICE_ACCOUNT_PASSWORD={}", "x7#Qp9!mZ2$k"),
    ("stream_server_service_account_token: {}", noise(16)),
    ('{{"private_key": "{}"}}', PEM_KEY.replace("\n", "\\n")),
    ("pem: |\n    {}\n", PEM_KEY.replace("\n", "\n    ")),
    (
        "{}",
        PEM_KEY.replace(
            "\n", f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX_TOKEN}\n\n", 1
        ),
    ),
    ("{}", PEM_KEY.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")),
    ('password = "{}"', "x7#Qp9!m;Z2$kTr4v"),
    ('password = "{}"', "Tr0ub4dor and 3 horses!"),
    ("passwd: '{}'", "k9Grüße7Qp!mZ2"),
    ('"password": "{}",', r"x7#Qp9\"mZ2$k"),
    ("password          = {}", "x7#Qp9!mZ2$k"),
    ("redis://:{}@cache:6379", noise(16)),
    ("amqp://app:{}@queue", noise(180)),
    ("mysql --password {} shop", noise(14, seed=1)),
    ("<password>{}</password>", noise(14, seed=2)),
    ("DB_PASS={}", noise(14, seed=3)),
]
NON_SECRET_CASES = [
    f"commit {HEX_TOKEN} fixes it",
    f'sha256: "{HEX_TOKEN}"',
    'api_key = "your_api_key_here"',
    "password = ${DB_PASSWORD}",
    "SERVICE_ACCOUNT_PASSWORD=${DB_PASSWORD}",
    f'token = "{"x" * 40}"',
    "class AbstractSingletonProxyFactoryBean",
    "see internationalsessionmanager and 12345678901234567890",
    "=" * 70,
    "key = row[0].lower()",
    "primary_key=customer_id2",
    "The key: 3.14159265",
    "token = lexer.next_token()",
    "password = settings.db_password",
    'key: "Table with the session window"',
]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_filter(generate_synthetic_findings(spark, WORDS), WORDS)


def test_accuracy_on_held_out_findings(spark, model):
    held_out = records(generate_synthetic_findings(spark, WORDS, count=1000, seed=1))
    labels = [row.pop("is_secret") for row in held_out]
    predictions = model.probabilities([Finding(**row) for row in held_out]) >= 0.5
    assert np.mean(predictions == labels) >= 0.97


def test_redacts_secrets_and_preserves_non_secret_empty_and_null_texts(spark, model):
    long_template = "word " * 300_000 + 'token = "{0}" or secret = "{0}"'
    expected = {
        text.format(value): text.format(REDACTED)
        for text, value in [*SECRET_CASES, (long_template, HEX_TOKEN)]
    }
    expected |= {text: text for text in [*NON_SECRET_CASES, "", None]}
    rows = [(None, text, None) for text in [*expected, *expected]]
    docs_df = with_clashing_columns(frame(spark, rows, f"{DOCS_SCHEMA}, path string"))
    scanned = records(scan_secrets(docs_df, model, path_column="path"))
    assert [row["redacted_text"] for row in scanned] == 2 * list(expected.values())
    for row, (_, value) in zip(scanned, SECRET_CASES):
        (secret,) = row["secrets"]
        assert row["text"][secret["start"] : secret["end"]] == value
    assert sum(row["n_candidates"] - row["n_secrets"] for row in scanned) >= 2 * len(
        NON_SECRET_CASES
    )
    redacted = records(redact_secrets(docs_df, model))
    assert [row["text"] for row in redacted] == 2 * list(expected.values())
    assert_clashing_columns_kept(scanned + redacted)


def test_redacts_secrets_in_invalid_utf8_text(spark, model):
    # The invalid UTF-8 byte is synthetic test input.
    raw_df = frame(spark, [(b'\xff token = "%s"' % HEX_TOKEN.encode(),)], "raw binary")
    redacted_df = redact_secrets(
        raw_df.selectExpr("CAST(raw AS string) AS text"), model
    )
    assert records(redacted_df) == [{"text": f'\ufffd token = "{REDACTED}"'}]


def test_filter_learns_safe_paths_from_labelled_findings(spark):
    labels_by_path = {"tests/keys.py": False, "deploy/keys.py": True}
    rows = [
        (noise(32, seed=n), "key = ", None, *item)
        for n in range(60)
        for item in labels_by_path.items()
    ]
    rows += [rows[0], (None, "", "", "", True), ("unreviewed", "", "", "", None)]
    secret_filter = train_secret_filter(
        frame(spark, rows, FINDINGS_SCHEMA), WORDS, max_findings=100, depth=5
    )
    test_prob, deploy_prob = secret_filter.probabilities(
        [Finding(HEX_TOKEN, "key = ", "", path) for path in labels_by_path]
    )
    assert test_prob < 0.5 < deploy_prob
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_filter(frame(spark, [], FINDINGS_SCHEMA), WORDS)


def test_array_based_inference_matches_fitted_random_forest(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    forests = []

    def fit_and_capture_model(estimator, train_df):
        forests.append(original_fit(estimator, train_df))
        return forests[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture_model)
    secret_filter = train_secret_filter(
        generate_synthetic_findings(spark, WORDS, 400), WORDS, trees=7, depth=6
    )
    rows = records(
        generate_synthetic_findings(spark, WORDS, 200, seed=1).drop("is_secret")
    )
    held_out = [Finding(**row) for row in rows]
    vectors = (
        Vectors.dense(extract_features(finding, secret_filter.dictionary))
        for finding in held_out
    )
    expected = [forests[0].predictProbability(vector)[1] for vector in vectors]
    assert secret_filter.probabilities(held_out).tolist() == pytest.approx(expected)


def test_extracts_features_from_finding():
    finding = Finding("myProxy42", 'x\napiToken = "', '" sample', "docs/a.md")
    features = dict(
        zip(FEATURE_NAMES, extract_features(finding, {"proxy"}), strict=True)
    )
    assert features["length"] == 9 and features["dictionary_coverage"] == 5 / 9
    assert (
        features["class_transitions"] == 3 / 9
        and features["digit_transitions"] == 1 / 9
    )
    assert (
        features["credential_before"]
        == features["example_after"]
        == features["test_path"]
        == 1
    )


def test_dictionary_counts_words_across_all_texts(spark):
    texts = ["Apple apple pear, cafe cafe", "APPLE pear lone fig fig", None]
    docs_df = frame(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3)
    assert build_word_dictionary(docs_df) == ["apple", "pear"]


def test_dictionary_does_not_truncate_large_vocabulary(spark):
    words = {"z" + noise(8, string.ascii_lowercase, seed) for seed in range(40_000)}
    texts = [
        " ".join(2 * chunk) for chunk in np.reshape(sorted(words), (50, -1)).tolist()
    ]
    docs_df = frame(spark, list(enumerate(texts)), DOCS_SCHEMA)
    assert build_word_dictionary(docs_df) == sorted(words) and len(words) == 40_000


def test_dictionary_is_complete_for_many_or_long_texts(spark):
    words = sorted(
        {"z" + noise(8, string.ascii_lowercase, seed) for seed in range(5000)}
    )
    texts = [f"{prefix} {word}" for word in words for prefix in "ab"]
    texts.append("it " * 300_000 + "farthest farthest")
    docs_df = frame(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(3)
    assert build_word_dictionary(docs_df) == ["farthest", *words]


def test_dictionary_ignores_duplicate_texts(spark):
    texts = [*["once twice twice", "", "other lonely"] * 4, "other"]
    docs_df = frame(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(2)
    assert build_word_dictionary(docs_df) == ["other", "twice"]
