"""Test the tag models for holdout quality, data leakage and behaviour on small datasets."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagloom.functions.demographics import AGE_BANDS
from tagloom.plans.models import learned_tags, lookalike, segments
from tagloom.sources.tables import InputTables
from tests.support import (
    MIDNIGHT_MS,
    assert_same_rows,
    query_expected_columns,
    data_dir,
)


def area_under_roc(rows):
    positive = np.array([score for score, label in rows if label])
    negative = np.array([score for score, label in rows if not label])
    return (np.sign(positive[:, None] - negative[None, :]).mean() + 1) / 2


def report(report_dir):
    (line,) = [
        line
        for file in report_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return json.loads(line)


def test_age_model_beats_majority_class_baseline(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    rows = learned_tags.write_learned_age_bands(
        InputTables(spark, input_dir), str(tmp_path)
    ).collect()
    users = query_expected_columns(input_dir, "accounts", "uid", "band")
    assert Counter(row[:2] for row in rows) == Counter(users)
    assert all(row.held_out == row.uid.endswith(("0", "5")) for row in rows)
    assert all(
        row.predicted_band in AGE_BANDS and 1 / 6 <= row.confidence <= 1 for row in rows
    )
    labelled_rows = [row for row in rows if row.declared_band]
    holdout_rows = [row for row in labelled_rows if row.held_out]
    train_counts = Counter(
        row.declared_band for row in labelled_rows if not row.held_out
    )
    accuracy = np.mean(
        [row.predicted_band == row.declared_band for row in holdout_rows]
    )
    baseline = np.mean(
        [row.declared_band == train_counts.most_common(1)[0][0] for row in holdout_rows]
    )
    assert len(holdout_rows) >= 500
    assert accuracy >= baseline + 0.10
    metrics = report(tmp_path / "age_band_quality")
    assert (metrics["accuracy"], metrics["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_gender_model_meets_holdout_auc_threshold(spark, tmp_path):
    tables = InputTables(spark, data_dir("sf0.1"))
    rows = learned_tags.write_learned_genders(tables, str(tmp_path)).collect()
    for row in rows:
        assert row.filled_gender == (
            row.declared_gender or ("F" if row.p_female >= 0.5 else "M")
        )
    holdout_rows = [row for row in rows if row.held_out and row.declared_gender]
    auc = area_under_roc(
        [(row.p_female, row.declared_gender == "F") for row in holdout_rows]
    )
    assert len(holdout_rows) >= 500
    assert auc >= 0.70
    assert report(tmp_path / "gender_quality")["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, shop, tmp_path
):
    def predict(**options):
        tables = InputTables(spark, shop.deliver())
        scored_df = learned_tags.write_learned_genders(tables, str(tmp_path), **options)
        return scored_df.select("uid", "p_female").toArrow()

    for uid in range(1, 21):
        shop.change("user_info", MIDNIGHT_MS, id=uid, gender="MF"[uid % 2])
        shop.event(MIDNIGHT_MS, uid=uid, ba=f"maker {uid % 2}")
    initial_predictions = predict()
    for uid in range(5, 21, 5):
        shop.change("user_info", MIDNIGHT_MS + 1, "u", id=uid, gender="FM"[uid % 2])
    assert_same_rows(predict(), initial_predictions)
    for uid in range(1, 21):
        shop.change("user_info", MIDNIGHT_MS + 2, "u", id=uid, gender=None)
    assert_same_rows(
        predict(saved_model=str(tmp_path / "gender_model")), initial_predictions
    )


def test_lookalike_model_ranks_holdout_members_higher(spark):
    input_dir = data_dir("sf0.1")
    users = {uid for (uid,) in query_expected_columns(input_dir, "accounts", "uid")}
    lines = query_expected_columns(input_dir, "order_lines", "user_id", "b1_name")
    members = users & {
        uid for uid, category in lines if category == lookalike.BEAUTY_CATEGORY
    }
    holdout_members = {uid for uid in members if uid.endswith(("0", "5"))}
    rows = lookalike.lookalike_audience(spark, input_dir).collect()
    assert {row.uid for row in rows} == users - (members - holdout_members)
    assert {row.uid for row in rows if row.hidden} == holdout_members
    ranks = [
        row.user_rank for row in sorted(rows, key=lambda row: (-row.score, row.uid))
    ]
    assert ranks == list(range(1, len(rows) + 1))
    assert len(holdout_members) >= 50
    assert area_under_roc([(row.score, row.hidden) for row in rows]) >= 0.62


def test_lookalike_features_exclude_target_category(spark, shop):
    sku_categories = query_expected_columns(
        data_dir("sf0.01"), "sku_entries", "sku_id", "b1_name"
    )
    sku = next(
        sku for sku, category in sku_categories if category == lookalike.BEAUTY_CATEGORY
    )
    for uid in range(1, 11):
        shop.change("user_info", MIDNIGHT_MS, id=uid)
        if uid <= 5:
            shop.change(
                "order_info", MIDNIGHT_MS, id=uid, user_id=uid, create_time=MIDNIGHT_MS
            )
            shop.change("order_detail", MIDNIGHT_MS, id=uid, order_id=uid, sku_id=sku)
            shop.event(MIDNIGHT_MS, uid=uid, page={"item": sku, "item_type": "sku_id"})
    rows = lookalike.lookalike_audience(spark, shop.deliver()).collect()
    assert [row.uid for row in rows if row.hidden] == ["5"]
    assert len({row.score for row in rows}) == 1


def compute_segment_distances(input_dir, rows):
    """Return squared distances from each buyer's category shares to the segment and global centroids."""
    counts = defaultdict(Counter)
    for user_id, category in query_expected_columns(
        input_dir, "order_lines", "user_id", "b1_name"
    ):
        if user_id and category is not None:
            counts[user_id][category] += 1
    assert {row.user_id: row.line_count for row in rows} == {
        user_id: user_counts.total() for user_id, user_counts in counts.items()
    }
    categories = sorted(set().union(*counts.values()))
    shares = np.array(
        [
            [counts[row.user_id][name] / row.line_count for name in categories]
            for row in rows
        ]
    )
    assignments = np.array([row.segment for row in rows])
    assert len(np.unique(np.c_[shares, assignments], axis=0)) == len(
        np.unique(shares, axis=0)
    )
    centroids = np.array(
        [shares[assignments == segment].mean(axis=0) for segment in assignments]
    )
    return ((shares - centroids) ** 2).sum(axis=1), (
        (shares - shares.mean(axis=0)) ** 2
    ).sum(axis=1)


def test_segments_are_compact_and_deterministic(spark):
    input_dir = data_dir("sf0.1")
    rows = segments.shopper_segments(spark, input_dir).collect()
    segment_distances, global_distances = compute_segment_distances(input_dir, rows)
    assert [row.distance for row in rows] == pytest.approx(segment_distances)
    assert {row.segment for row in rows} == set(range(6))
    assert segment_distances.sum() <= 0.85 * global_distances.sum()
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    rerun_rows = segments.shopper_segments(other_session, input_dir).collect()
    assert {row[:3] for row in rerun_rows} == {row[:3] for row in rows}


def test_segments_handle_small_edge_case_dataset(spark, awkward_dir):
    rows = segments.shopper_segments(spark, awkward_dir).collect()
    assert [row.distance for row in rows] == pytest.approx(
        compute_segment_distances(awkward_dir, rows)[0]
    )


def test_segments_handle_high_cardinality_top_level_categories(spark, shop):
    ids = [str(i) for i in range(1500)]
    shop.set_table("base_category1", [(key, f"top {key}") for key in ids])
    for table in ("base_category2", "base_category3"):
        shop.set_table(table, [(key, key, key) for key in ids])
    shop.set_table("base_trademark", [("1", "brand")])
    shop.set_table("spu_info", [(key, "1", key, key) for key in ids])
    shop.set_table("sku_info", [(key, key, "1", key, key) for key in ids])
    for i in range(1500):
        shop.change("order_info", MIDNIGHT_MS, id=i, user_id=i % 60)
        shop.change("order_detail", MIDNIGHT_MS, id=i, order_id=i, sku_id=i)
    rows = segments.shopper_segments(spark, shop.deliver()).collect()
    assert len(rows) == 60
    assert [row.distance for row in rows] == pytest.approx(
        compute_segment_distances(shop.folder, rows)[0]
    )


def test_models_return_defaults_without_training_data(spark, shop):
    shop.change("user_info", MIDNIGHT_MS, id=1)
    input_dir = shop.deliver()
    (age_row,) = learned_tags.age_band_model(spark, input_dir).collect()
    assert (age_row.predicted_band, age_row.confidence) == (
        "18_24",
        pytest.approx(1 / 6, abs=1e-6),
    )
    assert learned_tags.gender_model(spark, input_dir).collect() == [
        ("1", None, False, 0.5, "F")
    ]
    assert lookalike.lookalike_audience(spark, input_dir).collect() == [
        ("1", False, 0.0, 1)
    ]
    assert segments.shopper_segments(spark, input_dir).collect() == []
