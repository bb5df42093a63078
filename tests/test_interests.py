"""Test keyword matching, interest decay and co-purchases against reference results."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random

from tagloom.functions.clock import HOUR_MS
from tagloom.plans.profiles import interests
from tagloom.plans.trade.baskets import find_top_copurchases
from tagloom.plans.traffic.keywords import match_keywords
from tagloom.sources.tables import InputTables
from tests.support import MIDNIGHT_MS, assert_same_rows, frame


def test_keyword_matches_are_leftmost_longest_and_non_overlapping(spark):
    keywords_df = frame(
        spark,
        [(keyword,) for keyword in ("ab", "abc", "cd", "d", "😀.")],
        "keyword string",
    )
    expected_matches = {
        "abcd": ["abc", "d"],
        "xcdabab": ["cd", "ab"],
        "😀\n😀.": ["😀."],
    }
    expected_matches["x" * 9000 + "d"] = ["d"]
    terms_df = frame(
        spark,
        [(term, term) for term in [*expected_matches, "AB😀x"]],
        "term_id string, term string",
    )
    assert_same_rows(match_keywords(terms_df, keywords_df), expected_matches.items())


def test_short_half_life_does_not_overflow(narrow, shop, job):
    shop.set_table("sku_info", [(key, key, None, None, None) for key in "12"])
    shop.set_table("spu_info", [(key, key, None, None) for key in "12"])
    shop.set_table("base_trademark", [("1", "old"), ("2", "new")])
    for sku, ts_ms in (
        ("1", 0),
        ("2", MIDNIGHT_MS),
        ("2", MIDNIGHT_MS),
        ("2", MIDNIGHT_MS + HOUR_MS),
    ):
        shop.event(ts_ms, uid=1, page={"item": sku, "item_type": "sku_id"})
    job.run(
        interests.start_browsing_interests,
        InputTables(narrow, shop.deliver()),
        half_life_ms=HOUR_MS,
    )
    interests_df = interests.read_browsing_interests(narrow, job.output)
    assert_same_rows(
        interests_df.select("label", "score", "share"),
        [("old", 0.0, 0.0), ("new", 1.5, 1.0)],
    )


def test_bulk_orders_are_fully_counted_without_pair_expansion(spark):
    rng = Random(0)
    basket_sizes = [40, 40, 25, *(rng.randint(1, 5) for _ in range(30))]
    baskets = [
        rng.sample([str(sku) for sku in range(60)], size) for size in basket_sizes
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected_rows = []
    for sku in {sku for sku, _ in pair_counts}:
        top_copurchases = sorted(
            (-count, other_sku)
            for (base_sku, other_sku), count in pair_counts.items()
            if base_sku == sku
        )[:3]
        expected_rows += [
            (sku, other_sku, rank, -neg_count)
            for rank, (neg_count, other_sku) in enumerate(top_copurchases, 1)
        ]
    order_lines = [
        (str(order_id), sku)
        for order_id, basket in enumerate(baskets)
        for sku in basket * 2
    ]
    result_df = find_top_copurchases(
        frame(spark, order_lines, "order_id string, sku_id string"), 3, bulk_size=10
    )
    assert_same_rows(result_df.drop("confidence", "lift"), expected_rows)
