"""Test operators against brute-force results, with and without skew, and check their physical plans."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id, struct

from tagloom.operators import dedupe, graph, joins, ranking, running, time_joins
from tagloom.operators.running import WindowFrame
from tagloom.operators.sketches import BloomFilter, FrequentItems
from tagloom.operators.time_joins import RangeJoinSpec
from tests.support import assert_same_rows, frame, settings


def make_skewed_rows(seed, count):
    """Generate (key, id, time) rows, about half of which share one hot key."""
    rng = Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "", None]
    rows = [(rng.choice(keys), i, rng.randint(-15, 25)) for i in range(count)]
    return [*rows, (f"only in {seed}", count, 0)]


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(any_session, keys):
    rows = [
        (key, i, None if t % 7 == 0 else t) for key, i, t in make_skewed_rows(1, 80)
    ]
    expected_rows = []
    for key, i, t in rows:
        group = [(j, v) for k, j, v in rows if (k == key or not keys) and v is not None]
        prefix = [v for j, v in group if j <= i]
        max_before = max((v for j, v in group if j < i), default=None)
        min_after = min((v for j, v in group if j > i), default=None)
        expected_rows.append(
            (key, i, t, sum(prefix) if prefix else None, max_before, min_after)
        )
    result_df = running.with_running_aggregates(
        frame(any_session, rows, "key string, id int, t bigint"),
        keys,
        ["id"],
        total=running.running_sum("t"),
        before=running.running_max("t", WindowFrame.BEFORE),
        after=running.running_min("t", WindowFrame.AFTER),
    )
    assert_same_rows(result_df, expected_rows)


def test_row_number_splits_hot_key_across_partitions(cramped):
    df = cramped.range(5000).withColumn("key", lit("hot"))
    ranked_df = running.with_row_number(df, ["key"], ["id"], "rank").filter(
        "rank = id + 1"
    )
    assert ranked_df.count() == 5000
    assert largest_partition_fraction(ranked_df) < 0.5


def test_row_number_handles_hot_keys_exceeding_broadcast_limit(cramped, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    df = cramped.range(100).selectExpr("id", "id % 10 AS key")
    assert joins.find_skewed_keys(df, ["key"]).count() == 10
    ranked_df = running.with_row_number(df, ["key"], ["id"], "rank")
    assert_same_rows(ranked_df, [(i, i % 10, i // 10 + 1) for i in range(100)])


def test_drop_stale_records_keeps_each_new_maximum(any_session):
    rows = [("k", seq, time) for seq, time in enumerate([5, 3, 5, 9, 9, 4, 10])]
    result_df = dedupe.drop_stale_records(
        frame(any_session, rows, "k string, s int, t int"), ["k"], ["s"], "t"
    )
    assert_same_rows(result_df, [("k", 0, 5), ("k", 3, 9), ("k", 6, 10)])


@pytest.mark.parametrize("order", [["s"], ["t", "s"]])
def test_first_and_last_per_key_preserve_nulls(spark, order):
    rows = [(None, 1, 1, None), (None, 1, 2, "b"), ("k", 1, 3, "c"), ("k", 2, 4, None)]
    df = frame(spark, rows, "k string, t int, s int, v string")
    assert_same_rows(dedupe.get_first_per_key(df, ["k"], order), [rows[0], rows[2]])
    assert_same_rows(dedupe.get_last_per_key(df, ["k"], order), [rows[1], rows[3]])


@pytest.mark.parametrize(
    "join",
    [time_joins.interval_join, time_joins.fan_out_join, time_joins.broadcast_join],
)
@pytest.mark.parametrize("bounds", [(-3, 3), (0, 0), (-2, 9), (4, 6)])
def test_time_range_joins(cramped, join, bounds):
    left = make_skewed_rows(2, 60)
    right = make_skewed_rows(3, 60)
    expected_rows = [
        (key, i, t, j, u)
        for (key, i, t), (right_key, j, u) in itertools.product(left, right)
        if key is not None and key == right_key and bounds[0] <= u - t <= bounds[1]
    ]
    input_dfs = (
        frame(cramped, left, "key string, i int, t bigint"),
        frame(cramped, right, "key string, j int, u bigint"),
    )
    assert_same_rows(
        join(*input_dfs, RangeJoinSpec("key", "t", "u", *bounds)), expected_rows
    )


@pytest.mark.parametrize("bounds", [(-3, 3), (0, 0), (4, 9)])
def test_range_sums(cramped, bounds):
    left = make_skewed_rows(2, 60)
    right = make_skewed_rows(3, 60)

    def sum_matches(key, t):
        values = (
            j
            for right_key, j, u in right
            if right_key == key and bounds[0] <= u - t <= bounds[1]
        )
        return 0 if key is None else sum(values)

    result_df = time_joins.sum_over_range(
        frame(cramped, left, "key string, i int, t bigint"),
        frame(cramped, right, "key string, j int, u bigint"),
        RangeJoinSpec("key", "t", "u", *bounds),
        ["j"],
    )
    assert_same_rows(
        result_df, [(key, i, t, sum_matches(key, t)) for key, i, t in left]
    )


def test_fan_out_join_splits_same_key_and_timestamp_across_partitions(cramped):
    left_df = frame(
        cramped, [("hot", i, 0) for i in range(30)], "key string, i int, t bigint"
    )
    right_df = frame(
        cramped, [("hot", j, 0) for j in range(900)], "key string, j int, u bigint"
    )
    joined_df = time_joins.fan_out_join(
        left_df, right_df, RangeJoinSpec.within("key", "t", "u", 5)
    )
    assert joined_df.count() == 27_000
    assert largest_partition_fraction(joined_df) < 0.5


def test_only_small_sides_with_low_fan_out_are_broadcastable(spark):
    def make_side(num_rows, key="string(id)", u="0L", note="''"):
        right_df = spark.range(num_rows).selectExpr(
            f"{key} AS key", f"{u} AS u", f"{note} AS note"
        )
        return right_df, RangeJoinSpec.within("key", "t", "u", 5)

    broadcastable = {
        "empty": make_side(0),
        "many keys": make_side(5000),
        "a hundred partners": make_side(100, key="'hot'"),
        "one key over a long time": make_side(5000, key="'hot'", u="id * 100"),
        "null keys": make_side(5000, key="string(NULL)"),
    }
    non_broadcastable = {
        "more partners": make_side(101, key="'hot'"),
        "many rows": make_side(200_000),
        "wide rows": make_side(10, note="repeat('x', 1000000)"),
    }
    assert time_joins.find_broadcastable_sides(
        broadcastable | non_broadcastable
    ) == set(broadcastable)


def test_broadcast_join_does_not_shuffle_hot_key(cramped):
    left_df = cramped.range(4000, numPartitions=4).selectExpr(
        "string(id div 4000) AS key", "id AS t"
    )
    right_df = frame(cramped, [("0", 0), ("0", 1)], "key string, u bigint")
    joined_df = time_joins.broadcast_join(
        left_df, right_df, RangeJoinSpec.within("key", "t", "u", 5000)
    )
    assert joined_df.count() == 8000
    assert largest_partition_fraction(joined_df) == 0.25


def test_range_join_spec_rejects_empty_time_range():
    with pytest.raises(ValueError, match="empty time range"):
        RangeJoinSpec("key", "t", "u", 1, 0)


@pytest.mark.parametrize("ties_are_earlier", [True, False])
def test_asof_join(any_session, ties_are_earlier):
    left = [*make_skewed_rows(4, 40), ("hot", 99, None)]
    right = make_skewed_rows(5, 25)
    expected_rows = []
    for key, i, t in left:
        times = [
            u for right_key, _, u in right if right_key == key and None not in (key, t)
        ]
        earlier = [u for u in times if u < t + ties_are_earlier]
        later = set(times).difference(earlier)
        expected_rows.append(
            (key, i, t, max(earlier, default=None), min(later, default=None))
        )
    result_df = time_joins.asof_join(
        frame(any_session, left, "key string, i int, t bigint"),
        frame(any_session, right, "key string, j int, t bigint").selectExpr(
            "*", "t b", "t a"
        ),
        "key",
        "t",
        latest=["b"],
        earliest=["a"],
        ties_are_earlier=ties_are_earlier,
    )
    assert_same_rows(result_df, expected_rows)


def test_asof_join_splits_duplicate_rows_across_partitions(cramped):
    duplicates_df = frame(cramped, [("hot", 5)] * 2000, "key string, t bigint")
    right_df = frame(cramped, [("hot", 4, 1)], "key string, t bigint, found int")
    joined_df = time_joins.asof_join(
        duplicates_df, right_df, "key", "t", latest=["found"]
    ).filter("found = 1")
    assert joined_df.count() == 2000
    assert largest_partition_fraction(joined_df) < 0.5


def test_null_keys_match_in_semi_and_anti_joins_but_not_lookups(cramped):
    df = frame(
        cramped,
        [(key, i) for i in range(6) for key in ("k", None)],
        "key string, i int",
    )
    lookup_df = frame(
        cramped, [("k", "found"), (None, "null")], "key string, value string"
    )
    expected_rows = [(key, i, "found" if key else None) for key, i in df.collect()]
    assert_same_rows(joins.lookup(df, lookup_df, "key"), expected_rows)
    skewed_keys_df = joins.find_skewed_keys(df, ["key"])
    assert_same_rows(
        joins.salted_lookup(df, lookup_df, "key", skewed_keys_df, "i"), expected_rows
    )
    assert joins.semi_join(df, lookup_df, ["key"]).count() == 12
    assert joins.anti_join(df, lookup_df, ["key"]).count() == 0


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.lookup(spark.range(1), frame(spark, [(0,)], "id int"), "id")


def test_aqe_skew_join_applies_to_lookup_of_aggregated_table(cramped):
    facts_df = cramped.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = (
        cramped.range(1000)
        .groupBy(expr("id % 500 AS key"))
        .agg(F.max("id").alias("value"))
    )
    small_thresholds = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(cramped, small_thresholds):
        aggregated_df = (
            joins.lookup(facts_df, lookup_df, "key").groupBy("key").sum("id", "value")
        )
        assert "skew=true" in get_executed_plan(aggregated_df.agg(F.max(struct("*"))))


def test_top_k_is_applied_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_k(df, ["key"], [desc("id")], 2, "rank")
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert ", 2, Partial" in get_executed_plan(top_df)


def test_exact_medians(any_session):
    groups = {
        "odd": [3, 1, 2],
        "even": [1, 2, 4, 9],
        "runs": [1, 1, 1, 5],
        None: range(12),
    }
    rows = [(key, float(value)) for key, group in groups.items() for value in group]
    df = frame(
        any_session, [*rows, ("odd", None), ("none", None)], "key string, v double"
    )
    expected_rows = [
        (key, float(statistics.median(group))) for key, group in groups.items()
    ]
    assert_same_rows(ranking.exact_medians(df, ["key"], "v"), expected_rows)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(6).sample(range(100, 400), 300)
    star = [(50, leaf) for leaf in range(40, 70)]
    edges = [*itertools.pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected_rows = [
        (node, min(nodes))
        for nodes in (chain, range(40, 70), [1, 2, 3])
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        graph.find_connected_components(frame(spark, edges, "a int, b int")),
        expected_rows,
    )


def test_labels_propagate_from_nearest_source(spark):
    chain = [(node, hub) for node in range(7) for hub in (node, node + 1)]
    edges_df = frame(spark, [*chain, (20, 20), (21, 20)], "node int, hub int")
    sources_df = frame(
        spark, [(0, "old"), (6, "new"), (99, "unlinked")], "node int, label string"
    )
    from_start = [(node, node, "old") for node in range(3)]
    from_end = [(node, 6 - node, "new") for node in range(3, 7)]
    unreachable = [(20, None, None), (21, None, None)]
    assert_same_rows(
        graph.propagate_labels(edges_df, sources_df),
        from_start + from_end + unreachable,
    )


@pytest.mark.parametrize("loss_rate", [0.05, 0.001])
def test_full_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, loss_rate
):
    capacity = 200_000
    bloom = BloomFilter(["id"], capacity, loss_rate)
    partial_filters = (bloom.build(spark.range(start, capacity, 2)) for start in (0, 1))
    filter_df = bloom.merge(joins.stack(*partial_filters))
    assert filter_df.count() <= bloom.blocks
    assert bloom.unseen(spark.range(capacity), filter_df).count() == 0
    assert bloom.unseen(
        spark.range(capacity, 2 * capacity), filter_df
    ).count() >= capacity * (1 - loss_rate)


def test_merged_frequent_item_summaries_stay_within_error_bound(spark):
    rng = Random(7)
    items = [str(int(rng.paretovariate(0.4))) for _ in range(6000)]
    sketch = FrequentItems("item", capacity=24)
    input_dfs = [
        frame(spark, [(item,) for item in items[i::3]], "item string") for i in range(3)
    ]
    summary_df = sketch.merge(joins.stack(*map(sketch.build, input_dfs)))
    counts = dict(summary_df.collect())
    assert counts.pop(None) == 6000
    assert len(counts) <= 24 < len(set(items))
    assert all(
        0 <= exact_count - counts.get(item, 0) <= 240
        for item, exact_count in Counter(items).items()
    )
    frequent_items = {row.item for row in sketch.frequent(summary_df, 0.06).collect()}
    assert frequent_items >= {
        item for item, exact_count in Counter(items).items() if exact_count >= 360
    }


def test_running_aggregate_is_distributed_without_materializing_input(
    cramped, tmp_path
):
    rows = [
        (None if seq < 100 else seq // 1500, seq, seq * 7 % 3001) for seq in range(3000)
    ]
    frame(cramped, rows[::-1], "day int, seq int, time int").write.parquet(
        f"{tmp_path}/rows"
    )
    input_df = cramped.read.parquet(f"{tmp_path}/rows")
    result_df = running.with_running_aggregates(
        input_df, [], ["day", "seq"], clock=running.running_max("time")
    )
    chunk_total_files = set(result_df.inputFiles()).difference(input_df.inputFiles())
    assert cramped.read.parquet(*chunk_total_files).count() == 5
    max_times = itertools.accumulate((time for *_, time in rows), max)
    assert_same_rows(
        result_df,
        [(*row, max_time) for row, max_time in zip(rows, max_times, strict=True)],
    )
    partitions = (
        result_df.groupBy(spark_partition_id())
        .agg(F.count("clock").alias("rows"))
        .collect()
    )
    assert (
        len(partitions) == 5 and max(partition.rows for partition in partitions) < 800
    )
