"""Test column expressions against plain Python reference results and boundary values."""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tagloom.functions import clock, demographics, purchases, raw_json, scores, values
from tagloom.functions.strict_json import with_json_object, with_json_string_fields
from tagloom.operators.scorecard import Scorecard
from tagloom.sources.tables import InputTables
from tests.support import assert_same_rows, data_dir, frame

EPOCH = datetime(1970, 1, 1)


def apply_column_function(spark, function, inputs, data_type):
    df = frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_maps(spark, function, data_type, cases):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def ms(text):
    return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)


@pytest.mark.parametrize(
    "as_of", [date(2025, 2, 28), date(2025, 3, 1), date(2024, 2, 29)]
)
def test_age_for_every_birth_date_in_leap_year(spark, as_of):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    ages = {
        day: as_of.year - 2000 - ((as_of.month, as_of.day) < (day.month, day.day))
        for day in days
    }
    assert_maps(spark, lambda day: demographics.age(day, as_of), "date", ages)


def test_age_truncates_toward_zero_for_future_birth_dates(spark):
    cases = {
        date(2026, 5, 11): 0,
        date(2026, 5, 12): -1,
        date(2027, 5, 11): -1,
        None: None,
    }
    assert_maps(spark, demographics.age, "date", cases)


def test_age_band_changes_on_birthday(spark):
    cases = {
        date(2007, 5, 13): None,
        date(2007, 5, 12): "18_24",
        date(2000, 5, 13): "18_24",
        date(2000, 5, 12): "25_29",
        date(1975, 5, 13): "40_49",
        date(1900, 1, 1): "50",
        None: None,
    }
    assert_maps(spark, demographics.declared_band, "date", cases)


def test_demographic_labels_for_known_birth_dates(spark):
    def build_labels(birth_date):
        label_fns = (
            demographics.age,
            demographics.birth_decade,
            demographics.zodiac_sign,
        )
        return struct(*(label_fn(birth_date) for label_fn in label_fns))

    cases = {
        date(1979, 7, 6): (45, 1970, "巨蟹座"),
        date(2005, 8, 12): (19, 2000, "狮子座"),
        date(1997, 9, 6): (27, 1990, "处女座"),
        None: (None, None, None),
    }
    assert_maps(spark, build_labels, "date", cases)


def test_zodiac_signs_change_on_exactly_twelve_days(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    signs = apply_column_function(spark, demographics.zodiac_sign, days, "date")
    boundaries = [
        f"{day:%m-%d}" for i, day in enumerate(days) if signs[i] != signs[i - 1]
    ]
    assert " ".join(boundaries) == (
        "01-20 02-19 03-21 04-20 05-21 06-22 07-23 08-23 09-23 10-24 11-23 12-22"
    )
    assert len(set(signs)) == 12


def test_time_slot_for_every_hour(spark):
    hours_per_slot = {
        "凌晨": 6,
        "早晨": 3,
        "上午": 3,
        "中午": 2,
        "下午": 4,
        "晚上": 4,
        "夜间": 2,
    }
    slots = [slot for slot, hours in hours_per_slot.items() for _ in range(hours)]
    cases = {
        hour * clock.HOUR_MS + offset_ms: slot
        for hour, slot in enumerate(slots)
        for offset_ms in (0, clock.HOUR_MS - 1)
    }
    assert_maps(spark, purchases.time_slot, "bigint", {**cases, None: None})


def test_order_and_line_price_bands_differ_at_boundaries(spark):
    low = purchases.LOW_PRICE
    mid = purchases.MID_PRICE
    high = purchases.HIGH_PRICE
    raw_amounts = ("-1", "0", "999.99", "1000", "1000.01", "3999.99", "4000", "4000.01")
    amounts = [*map(Decimal, raw_amounts), None]
    order_bands = apply_column_function(
        spark, purchases.price_band, amounts, values.MONEY_TYPE
    )
    line_bands = apply_column_function(
        spark, purchases.line_price_band, amounts, values.MONEY_TYPE
    )
    assert order_bands == [low, low, low, mid, mid, mid, high, high, None]
    assert line_bands == [high, low, low, low, mid, mid, mid, high, low]


def test_clock_text_ignores_session_timezone_dst_gap(spark):
    dst_gap_ms = ms("2025-03-09 02:30:00.999")
    assert_maps(
        spark,
        clock.clock_text,
        "bigint",
        {dst_gap_ms: "2025-03-09 02:30:00", None: None},
    )
    custom_format_cases = {dst_gap_ms: "09.03.25 02h30", None: None}
    assert_maps(
        spark,
        lambda x: clock.clock_text(x, "dd.MM.yy HH'h'mm"),
        "bigint",
        custom_format_cases,
    )


def test_local_date_rolls_over_at_1600_utc(spark):
    cases = {
        ms("2025-04-19 15:59:59.999"): "20250419",
        ms("2025-04-19 16:00"): "20250420",
    }
    assert_maps(
        spark,
        lambda x: clock.date_partition_key(clock.epoch_to_local_date(x)),
        "bigint",
        cases,
    )


def test_parse_clock_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2025-03-09 02:30:00", "2024-02-29", "1500-01-01 23:59:59", "9999-12-31"]
    invalid = [
        *(
            "",
            " 2025-01-01",
            "2025-01-01\n",
            "2025-1-1",
            "2025/01/01",
            "２０２５-01-01",
            None,
        ),
        *(
            "2025-02-29",
            "2025-13-01",
            "0000-01-01",
            "2025-01-01 24:00:00",
            "2025-01-01 00:00:60",
        ),
        *("2025-01-01T00:00:00", "2025-01-01 00:00", "2025-01-01 00:00:00.5"),
    ]
    cases = {text: ms(text) for text in valid} | dict.fromkeys(invalid)
    assert_maps(spark, clock.parse_clock, "string", cases)


def test_invalid_numbers_parse_to_null(spark):
    timestamps = {
        "0": 0,
        str(10**13): 10**13,
        str(10**13 + 1): None,
        "-1": None,
        "1.5": None,
        "": None,
    }
    assert_maps(spark, values.epoch_ms, "string", timestamps)
    amounts = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1e14": None,
        "1,5": None,
    }
    assert_maps(spark, values.money, "string", amounts)
    measurements = {"1.75": 1.75} | dict.fromkeys(
        ["0", "-2", "NaN", "Infinity", "1e999", "170d"]
    )
    assert_maps(spark, values.positive_number, "string", measurements)


def test_parses_only_a_single_strict_json_object(spark):
    # Intentionally invalid inputs.
    invalid = [
        "",
        "null",
        "7",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
    ]
    non_strict = [
        '{"a":1},{"a":2}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
        None,
    ]
    non_strict += ['{"a":1},null]junk', '{"a":1},{}]', '{"a":1},{"end_":""}]']
    df = frame(
        spark,
        [(text,) for text in [*invalid, *non_strict, ' {"a":1}\n']],
        "text string",
    )
    parsed_df = with_json_object(df, "object", col("text"), "a string")
    assert [row.text for row in parsed_df.filter("object IS NOT NULL").collect()] == [
        ' {"a":1}\n'
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    df = frame(
        spark, [('{"s":"text","l":{"x":[1]},"m":[1,{"x":2}],"a":7}',)], "text string"
    )
    schema = "s struct<x string>, l array<string>, m array<struct<x string>>, a string"
    parsed_df = with_json_object(df, "object", col("text"), schema)
    assert parsed_df.first().object == (None, None, None, "7")


@pytest.mark.parametrize("fields", [None, ["a", "b", "note"]])
def test_preserves_number_formatting(spark, fields):
    numbers = [
        "45.90",
        "45.9",
        "12345678.9",
        "99999999999999.99",
        "1e3",
        "-0.0001",
        "7",
    ]
    note = r"x\":1.50,"
    payloads = [
        f'{{"note":"{note}","a":{number}, "b" : {number}}}' for number in numbers
    ]
    df = frame(spark, [(text,) for text in payloads], "text string")
    parsed_df = with_json_string_fields(df, "row", col("text"), fields)
    expected_rows = [(number, number, 'x":1.50,') for number in numbers]
    assert parsed_df.select("row.a", "row.b", "row.note").collect() == expected_rows


def test_preserves_nested_number_formatting(spark):
    numbers = ["2.10", "2.1", "1E2", "-0", "7"]
    df = frame(
        spark, [(f'{{"common":{{"vc": {n}}}}}',) for n in numbers], "text string"
    )
    parsed_df = with_json_object(df, "event", col("text"), "common struct<vc string>")
    assert [row.event.common.vc for row in parsed_df.collect()] == numbers


@pytest.fixture(params=[1000, 3], ids=["inlined", "joined"])
def scorecard(request, spark):
    return Scorecard.load(
        InputTables(spark, data_dir("sf0.001")).read("score_weight"), request.param
    )


def test_scores_known_unknown_and_blank_labels(spark, scorecard):
    def score_labels(factor, *labels):
        df = frame(spark, enumerate(labels), "place int, label string")
        scored_rows = scorecard.score(df, x=(factor, col("label"))).collect()
        return [tuple(row[2:]) for row in sorted(scored_rows)]

    nulls, zeros = (None,) * 6, (0.0,) * 6
    assert score_labels("device", "iOS", "Web") == [
        (0.07, 0.06, 0.05, 0.04, 0.03, 0.02),
        nulls,
    ]
    assert score_labels("price", purchases.HIGH_PRICE) == [
        (0.015, 0.03, 0.045, 0.06, 0.075, 0.09)
    ]
    assert score_labels("brand", "other") == [(0.02, 0.04, 0.06, 0.08, 0.1, 0.12)]
    assert score_labels("brand", "", None) == [nulls] * 2
    assert score_labels("search", "other", "", None) == [zeros] * 3


def test_selects_youngest_top_scoring_band_for_all_weight_combinations(spark):
    factors = ("device", "search", "time", "price", "brand", "category")
    vectors = {factor: set() for factor in factors}
    for row in pq.read_table(f"{data_dir('sf0.001')}/score_weight.parquet").to_pylist():
        if row["factor"] in vectors:
            weights = (row[name] for name in scores.band_columns("w"))
            vectors[row["factor"]].add(
                tuple(weight * row["rate"] for weight in weights)
            )
    rows, tie_count = [], 0
    for combination in itertools.product(*vectors.values()):
        totals = [sum(points) for points in zip(*combination, strict=True)]
        tie_count += totals.count(max(totals)) > 1
        expected_band = demographics.AGE_BANDS[totals.index(max(totals))]
        rows.append(
            (
                expected_band,
                *(points / 1000 for vector in combination for points in vector),
            )
        )
    scores_df = frame(spark, rows, f"best string, {scores.band_schema(*factors)}")
    points_df = scores_df.withColumn("points", scores.to_points(*factors))
    assert tie_count > 100
    assert (
        points_df.filter(~scores.top_age_band("points").eqNullSafe(col("best"))).count()
        == 0
    )


NESTED_JSON = [
    '{"x": 45.90}',
    "[2.50,\n 1e3]",
    r'{"a": ["]\"\u0061"]}',
    "[ " * 40 + "1.0" + "]" * 40,
]


@pytest.mark.parametrize("fields", [None, ["a", "b", "c"]])
def test_preserves_raw_nested_json_in_row_fields(spark, fields):
    rows = [
        (rf'{{"c": "\":[1.50]", "a" : {value}, "b": 1.50}}',) for value in NESTED_JSON
    ]
    parsed_df = with_json_string_fields(
        frame(spark, rows, "text string"), "row", col("text"), fields
    )
    expected_rows = [(value, "1.50", '":[1.50]') for value in NESTED_JSON]
    assert_same_rows(parsed_df.select("row.a", "row.b", "row.c"), expected_rows)


def test_preserves_raw_nested_json_in_event_fields(spark):
    raw_values = [*NESTED_JSON, '"[text]"', "[1 2]"]
    rows = [
        (f'{{"common": {{"vc": {value}}}, "list": [{{"item": {value}}}]}}',)
        for value in raw_values
    ]
    schema = "common struct<vc string>, list array<struct<item string>>"
    parsed_df = with_json_object(
        frame(spark, rows, "text string"), "event", col("text"), schema
    )
    expected_rows = [(value, value) for value in [*NESTED_JSON, "[text]", None]]
    assert_same_rows(
        parsed_df.selectExpr("event.common.vc", "event.list[0].item"), expected_rows
    )


def with_evaluation_limit(text, max_evaluations):
    """Return ``text`` as a column that fails the query if any one use exceeds ``max_evaluations``."""
    limit_exceeded = monotonically_increasing_id() >= max_evaluations
    return when(limit_exceeded, raise_error("the text was read too often")).otherwise(
        lit(text)
    )


def test_member_update_parses_json_object_once(spark):
    template = '{"a":1,' + "".join(f'"k{i}":0,' for i in range(40)) + '"a":%d}'
    updated_members = raw_json.update_member_value(
        raw_json.parse_members(with_evaluation_limit(template % 2, 5)),
        "a",
        lambda _: lit("3"),
    )
    result_df = spark.range(1, numPartitions=1).select(
        raw_json.build_json_object(raw_json.drop_members(updated_members))
    )
    assert_same_rows(result_df, [(template % 3,)])


def test_does_not_rescan_json_for_missing_fields(spark):
    fields = ["price", *(f"absent{i}" for i in range(40))]
    json_col = with_evaluation_limit('{"price":45.90}', 10)
    parsed_df = with_json_string_fields(
        spark.range(1, numPartitions=1), "row", json_col, fields
    )
    assert_same_rows(parsed_df.select("row.*"), [("45.90", *[None] * 40)])
