"""Audit how quality filters overlap and how their order affects the removals attributed to each.

In a filter chain, the first filter is credited with every document that later filters would also
have removed. This module evaluates all filters once per document, counts documents by the set of
filters they fail, and simulates every filter order from those aggregated counts alone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)

from tagloom.llm.frames import (
    make_batched_udf,
    materialize,
    with_struct_fields,
    left_join_as_struct,
)
from tagloom.llm.transducer import BLOCK_BYTES, METRIC_NAMES, TextMetricsCounter

SYMBOLS = "#$%&*|"
# Six filters already have 720 permutations.
MAX_FILTERS = 6
ORDER_SEPARATOR = ">"


def with_text_metrics(
    docs: DataFrame, text_column: str = "text", symbols: str = SYMBOLS
) -> DataFrame:
    """Add ``n_words``, ``n_distinct_words``, ``n_capitals``, ``n_code_points`` and ``n_symbols``.

    Words are delimited by ASCII whitespace and are case-sensitive; capitals are A-Z. Null text is
    treated as empty, texts are never truncated, and invalid UTF-8 counts as U+FFFD. Metrics are
    computed per row. Existing columns with these names are overwritten; others are preserved.
    """
    counter = TextMetricsCounter(symbols)
    schema = ", ".join(f"{name} long" for name in METRIC_NAMES)
    metrics_udf = make_batched_udf(
        docs.sparkSession, lambda: counter, schema, BLOCK_BYTES
    )
    return with_struct_fields(docs, metrics_udf(make_valid_utf8(text_column)))


def evaluate_quality_filters(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str | None = None,
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_capital_percent: int = 3,
    symbols: str = SYMBOLS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``part``, text metrics and five filter failure flags.

    The flags are ``too_short``, ``repetitive``, ``shouting``, ``has_symbols`` and ``is_copy``.
    A document is a duplicate (``is_copy``) if its text has the same SHA-256 as a document with a
    smaller ID in any part. Rows that tie on the smallest ID all pass, and a row with a null ID is
    never flagged as a duplicate and never causes another to be. A null text or part is treated as
    empty. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    part = col(part_column).cast("string") if part_column else lit("")
    projected = docs.select(id_column, part, text_column).toDF("doc_id", "part", "text")
    with_metrics = with_text_metrics(
        projected.fillna("", ["part", "text"]), symbols=symbols
    )
    hashed = materialize(
        with_metrics.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    )
    id_ranges = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined, id_range_column = left_join_as_struct(
        hashed, materialize(id_ranges.filter("first < last")), digest=col("digest")
    )
    failure_flags = {
        "too_short": col("n_words") < min_words,
        "repetitive": 100 * col("n_distinct_words")
        < min_distinct_percent * col("n_words"),
        "shouting": 100 * col("n_capitals")
        > max_capital_percent * col("n_code_points"),
        "has_symbols": col("n_symbols") > 0,
        "is_copy": (col("doc_id") > col(id_range_column)["first"]).eqNullSafe(True),
    }
    return joined.withColumns(failure_flags).drop("digest", id_range_column)


def _build_filter_steps(filter_names: Sequence[str]) -> Column:
    """Return every step of every order, with bitmasks for its ``own`` filter and the ``earlier`` ones."""
    steps = []
    separator = "" if all(len(name) == 1 for name in filter_names) else ORDER_SEPARATOR
    for order in permutations(filter_names):
        order_label = separator.join(order)
        bits = [1 << filter_names.index(name) for name in order]
        steps += [
            {
                "filter_order": order_label,
                "step": i + 1,
                "own": bit,
                "earlier": sum(bits[:i]),
            }
            for i, bit in enumerate(bits)
        ]
    schema = "array<struct<filter_order string, step int, own int, earlier int>>"
    return from_json(lit(json.dumps(steps)), schema)


def audit_filter_orders(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | str = "part",
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return row counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each filter name to its failure condition. An order is labelled by joining the
    names: ``BA`` if all are single characters, otherwise with a separator, as in ``short>copy``.

    The counts are ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (fail this filter but were removed earlier) and ``unique_fails`` (fail only this
    filter). Each entry in ``losses`` adds a count of the removed rows that match its condition.
    ``shapley`` is the number of rows the step's filter removes, summed over all orders, which
    equals its Shapley value times the number of orders.

    A null condition is treated as false, and a null part forms its own group. Duplicate rows are
    counted separately, other columns are ignored regardless of name, and empty input produces
    empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    if any(ORDER_SEPARATOR in name for name in filters):
        raise ValueError(f"a filter's name cannot hold {ORDER_SEPARATOR}")
    losses = losses or {}
    failure_bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    counts_by_mask = df.groupBy(part, sum(failure_bits, lit(0))).agg(
        array(count("*"), *map(count_if, losses.values()))
    )
    steps = counts_by_mask.toDF("part", "failed", "counts").select(
        "*", inline(_build_filter_steps(list(filters)))
    )

    def sum_if(name: str, condition: str, value: str = "counts[0]") -> Column:
        return expr(f"sum(IF({condition}, {value}, 0))").alias(name)

    is_removed_sql = "failed & (earlier | own) = own"
    # Among the filters that a row fails, each runs first in an equal share of the orders.
    shapley_sql = (
        f"counts[0] * ({math.factorial(len(filters))} div bit_count(failed | own))"
    )
    return steps.groupBy("part", "filter_order", "step").agg(
        sum_if("kept", "failed & (earlier | own) = 0"),
        sum_if("removed", is_removed_sql),
        sum_if("redundant", "failed & own != 0 AND failed & earlier != 0"),
        sum_if("unique_fails", "failed = own"),
        *(
            sum_if(name, is_removed_sql, f"counts[{i}]")
            for i, name in enumerate(losses, 1)
        ),
        sum_if("shapley", "failed & own != 0", shapley_sql),
    )
