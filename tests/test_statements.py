"""Compare each query's result with its reference SQL statement, where one exists."""

from __future__ import annotations

import pytest

from tagloom.plans import discover_queries
from tagloom.plans.statements import has_statement
from tests.support import assert_same_rows, data_dir, expected

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


def _make_result_loader(spark, input_dir):
    return lambda name: (
        QUERIES[name](spark, input_dir).toArrow(),
        expected(input_dir, name),
    )


@pytest.fixture(scope="module")
def on_given_tables(spark, side_by_side):
    return side_by_side(
        test_on_the_given_tables, _make_result_loader(spark, data_dir("sf0.01"))
    )


@pytest.fixture(scope="module")
def on_awkward_rows(cramped, awkward_dir, side_by_side):
    return side_by_side(
        test_on_awkward_rows_with_hot_keys, _make_result_loader(cramped, awkward_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_on_the_given_tables(on_given_tables, name):
    actual_table, expected_table = on_given_tables[name].result()
    assert expected_table.num_rows > 0
    assert_same_rows(actual_table, expected_table)


@pytest.mark.parametrize("name", QUERIES)
def test_on_awkward_rows_with_hot_keys(on_awkward_rows, name):
    actual_table, expected_table = on_awkward_rows[name].result()
    assert expected_table.num_rows > 0
    assert_same_rows(actual_table, expected_table)
