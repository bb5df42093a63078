"""Small corpora and brute-force reference helpers. All test texts, chats and keys are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "_work0",
    "_work1",
    "digest",
    "node",
    "key",
    "weight",
    "rank",
    "first",
    "lane",
    "a.b",
)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS``, with the column's name as its value."""
    return rows.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows: Iterable[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def random_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_near_duplicate(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1), 10**6
        )
    return words


def reference_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()
