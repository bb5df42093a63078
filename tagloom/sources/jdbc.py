"""Range-partitioned JDBC reads of catalogue tables from the shop database."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tagloom.sources.tables import SCHEMAS

ROWS_PER_SPLIT = 500_000
MAX_SPLITS = 32

# Strings that can be single-quoted without escaping in any SQL dialect.
_SAFE_LITERAL_PATTERN = re.compile(r"[\w .:@/+=-]*")


def cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's columns to match its declared schema; numeric ids become strings."""
    schema = StructType.fromDDL(SCHEMAS[name])
    typed_df = df.select(
        *(col(schema_field.name).cast(schema_field.dataType) for schema_field in schema)
    )
    return typed_df.toDF(*schema.names)


def _to_sql_literal(key: object) -> str | None:
    if isinstance(key, int | Decimal):
        return f"{Decimal(key):f}"
    return f"'{key}'" if _SAFE_LITERAL_PATTERN.fullmatch(str(key)) else None


def build_range_predicates(column: str, bounds: Sequence[object]) -> list[str]:
    """Build predicates from ascending ``bounds`` so that every key, including null, matches exactly one.

    The first and last ranges are unbounded, so keys inserted after planning are not missed. Bounds
    that would need escaping are skipped, which only merges the two adjacent ranges.
    """
    literals = list(dict.fromkeys(filter(None, map(_to_sql_literal, bounds))))
    if not literals:
        return ["1 = 1"]
    inner_predicates = (
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(literals)
    )
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


def plan_splits(
    run_query: Callable[[str], DataFrame],
    table: str,
    column: str,
    rows_per_split: int = ROWS_PER_SPLIT,
    max_splits: int = MAX_SPLITS,
) -> list[str]:
    """Return range predicates for splits of similar size. ``run_query`` runs SQL in the database.

    Dense integer keys are split evenly between their minimum and maximum. For strings or sparse
    numbers, the database computes quantiles in one index scan, using its own sort order.
    """
    stats_columns = f"MIN({column}) AS first_key, MAX({column}) AS last_key, COUNT({column}) AS key_count"
    min_key, max_key, key_count = run_query(
        f"SELECT {stats_columns} FROM {table}"
    ).first()
    num_splits = min(math.ceil(key_count / rows_per_split), max_splits)
    if num_splits <= 1:
        return build_range_predicates(column, [])
    if isinstance(min_key, int) and max_key - min_key < 2 * key_count:
        bounds = [
            min_key + (max_key - min_key + 1) * i // num_splits
            for i in range(1, num_splits)
        ]
        return build_range_predicates(column, bounds)
    ntile_sql = f"SELECT {column} AS k, NTILE({num_splits}) OVER (ORDER BY {column}) AS tile FROM {table}"
    bounds_sql = f"SELECT tile, MIN(k) AS k FROM ({ntile_sql} WHERE {column} IS NOT NULL) t GROUP BY tile"
    return build_range_predicates(
        column, [key for _, key in sorted(run_query(bounds_sql).take(num_splits))[1:]]
    )


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database source. The session requires the database's JDBC driver jar.

    Tables are range-partitioned on their first column, with ``rowsPerSplit`` rows per split and at
    most ``numPartitions`` connections. ``options`` can override both, as well as ``splitColumn``.
    Other options go to Spark's reader: credentials, a ``query``, or a ``partitionColumn`` with bounds.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, name: str) -> dict[str, str]:
        """Return the JDBC reader options for the given table."""
        table_option = {} if "query" in self.options else {"dbtable": name}
        return {"url": self.url, "fetchsize": "10000", **table_option, **self.options}

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table's current contents."""
        options = {key: str(value) for key, value in self.reader_options(name).items()}
        if "partitionColumn" in options:
            return cast_to_declared_schema(
                spark.read.load(format="jdbc", **options), name
            )
        url = options.pop("url")
        table = options.pop("dbtable", None) or f"({options.pop('query')}) chosen"
        split_column = options.pop("splitColumn", SCHEMAS[name].split()[0])
        rows_per_split = int(options.pop("rowsPerSplit", ROWS_PER_SPLIT))
        max_splits = int(options.pop("numPartitions", MAX_SPLITS))

        def run_query(query: str) -> DataFrame:
            return spark.read.jdbc(url, f"({query}) asked", properties=options)

        predicates = plan_splits(
            run_query, table, split_column, rows_per_split, max_splits
        )
        return cast_to_declared_schema(
            spark.read.jdbc(url, table, predicates=predicates, properties=options), name
        )

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        """Raise ``ValueError``: table changes must be streamed from the CDC topic."""
        raise ValueError(f"{name} cannot be streamed over JDBC")
