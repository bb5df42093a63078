"""Key-range partitioning for tables, so that a join scans only the partitions it needs.

This relies on dynamic partition pruning: Spark evaluates the small side of the join first and uses
the result as a partition filter. The application never has to collect the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, lit, pmod

from tagloom.storage.pruning import to_sort_key

KEY_PARTITION_COLUMN = "key_part"
NUM_KEY_PARTITIONS = 1024
KEYS_PER_RANGE = 1 << 16


def key_part(key: str) -> Column:
    """Return a string key's partition. Sequential ids fill partitions in order; other keys are hashed."""
    return pmod(floor(to_sort_key(key) / KEYS_PER_RANGE), lit(NUM_KEY_PARTITIONS)).cast(
        "int"
    )


def prune_partitions_by_key(
    table: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Prune ``table`` to the partitions that may contain a non-empty ``key`` from ``keys_df``."""
    # Pruning requires a filter on the small side, which has at most ``NUM_KEY_PARTITIONS`` rows.
    partition_ids = (
        keys_df.filter(col(key) != "")
        .select(key_part(key).alias(KEY_PARTITION_COLUMN))
        .distinct()
    )
    return table.join(broadcast(partition_ids), KEY_PARTITION_COLUMN, "left_semi")
