"""Fixed-size sketches, represented as DataFrames so that they can be stored and merged."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    desc,
    hll_sketch_agg,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagloom.operators.joins import semi_join, lookup
from tagloom.storage.pruning import prune_by_time_range

# 2^14 HyperLogLog registers: 8 kB per sketch and a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# Keys per Bloom filter block. 44 would set half of each word's bits; fewer allow for uneven blocks.
_KEYS_PER_BLOCK = 35


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch for use with ``hll_sketch_estimate``."""
    # Values are hashed first because the sketch itself ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K)


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter, stored as a table with one row per block of 64-bit words.

    A key hashes to one block and sets one bit in each of its words. Building is therefore an
    aggregation and probing a join, and no task ever holds the whole filter. For up to ``expected``
    keys, the false positive rate is at most ``loss_rate``.

    With ``period_ms``, the first key is a timestamp and each period has its own blocks, sized for
    ``expected`` keys. Duplicates share a timestamp, so a probe reads only the periods of its input.
    """

    keys: Sequence[str]
    expected: int
    loss_rate: float
    period_ms: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.loss_rate < 1:
            raise ValueError("the loss rate must lie between 0 and 1")

    @property
    def blocks(self) -> int:
        """The maximum number of blocks (rows) in the filter, or in each of its periods."""
        return max(1, math.ceil(self.expected / _KEYS_PER_BLOCK))

    @property
    def words(self) -> list[str]:
        """The names of a block's word columns. Each word halves the false positive rate."""
        return [f"word_{i}" for i in range(math.ceil(-math.log2(self.loss_rate)))]

    def _hash(self, salt: str) -> str:
        return f"xxhash64('{salt}', {', '.join(self.keys)})"

    def _block(self) -> str:
        period = f"{self.keys[0]} div {self.period_ms}" if self.period_ms else "0"
        return f"({period}) * {self.blocks} + pmod({self._hash('block')}, {self.blocks}) AS block"

    def _bit(self, word: str) -> str:
        return f"shiftleft(1L, CAST(pmod({self._hash(word)}, 64) AS int))"

    def build(self, rows: DataFrame) -> DataFrame:
        """Build a filter from the keys of ``rows``."""
        bit_masks = (f"{self._bit(word)} AS {word}" for word in self.words)
        return self.merge(rows.selectExpr(self._block(), *bit_masks))

    def merge(self, filters: DataFrame) -> DataFrame:
        """Merge filters that were built with the same parameters."""
        return filters.groupBy("block").agg(
            *(bit_or(word).alias(word) for word in self.words)
        )

    def unseen(self, rows: DataFrame, filters: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent from every filter.

        ``rows`` should be materialized. Only the blocks that its keys hash to are merged.
        """
        with_block = rows.selectExpr("*", self._block())
        matching_blocks = semi_join(
            prune_by_time_range(filters, "block", with_block, "block"),
            with_block,
            ["block"],
        )
        probed = lookup(with_block, self.merge(matching_blocks), "block")
        unset_bit_checks = (
            f"coalesce({word}, 0) & {self._bit(word)} = 0" for word in self.words
        )
        return probed.filter(" OR ".join(unset_bit_checks)).select(*rows.columns)


@dataclass(frozen=True)
class FrequentItems:
    """A mergeable Misra-Gries summary of at most ``capacity`` items, each with a ``count``.

    Counts are never overestimated, and are underestimated by at most ``1 / (capacity + 1)`` of the
    total. An extra row with a null item holds the exact total.
    """

    item: str
    capacity: int

    def build(self, rows: DataFrame) -> DataFrame:
        """Build a summary of the non-null items in ``rows``."""
        non_null = rows.dropna(subset=[self.item])
        item_and_total_expr = f"explode(array({self.item}, NULL)) AS {self.item}"
        return self.merge(non_null.selectExpr(item_and_total_expr, "1L AS count"))

    def merge(self, summaries: DataFrame) -> DataFrame:
        """Sum the counts per item, then subtract the largest count outside the top ``capacity``."""
        summed = summaries.groupBy(self.item).agg(F.sum("count").alias("count"))
        top_items = summed.orderBy(desc("count"), self.item).limit(self.capacity + 2)
        ranked = top_items.agg(
            sort_array(collect_list(struct("count", self.item)), asc=False).alias(
                "ranked"
            )
        )
        cutoff_expr = f"coalesce(get(ranked, {self.capacity + 1}).count, 0) AS cut"
        decrement_expr = f"IF({self.item} IS NULL, count, count - cut) AS count"
        decremented = ranked.selectExpr("inline(ranked)", cutoff_expr).selectExpr(
            self.item, decrement_expr
        )
        return decremented.filter("count > 0")

    def frequent(self, summary: DataFrame, min_share: float) -> DataFrame:
        """Return every item that may reach ``min_share`` of the total count.

        Each row has the item's ``est_count`` and the exact ``total_count``.
        """
        error_bound = 1 / (self.capacity + 1)
        if min_share <= error_bound:
            raise ValueError(
                f"{self.capacity} counters cannot find items with a share of {min_share}"
            )
        total = summary.filter(isnull(self.item)).select("count").scalar()
        items = summary.dropna(subset=[self.item]).select(
            self.item, col("count").alias("est_count"), total.alias("total_count")
        )
        return items.filter(
            col("est_count") >= col("total_count") * (min_share - error_bound)
        )
