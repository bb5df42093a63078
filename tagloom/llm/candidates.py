"""Verify the candidates of a similarity join without materializing candidate pairs.

Nodes that share a key are candidates. Similar nodes share many keys, so all keys with the same
leader node are merged into one *neighbourhood*, which receives each member's payload once. A
neighbourhood is split into blocks, and a task compares one *tile* (a pair of blocks) as a matrix.
Members of a *clique* are already known to be connected. The largest clique in a neighbourhood is
not compared with itself, which keeps the cost linear for a very large group of near-duplicates.

A member's ``load`` is the fraction of a block's capacity that it uses.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tagloom.llm.arrays import (
    from_list_array,
    find_group_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    rebatch_by_group,
)
from tagloom.llm.frames import materialize
from tagloom.operators.joins import lookup

BLOCK_NODES = 512
POSTINGS_SCHEMA = "key long, node long, load double, rank long"

_TILE_KEYS = ("leader", "row", "column")
_MAX_MATRIX_CELLS = 1 << 22
_INITIAL_PIECES = 8

# Takes a batch of tile payloads and returns a function that flags similar rows between two slices.
ComparatorFactory = Callable[[pa.Table], Callable[[slice, slice], np.ndarray]]


def build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return ``leader``, ``node`` and ``load`` from materialized postings (``POSTINGS_SCHEMA``).

    A key's leader is its node with the lowest rank. A key with only null ranks has no candidates.
    """
    leader = expr("IF(count(*) > 1, min_by(node, rank), NULL) AS leader")
    key_leaders = postings.groupBy("key").agg(leader).filter("leader IS NOT NULL")
    return (
        lookup(postings.drop("rank"), key_leaders, "key", "inner")
        .drop("key")
        .distinct()
    )


def _block(num_blocks: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", "leader", lit(seed)), num_blocks)


def assign_all_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and ``tiles`` covering all candidates. Requires ``clique``."""
    clique_loads = members.groupBy("leader", "clique").agg(F.sum("load").alias("load"))
    neighbourhood_loads = clique_loads.groupBy("leader").agg(
        expr("max(struct(load, clique)) AS main"), expr("sum(load) AS total")
    )
    layout = neighbourhood_loads.filter("total > main.load").selectExpr(
        "leader",
        "IF(total > 1, main.clique, NULL) AS main",
        "IF(total > 1, ceil(total - main.load), 1) AS loose",
        "IF(total > 1, ceil(main.load), 0) AS settled",
    )
    # Floating-point sums may round differently on retry; materialize so all members see one layout.
    with_layout = lookup(members, materialize(layout), "leader", "inner")
    is_main = col("clique").eqNullSafe(col("main"))
    block = when(is_main, col("loose") + _block("settled")).otherwise(_block("loose"))
    other_blocks_sql = "sequence(0, IF(block < loose, loose + settled, loose) - 1)"
    tile_sql = "struct(least(block, other) AS row, greatest(block, other) AS column)"
    tiles = expr(f"transform({other_blocks_sql}, other -> {tile_sql})").alias("tiles")
    return with_layout.withColumn("block", block).select(
        "leader", "node", "clique", "block", tiles
    )


def assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles of linear total size. Requires ``blocks``, the neighbourhood's block count.

    Single-block neighbourhoods are fully covered. Each node is also assigned to its largest
    multi-block neighbourhood, which is hashed into small sub-blocks with two different seeds so
    that matches can connect transitively across sub-blocks.
    """
    single_block = members.filter("blocks = 1").select(
        "leader", "node", lit(0).alias("block")
    )
    largest = (
        members.filter("blocks > 1")
        .groupBy("node")
        .agg(expr("max(struct(blocks, leader))"))
    )
    num_sub_blocks = _INITIAL_PIECES * col("blocks")
    sub_blocks = array(
        _block(num_sub_blocks, 1), num_sub_blocks + _block(num_sub_blocks, 2)
    )
    multi_block = largest.toDF("node", "home").select("node", "home.*")
    assignments = single_block.unionByName(
        multi_block.select("leader", "node", explode(sub_blocks).alias("block"))
    )
    tiles = expr("array(struct(block AS row, block AS column))")
    return assignments.withColumns({"clique": col("node"), "tiles": tiles})


def find_spanning_edges(
    assignments: DataFrame, payloads: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Return enough edges between cliques to connect every similar pair found in the tiles."""

    def verify_partition(batches):
        for tiles in rebatch_by_group(batches, _TILE_KEYS):
            src, dst = _find_similar_pairs(tiles, make_comparator(tiles))
            cliques = tiles["clique"].to_numpy()
            roots = _find_local_roots(cliques, src, dst)
            yield pa.record_batch({"node": cliques, "root": roots}).filter(
                roots != cliques
            )

    return _partition_by_tile(assignments, payloads).mapInArrow(
        verify_partition, "node long, root long"
    )


def count_similarity_edges(
    members: DataFrame, payloads: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Return rows of ``node``, a ``root`` it is connected to, and a partial edge count ``links``.

    A node's ``links`` sum to the total ``weight`` of its similar candidates outside its own clique.
    A pair is counted only in the first neighbourhood containing both nodes, so no pairs are stored.
    """
    node_leaders = members.groupBy("node").agg(collect_list("leader").alias("homes"))

    def verify_partition(batches):
        for tiles in rebatch_by_group(batches, _TILE_KEYS):
            src, dst = _find_similar_pairs(
                tiles, _skip_compared_pairs(tiles, make_comparator(tiles))
            )
            nodes = tiles["node"].to_numpy()
            weights = tiles["weight"].to_numpy()
            edge_counts = np.zeros(len(tiles), np.int64)
            np.add.at(edge_counts, src, weights[dst])
            np.add.at(edge_counts, dst, weights[src])
            columns = {
                "node": nodes,
                "root": _find_local_roots(nodes, src, dst),
                "links": edge_counts,
            }
            yield pa.record_batch(columns).filter(edge_counts > 0)

    partitioned = _partition_by_tile(
        assign_all_tiles(members), lookup(payloads, node_leaders, "node", "inner")
    )
    return partitioned.mapInArrow(verify_partition, "node long, root long, links long")


def _partition_by_tile(assignments: DataFrame, payloads: DataFrame) -> DataFrame:
    tile_rows = (
        lookup(assignments, payloads, "node", "inner")
        .select("*", inline("tiles"))
        .drop("tiles")
    )
    return tile_rows.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _find_similar_pairs(
    tiles: pa.Table, compare: Callable[[slice, slice], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs that share a tile and are in different cliques."""
    row, column, block, clique = (
        tiles[c].to_numpy() for c in ("row", "column", "block", "clique")
    )
    pairs = [np.empty((2, 0), np.int32)]
    for start, stop in pairwise(find_group_offsets(tiles, _TILE_KEYS).tolist()):
        left = right = slice(start, stop)
        if row[start] != column[start]:
            middle = start + np.searchsorted(block[left], column[start])
            left = slice(start, middle)
            right = slice(middle, stop)
        is_similar = compare(left, right) & (clique[left, None] != clique[right])
        src, dst = np.nonzero(np.triu(is_similar) if left is right else is_similar)
        pairs.append(np.array([src + left.start, dst + right.start], np.int32))
    src, dst = np.concatenate(pairs, axis=1)
    return src, dst


def _skip_compared_pairs(
    tiles: pa.Table, compare: Callable[[slice, slice], np.ndarray]
) -> Callable[[slice, slice], np.ndarray]:
    leaders, offsets = from_list_array(tiles["homes"])
    earlier_indices = np.flatnonzero(
        leaders < tiles["leader"].to_numpy()[offsets_to_row_indices(offsets)]
    )
    leaders, offsets = leaders[earlier_indices], np.searchsorted(
        earlier_indices, offsets
    )
    return lambda left, right: compare(left, right) & (
        compute_intersection_sizes(leaders, offsets, left, right) == 0
    )


def _find_local_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each row's connected component, given edges between row indices."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(unique_nodes), dtype=np.int32)
    src = parent[inverse][src]
    dst = parent[inverse][dst]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return unique_nodes[parent[inverse]]


def compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in two equal or adjacent slices.

    Values that occur more than once become the columns of a binary incidence matrix, which is
    multiplied by its transpose. The result for a set paired with itself is undefined.
    """
    offsets = offsets[left.start : right.stop + 1]
    values = values[offsets[0] : offsets[-1]]
    num_sets = len(offsets) - 1
    sizes = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    if not len(values):
        return sizes
    order = np.argsort(values, kind="stable")
    counts = np.diff(find_run_offsets(values[order]))
    row_indices = offsets_to_row_indices(offsets)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    col_indices = np.repeat(np.arange(len(counts)), counts)
    batch_width = max(_MAX_MATRIX_CELLS // num_sets, 1)
    for col_start in range(0, len(counts), batch_width):
        entries = slice(
            *np.searchsorted(col_indices, [col_start, col_start + batch_width])
        )
        incidence = np.zeros(
            (num_sets, min(batch_width, len(counts) - col_start)), np.float32
        )
        incidence[row_indices[entries], col_indices[entries] - col_start] = 1
        sizes += (
            incidence[: len(sizes)] @ incidence[right.start - left.start :].T
        ).astype(np.int64)
    return sizes
