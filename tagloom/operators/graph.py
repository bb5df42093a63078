"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are never collected into adjacency lists, so node degree is unbounded. Each iteration is
materialized, which truncates the query plan and limits recomputation after an executor failure to
one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from tagloom.operators.joins import lookup, stack
from tagloom.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014), which converges in about log n iterations even on a long path graph.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    current_edges = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "root"), "root")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, upper)")
    nodes = endpoints.groupBy("id").agg(
        expr("any(upper) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def propagate_labels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``hops`` to its nearest sources and their minimum ``label``.

    ``edges`` connects a ``node`` to a ``hub``; nodes that share a hub are one hop apart.
    ``sources`` has ``node`` and ``label`` columns. ``hops`` and ``label`` are null if no source is
    reachable. This multi-source breadth-first search aggregates labels per hub, which avoids
    pairing a hub's nodes in a self-join, and drops visited nodes from later iterations.
    """
    visited = []
    state = materialize(lookup(edges, sources, "node"))
    for hops in count():
        frontier = state.filter("label IS NOT NULL")
        if frontier.isEmpty():
            break
        visited.append(frontier.withColumn("hops", lit(hops)))
        hub_labels = frontier.groupBy("hub").agg(F.min("label").alias("label"))
        unvisited = state.filter("label IS NULL").drop("label")
        candidate_labels = lookup(unvisited, hub_labels, "hub", "inner")
        node_labels = candidate_labels.groupBy("node").agg(
            F.min("label").alias("label")
        )
        state = materialize(lookup(unvisited, node_labels, "node"))
    unreachable = state.withColumn("hops", lit(None).cast("int"))
    return stack(*visited, unreachable).select("node", "hops", "label").distinct()
