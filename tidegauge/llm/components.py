"""Connected components of a graph given as an edge list with long columns `a` and `b`."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.session import materialize
from tidegauge.skew.joins import join_aggregate

ROWS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `root` for every node with an edge. Nodes in the same component share a root.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration draws a new pseudo-random order
    and merges every node into the minimum of itself and its neighbours, so even long chains converge in O(log n)
    iterations. High-degree nodes are pre-aggregated before the shuffle, and adaptive execution splits them in joins.
    """
    mappings = []
    edges, n_edges = _materialize_and_count(edges)
    while n_edges:
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_neighbour = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(mappings)), "neighbour")
        )
        mapping, _ = _materialize_and_count(
            adjacency.groupBy("node").agg(min_neighbour.alias("root"))
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        edges, n_edges = _materialize_and_count(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _relabel_nodes(mapping, "root", roots)
    return roots.select("node", "root")


def reduce_to_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to star graphs, linking each component's minimum node to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[root[is_leaf]], nodes[is_leaf]


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root from `mapping`, leaving unmapped nodes unchanged."""
    joined = join_aggregate(
        df, mapping.selectExpr(f"node AS {column}", "root AS merged"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, coalescing partitions as the graph shrinks.

    Caching first gives the checkpoint accurate size statistics. Estimates would otherwise compound across iterations.
    """
    cached = df.persist()
    try:
        n_rows = cached.count()
        n_partitions = max(
            n_rows // ROWS_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
        )
        return materialize(cached.coalesce(n_partitions)), n_rows
    finally:
        cached.unpersist()
