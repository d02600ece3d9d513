"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is one aggregation and one join, and never increases the edge count. No task collects a node's adjacency
list: minima are partially aggregated before the shuffle, and both join inputs are materialized, so adaptive query
execution can split the skewed partitions of high-degree nodes.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillworks.runtime import materialize, release


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    ``raw_edges`` must have two columns of the same sortable type. Edges are treated as undirected and deduplicated.
    Self-loops and edges with a null endpoint are ignored.
    """
    edges = _materialize_edges(
        raw_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b)", "least(a, b)")
    )
    for step in cycle((_large_star, _small_star)):
        nodes = materialize(
            edges.selectExpr("stack(2, high, low, low, low) AS (node, neighbour)")
            .groupBy("node")
            .agg(F.min("neighbour").alias("smallest"), count("*").alias("degree"))
        )
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            release(edges)
            return nodes.selectExpr("node", "smallest AS component")
        previous_edges = edges
        edges = _materialize_edges(step(edges, nodes))
        release(previous_edges, nodes)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("high", "low").distinct())


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(nodes, expr("low = node")).select("high", "smallest")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    return edges.join(nodes, expr("high = node")).selectExpr(
        "IF(low = smallest, high, low)", "smallest"
    )
