"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.llm.skew import salted_left_join
from riskframe.workspace import checkpoint

_BIDIRECTIONAL_EDGES = (
    "inline(array(struct(node, other), struct(other AS node, node AS other)))"
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` holds undirected edges in the columns ``node`` and ``other``. No step increases the edge count, and a
    chain of n nodes converges in about log n steps. A high-degree node's edges are never collected in one task.
    """
    oriented_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(
        edges.selectExpr(_BIDIRECTIONAL_EDGES)
    ).filter("other > node")
    return ascending_edges.selectExpr("other AS node", "least(node, smallest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return salted_left_join(
        edges,
        edges.groupBy("node").agg(F.min("other").alias("smallest")),
        "node",
        "other",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = expr("count(1) > 1 AND min(other) < node").alias("unsettled")
    return (
        edges.selectExpr(_BIDIRECTIONAL_EDGES)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .count()
        == 0
    )
