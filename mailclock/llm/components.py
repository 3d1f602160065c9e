"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.sources.scratch import ScratchDir


def _large_star_step(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(lowest.toDF("low", "label"), "low").selectExpr(
        "high", "label AS low"
    )


def _small_star_step(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    labelled_edges = edges.join(lowest.toDF("high", "label"), "high")
    return labelled_edges.selectExpr(
        "if(low = label, high, low) AS high", "label AS low"
    )


def connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its component as ``label``.

    ``links`` is an edge list with two columns of the same orderable type. Edge direction, duplicate
    edges, self-loops and edges with a null endpoint are ignored. The edge count never grows, and
    the number of iterations is polylogarithmic even for a long chain. To handle skew from
    high-degree nodes, edges are partially aggregated before the shuffle and joined to a
    materialised table, which lets adaptive query execution split skewed partitions.
    """
    edges = links.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    step = _large_star_step
    next_step = _small_star_step
    while True:
        edges = scratch.store(edges.distinct())
        neighbours = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        # Converged when the graph is a star forest: a node with a smaller neighbour has degree 1.
        nodes = neighbours.groupBy("node").agg(
            F.least("node", F.min("other")).alias("label"),
            F.expr("min(other) < node AND count(*) > 1").alias("unsettled"),
        )
        nodes = scratch.store(nodes)
        if nodes.filter("unsettled").isEmpty():
            return nodes.drop("unsettled")
        edges = step(edges, nodes.drop("unsettled"))
        step, next_step = next_step, step
