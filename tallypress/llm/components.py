"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). The edge count never grows,
adjacency lists are never collected, and each iteration is checkpointed to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.groups import with_group_aggregates
from tallypress.storage.scratch import IterationState


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    with_min = with_group_aggregates(
        symmetric, ["node"], "neighbour", smallest=(F.min, F.least("node", "neighbour"))
    )
    return (
        with_min.filter("neighbour > node")
        .selectExpr("neighbour AS high", "smallest AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregates(
        edges, ["high"], "low", smallest=(F.min, F.col("low"))
    )
    return with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf (a single outgoing edge) or a root (only incoming edges)."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. That smallest node gets no row itself.

    ``input_edges`` must have two columns of the same orderable type. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    oriented = (
        input_edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    state = IterationState("stars")
    edges = state.store(oriented.distinct())
    step = _small_star
    next_step = _large_star
    while not _is_star_forest(edges):
        step, next_step = next_step, step
        edges = state.store(step(edges))
    return edges.toDF("node", "component")
