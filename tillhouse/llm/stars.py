"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each edge points from a ``child`` to a ``parent`` with a smaller id. Both steps preserve connectivity and rewire edges
towards the component's minimum node, until each component is a star rooted at that node. Each iteration is
materialized to shared storage.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.llm.skew import with_group_totals
from tillhouse.sources.scratch import materialize

_SYMMETRIC_EDGES_EXPR = "stack(2, child, parent, parent, child) AS (node, neighbour)"


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with its component's minimum node id as ``component``.

    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    directed = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    edges = materialize(directed.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("child AS node", "parent AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_totals(
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR),
        ["node"],
        spread_by="neighbour",
        lowest="min(neighbour)",
    )
    return with_min_neighbour.where("neighbour > node").selectExpr(
        "neighbour AS child", "least(node, lowest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min_parent = with_group_totals(
        edges, ["child"], spread_by="parent", lowest="min(parent)"
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    nodes = (
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR)
        .groupBy("node")
        .agg(*named(links="count(*)", lowest="min(neighbour)"))
    )
    return nodes.where("lowest < node AND links > 1").isEmpty()
