"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes in expectation, so even a long chain takes a logarithmic number of iterations. Each
iteration is materialized to shared storage. Once few enough edges remain, a single task finishes with union-find.
"""

import pandas as pd
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.operators.keyed import join_by_key
from tillhouse.sources.scratch import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with its ``component``.

    ``edges`` has string ID columns ``a`` and ``b``. Each component is labelled with the ID of one of its nodes.
    """
    edges = _canonicalize_edges(edges)
    merge_history = []
    while edges.count() > edges_per_task:
        merge_targets = materialize(
            _select_merge_targets(edges, seed=len(merge_history))
        )
        merge_history.append(merge_targets)
        edges = _canonicalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merge_targets), "b", merge_targets
            )
        )
    node_components = materialize(_union_find(edges))
    for merge_targets in reversed(merge_history):
        node_components = materialize(
            _relabel_nodes(merge_targets, "component", node_components)
        )
    return node_components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a) AS draw, a AS id), struct(xxhash64({seed}, b) AS draw, b AS id))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(*named(component="min(offer).id"))


def _relabel_nodes(df: DataFrame, column: str, node_components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs, leaving unmatched nodes unchanged."""
    joined = join_by_key(
        df,
        node_components.selectExpr("component AS merged", f"node AS {column}"),
        [column],
    )
    return joined.select(
        *named(
            **{
                name: f"coalesce(merged, {name})" if name == column else name
                for name in df.columns
            }
        )
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                parents[find_root(a)] = find_root(b)
        nodes = list(parents)
        if nodes:
            yield pd.DataFrame(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInPandas(
        label_components, "node string, component string"
    )
