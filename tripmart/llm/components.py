"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.scratch import materialize, materialize_with_metrics


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node ID reachable from it.

    Component roots are omitted from the result. Every edge is directed towards its smaller endpoint. Each iteration
    reattaches a node's other edges to its smallest neighbor and points the node at that neighbor's smallest neighbor
    (pointer jumping), until every component is a star. Long paths therefore halve in each iteration, and no task
    has to hold an entire component or all edges of a high-degree node.
    """
    edges = _canonicalize_edges(df)
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, component, component, NULL) AS (node, below)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("below").alias("lowest"), F.count("*").alias("degree")
        )
        active_nodes = nodes.where("lowest IS NOT NULL AND degree > 1").drop("degree")
        active_nodes, (num_active,) = materialize_with_metrics(active_nodes, "count(*)")
        if not num_active:
            return edges
        joined = edges.join(broadcast_if_small(active_nodes), "node", "left").join(
            broadcast_if_small(active_nodes.toDF("component", "further")),
            "component",
            "left",
        )
        edges = _canonicalize_edges(
            joined.selectExpr(
                "IF(lowest < component, lowest, node)", "coalesce(further, component)"
            )
        )


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one ``(node, root)`` edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _canonicalize_edges(df: DataFrame) -> DataFrame:
    edges = (
        df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    )
    return materialize(edges.distinct())
