"""Cluster near duplicates into connected components without enumerating all pairs in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillroll.llm.joins import salted_join
from tillroll.operators.components import connected_components
from tillroll.sources.tables import materialize


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one (node, root) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over the connected component of each row's ``node``."""
    components = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    minima = components.groupBy("component").agg(F.min(column).alias(column))
    return salted_join(components.drop(column), minima, "component").drop("component")
