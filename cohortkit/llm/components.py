"""Connected components, computed locally for small graphs or distributed for edge tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from cohortkit.operators.joins import lookup_join
from cohortkit.runtime import staged

RANDOMIZE_INTERVAL = 4


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component. Node IDs are zero-based."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints in ``edges``, whose columns ``a`` and ``b`` are longs.

    Each component is labelled with one of its node IDs. Every iteration assigns each node the minimum
    label in its neighborhood, which quickly contracts stars and cliques. Some iterations rank nodes by
    a reseeded hash instead, so even a sorted path converges in O(log n) iterations (Bögeholz et al., 2020).
    Each iteration is materialized to shared storage and processes only the remaining edges.
    """
    label_mappings = []
    edges = edges.filter("a <> b")
    while not label_mappings or not edges.isEmpty():
        labels = staged(_min_neighbor_labels(edges, len(label_mappings) + 1))
        label_mappings.append(labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels, probe=edges
        ).filter("a <> b")
        edges = staged(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    components = label_mappings.pop()
    while label_mappings:
        components = staged(
            _relabel_nodes(label_mappings.pop(), "component", components)
        )
    return components


def _min_neighbor_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: str) -> Column:
        return (
            col(node)
            if iteration % RANDOMIZE_INTERVAL
            else xxhash64(lit(iteration), node)
        )

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidate_labels = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    return candidate_labels.groupBy("node").agg(
        min_by("name", rank("name")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    joined_df = lookup_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS name"),
        column,
        probe=probe,
    )
    return joined_df.withColumn(column, coalesce("name", column)).drop("name")
