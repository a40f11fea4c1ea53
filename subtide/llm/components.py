"""Connected components: a distributed algorithm for the full graph, and union-find for a task's local subgraph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.operators.joins import lookup_join
from subtide.sources.scratch import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each edge's endpoints in place. `roots` maps nodes to their component's smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        lookup_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`left`, `right`) with its `component`, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. The graph shrinks by a constant factor per iteration, so even a long chain takes
    only O(log n) iterations. Neighbours are aggregated rather than collected into lists, and joins salt their hot keys.
    """
    left, right = F.col("left"), F.col("right")
    contractions = []
    while not contractions or not edges.isEmpty():
        salt = F.lit(len(contractions))
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(salt, node).alias("hash"), node.alias("node"))
                for node in (left, right)
            )
        )
        endpoints = edges.select(
            F.explode(F.array(left, right)).alias("node"), min_endpoint.alias("lowest")
        )
        contraction = materialize(
            endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
        )
        contractions.append(contraction)
        relabelled = _relabel(
            _relabel(edges, "left", contraction), "right", contraction
        ).where(left != right)
        canonical_edges = relabelled.select(
            F.least(left, right).alias("left"), F.greatest(left, right).alias("right")
        )
        edges = materialize(canonical_edges.distinct())

    labels = contractions.pop()
    while contractions:
        labels = materialize(_relabel(contractions.pop(), "component", labels))
    return labels.select("node", "component")
