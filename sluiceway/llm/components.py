"""Connected components: a distributed algorithm for DataFrames and an in-memory union-find for use within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to its grandparent, and rewires its other
    edges to the parents (based on Liu and Tarjan, 2019). Path lengths halve per iteration until every component is a
    star. Parents are computed with partial aggregation, and joins run on materialized tables so that adaptive query
    execution can split skewed keys. No task has to hold an entire component.
    """
    node = F.col("node")
    lower = F.col("lower")
    parent = F.col("parent")
    links = (
        edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
        .toDF("node", "lower")
        .filter(node != lower)
    )
    while True:
        parents = materialize(links.groupBy("node").agg(F.min("lower").alias("parent")))
        with_parents = links.join(parents, "node").join(
            parents.toDF("lower", "above"), "lower", "left"
        )
        src = F.when(lower == parent, node).otherwise(parent)
        dst = F.coalesce("above", "lower")
        changed = ((lower != parent) | F.col("above").isNotNull()).alias("moved")
        rewired = with_parents.select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("lower"),
            changed,
        )
        links = materialize(rewired.filter(node != lower))
        if not links.filter("moved").count():
            return parents.toDF("node", "root")


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``roots`` maps every row to the smallest row index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
