"""Connected components, computed with union-find within a task and with joins across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.runtime import materialize


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by edges ``(left, right)`` and return the updated roots.

    ``roots`` maps each node to the smallest node in its component.
    """
    while len(left := roots[left]):
        right = roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given edges ``(node, other)``.

    A component's root is its smallest node. Large-star and small-star steps alternate (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014), so even long chains converge in few
    iterations. Adjacency lists are never collected: each minimum is aggregated and joined back.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("lowest")
    edges_df = input_edges_df.where(node != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    while True:
        edges_df = materialize(edges_df.distinct(), "links")
        min_neighbours_df = (
            edges_df.union(edges_df.select("root", "node"))
            .groupBy(node.alias("hub"))
            .agg(
                F.min(F.least(node, root)).alias("lowest"),
                ((F.count("*") > 1) & F.bool_or(root < node)).alias("unsettled"),
            )
        )
        min_neighbours_df = materialize(min_neighbours_df, "lowest-neighbours")
        if min_neighbours_df.where("unsettled").isEmpty():
            return edges_df

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_df = edges_df.join(min_neighbours_df, root == F.col("hub")).select(
            node, min_neighbour.alias("root")
        )
        large_star_df = materialize(large_star_df.distinct(), "large-star")
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_roots_df = materialize(
            large_star_df.groupBy("node").agg(F.min(root).alias("lowest")), "small-star"
        )
        edges_df = large_star_df.join(min_roots_df, "node").select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )
