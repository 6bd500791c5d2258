"""Boosted trees stored as flat arrays for vectorised batch inference in Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketcast.functions.histograms import BLOCK_ROWS, in_full_blocks, leaf_values

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def iter_labelled_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield feature matrices and labels from Arrow batches, in blocks sized for fast traversal."""
    chunks = (
        (features.flatten().to_numpy().reshape(len(features), width), labels.to_numpy())
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
        for features, labels in [batch.slice(start, BLOCK_ROWS).columns]
    )
    return in_full_blocks(chunks)


class Ensemble:
    """A tree ensemble built from a node table.

    Input rows have one column per feature in ``inputs``, with NaN for missing values.

    Nodes are indexed in ``(tree_number, node_id)`` order. This is breadth-first within a tree, so
    the right child of a split always directly follows the left child.

    Rows are binned once using the split thresholds, then routed the same way as during training.
    """

    def __init__(self, nodes: pa.Table, inputs: Sequence[str]):
        self.nodes = nodes.sort_by(
            [("tree_number", "ascending"), ("node_id", "ascending")]
        )
        tree, node_id = (
            self._column(name).astype(np.int64) for name in ("tree_number", "node_id")
        )
        feature_indices = {name: index for index, name in enumerate(inputs)} | {None: 0}
        self.width = len(inputs)
        self._roots = np.flatnonzero(node_id == 1)
        self._level = np.frexp(node_id)[1] - 1
        self._depths = np.maximum.reduceat(self._level, self._roots)
        self._parent = np.searchsorted(tree << 32 | node_id, tree << 32 | node_id // 2)

        # Represent each leaf as a split that routes every row back to the same node.
        self._is_leaf = ~np.isnan(self._column("leaf_value"))
        left = np.searchsorted(tree << 32 | node_id, tree << 32 | 2 * node_id)
        self._left = np.where(self._is_leaf, np.arange(len(left)), left)
        self._input = np.array(
            [feature_indices[name] for name in self.nodes["feature"].to_pylist()]
        )
        self._value = self._column("leaf_value", 0.0)
        self._spans = list(map(slice, self._roots, [*self._roots[1:], len(left)]))

        # Each feature gets one binned column per missing-value direction used by its splits.
        thresholds = self._column("threshold", np.inf)
        bin_keys = np.where(
            self._is_leaf, -1, 2 * self._input + self._column("missing_left", True)
        )
        self._binned, (self._bin_column, self._cut) = [], np.zeros(
            (2, len(left)), np.int32
        )
        self._cut[self._is_leaf] = np.iinfo(np.int32).max
        for column, bin_key in enumerate(np.unique(bin_keys[~self._is_leaf]).tolist()):
            split_mask = bin_keys == bin_key
            bin_edges, self._cut[split_mask] = np.unique(
                thresholds[split_mask], return_inverse=True
            )
            self._bin_column[split_mask] = column
            self._binned.append((*divmod(bin_key, 2), bin_edges))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree."""
        return self._at_leaves(rows, np.arange(len(self._left)))

    def steps(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one array per tree."""
        return self._at_leaves(rows, self._value)

    def estimates(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        return sum(self.steps(rows))

    def arrivals(self, rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Count the rows reaching each node, first where ``mask`` is false and then where true."""
        counts = np.zeros((len(self._left), 2), np.int64)
        for span, leaf_indices in zip(self._spans, self.leaves(rows)):
            tree_counts = counts[span].ravel()
            tree_counts += np.bincount(
                2 * (leaf_indices - span.start) + mask, minlength=len(tree_counts)
            )
        return np.stack([self._sums_below(leaf_counts) for leaf_counts in counts.T])

    def path_credits(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the base value and the per-feature contributions along the path to each node.

        A node's expected value is the weighted mean of the leaf values in its subtree, and the base
        value is the sum of the roots' expected values. Each split attributes the change in expected
        value from parent to child to its feature.
        """
        expected_values = self._sums_below(weights * self._value) / self._sums_below(
            weights
        )
        contributions = np.zeros((len(expected_values), self.width))
        for nodes in self._levels():
            parents = self._parent[nodes]
            contributions[nodes] = contributions[parents]
            contributions[nodes, self._input[parents]] += (
                expected_values[nodes] - expected_values[parents]
            )
        return float(expected_values[self._roots].sum()), contributions

    def _at_leaves(self, rows: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
        dtype = np.min_scalar_type(
            max((len(bin_edges) for *_, bin_edges in self._binned), default=0)
        )
        bins = np.empty((len(rows), len(self._binned)), dtype, order="F")
        for column, (feature_index, missing_left, bin_edges) in enumerate(self._binned):
            # NaN sorts after all bin edges.
            bins[:, column] = np.searchsorted(bin_edges, rows[:, feature_index])
            if missing_left:
                bins[np.isnan(rows[:, feature_index]), column] = 0
        for span, depth in zip(self._spans, self._depths.tolist()):
            routes = (
                self._bin_column[span],
                self._cut[span],
                self._left[span] - span.start,
                depth,
            )
            yield leaf_values(bins, routes, values[span])

    def _sums_below(self, values: np.ndarray) -> np.ndarray:
        sums = np.where(self._is_leaf, values, 0)
        for nodes in reversed(self._levels()):
            np.add.at(sums, self._parent[nodes], sums[nodes])
        return sums

    def _levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth, from the top down, excluding the roots."""
        return [
            np.flatnonzero(self._level == level + 1)
            for level in range(self._depths.max())
        ]

    def _column(self, name: str, fill_value: float | bool | None = None) -> np.ndarray:
        return self.nodes[name].fill_null(fill_value).to_numpy()


def sum_leaf_values(trees: Ensemble, inputs: Column) -> Column:
    """Sum each row's leaf values across all trees, given the feature array column ``inputs``."""

    @F.arrow_udf("double")
    def sum_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            [rows.flatten().to_numpy().reshape(len(rows), trees.width)]
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
            for rows in [batch.slice(start, BLOCK_ROWS)]
        )
        for (block,) in in_full_blocks(chunks):
            yield pa.array(trees.estimates(block))

    # Mark the UDF as non-deterministic so that Spark does not re-evaluate it for every reference.
    return sum_leaf_values.asNondeterministic()(inputs)
