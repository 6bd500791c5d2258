"""Build a k-nearest-neighbour graph with NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011): a neighbour of a neighbour is likely a neighbour. Every node is the
*pivot* of a neighbourhood consisting of its neighbours and a sample of its reverse neighbours. Each
iteration joins neighbourhood members with their vectors, compares them pairwise (the local join),
and keeps the k nearest per node. The graph is initialized from random neighbourhoods.

Pivots are hash-partitioned into blocks of bounded size, and each vector is shuffled once to every
block that needs it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.arrays import (
    expand_counts,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    slice_by_weight,
)
from basketcast.llm.runtime import (
    map_groups,
    ship_package,
    materialize,
    materialize_with_cleanup,
)
from basketcast.llm.vectors import as_matrix, count_and_width, is_valid_vector

DEGREE = 24
MIN_CHANGE = 0.05

_BLOCK_NODES = 4096
_MIN_BLOCKS = 16
_PAIRS_PER_BATCH = 2**20
_CENTRE_ROWS = 101
_LONG_RANGE_LINKS = 3
_NEIGHBOURS_SCHEMA = (
    "node long, neighbours array<long>, distances array<float>, fresh array<boolean>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Duplicate vectors share one node, identified by their smallest id.

    ``nodes`` has ``node``, ``vector`` and ``links`` (the node's adjacency list).
    ``members`` maps each ``vec_id`` to its ``node``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    width: int


def block_count(num_nodes: int) -> int:
    """Return the number of blocks for a graph with ``num_nodes`` nodes."""
    return max(-(-num_nodes // _BLOCK_NODES), _MIN_BLOCKS)


def block_for_node(node: Column | str, num_nodes: int) -> Column:
    """Hash a node to its block id in a graph with ``num_nodes`` nodes."""
    return F.pmod(F.xxhash64(node), F.lit(block_count(num_nodes)))


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_iterations: int | None = None,
    min_change: float = MIN_CHANGE,
    seed: int = 0,
) -> NeighbourGraph:
    """Index all ``(vec_id, embedding)`` rows with ``degree`` Euclidean neighbours each.

    Converges when the fraction of neighbours replaced in an iteration is at most ``min_change``.
    Set ``max_iterations`` to stop earlier at the cost of accuracy.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep the smallest vector, and shorter vectors are treated as
    zero-padded. Extra columns are ignored, and empty input returns an empty graph.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    valid_rows = materialize(select_valid_vectors(embeddings), "vectors")
    vectors = materialize(
        valid_rows.groupBy("vector").agg(F.min("vec_id").alias("node")),
        "distinct-vectors",
    )
    num_nodes, width = count_and_width(vectors, "vector")
    descent = _NNDescent(vectors, num_nodes, width, degree)

    def run_nn_descent() -> DataFrame:
        knn_lists = initial_lists = descent.first_lists(seed)
        for iteration in itertools.islice(itertools.count(), max_iterations):
            knn_lists = descent.improved(knn_lists, seed + iteration)
            num_updates = (
                knn_lists.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0]
                or 0
            )
            if num_updates <= min_change * num_nodes * degree:
                break
        # Add reverse edges so that a search can reach nodes with no incoming edges.
        bidirectional_edges = _build_neighbourhoods(
            knn_lists, 2 * degree, F.col("distance")
        )
        links = (
            bidirectional_edges.groupBy("pivot")
            .agg(F.collect_set("node"))
            .toDF("node", "links")
        )
        # Keep a few of the initial random links so that a search can cross between clusters.
        farthest = F.slice(F.reverse("neighbours"), 1, _LONG_RANGE_LINKS)
        long_range_links = initial_lists.select("node", farthest.alias("far"))
        linked = vectors.join(links.join(long_range_links, "node"), "node", "left")
        all_links = F.coalesce(F.array_union("links", "far"), F.array())
        return linked.select("node", "vector", all_links.alias("links"))

    nodes = materialize_with_cleanup(spark, "neighbour-graph", run_nn_descent)
    return NeighbourGraph(
        nodes, valid_rows.join(vectors, "vector").drop("vector"), num_nodes, width
    )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid rows as ``(vec_id, vector)``, deduplicated by id."""
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull() & is_valid_vector("embedding")
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent steps. Each returns per-node neighbour lists, sorted by ascending distance."""

    vectors: DataFrame
    size: int
    width: int
    degree: int

    def first_lists(self, seed: int) -> DataFrame:
        """Initialize from two random neighbourhoods per node, whose overlaps connect the graph."""
        num_groups = F.lit(max(self.size // (4 * self.degree), 1))
        group_ids = (
            F.pmod(F.xxhash64("node", F.lit(seed), F.lit(salt)), num_groups)
            for salt in (0, 1)
        )
        pivots = F.array(
            *(2 * group_id + salt for salt, group_id in enumerate(group_ids))
        )
        members = self.vectors.select("node", F.explode(pivots).alias("pivot"))
        unbounded_vectors = self.vectors.withColumn("bound", F.lit(float("inf")))
        return self._merge(
            self._offers(members.withColumn("fresh", F.lit(True)), unbounded_vectors)
        )

    def improved(self, knn_lists: DataFrame, seed: int) -> DataFrame:
        """Run one iteration, flagging newly found neighbours as ``fresh``."""
        is_full = F.size("distances") == self.degree
        bound = F.when(is_full, F.array_max("distances")).otherwise(float("inf"))
        vectors_with_bounds = self.vectors.join(
            knn_lists.select("node", bound.alias("bound")), "node"
        )
        members = _build_neighbourhoods(
            knn_lists, self.degree, F.xxhash64("node", "pivot", F.lit(seed))
        )
        existing = knn_lists.withColumn(
            "fresh", F.array_repeat(F.lit(False), F.size("fresh"))
        )
        return self._merge(existing.union(self._offers(members, vectors_with_bounds)))

    def _offers(self, members: DataFrame, vectors_with_bounds: DataFrame) -> DataFrame:
        """Find each node's candidates: members of its neighbourhoods closer than its ``bound``."""
        width, degree = self.width, self.degree
        return (
            members.repartition("node")
            .groupBy("node", block_for_node("pivot", self.size).alias("block"))
            .agg(F.collect_list(F.struct("pivot", "fresh")).alias("places"))
            .join(vectors_with_bounds, "node")
            .select("block", "node", "vector", "bound", "places.pivot", "places.fresh")
            .groupBy("block")
            .applyInArrow(
                lambda block: _local_join(block, width, degree), _NEIGHBOURS_SCHEMA
            )
        )

    def _merge(self, candidates: DataFrame) -> DataFrame:
        merged = map_groups(
            candidates,
            ["node"],
            partial(_merge_neighbour_lists, self.degree),
            _NEIGHBOURS_SCHEMA,
        )
        return materialize(merged, "neighbours")


def _build_neighbourhoods(
    knn_lists: DataFrame, reverse_limit: int, order_by: Column
) -> DataFrame:
    """Return ``(pivot, node, fresh)`` for each pivot's neighbours and top reverse neighbours."""
    edges = knn_lists.select(
        "node", F.inline(F.arrays_zip("neighbours", "distances", "fresh"))
    )
    rank = F.row_number().over(Window.partitionBy("pivot").orderBy(order_by, "node"))
    # Spark also applies this limit before the shuffle, so hub nodes do not cause task skew.
    reverse_edges = edges.toDF("node", "pivot", "distance", "fresh").withColumn(
        "place", rank
    )
    reverse_edges = reverse_edges.where(F.col("place") <= reverse_limit).drop("place")
    return (
        edges.toDF("pivot", "node", "distance", "fresh")
        .unionByName(reverse_edges)
        .drop("distance")
    )


def _local_join(block: pa.Table, width: int, degree: int) -> pa.Table:
    batch = block.sort_by("node").combine_chunks().to_batches()[0]
    vectors = as_matrix(batch["vector"], width)
    # Dot-product distances are precise only near the origin. Centre on the outlier-robust median.
    vectors -= np.median(vectors[:_CENTRE_ROWS], axis=0)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    sq_bounds = batch["bound"].to_numpy() ** 2

    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for members, is_new in _neighbourhood_matrices(batch):
        member_vectors = vectors[members]
        sq_distances = member_vectors @ (-2 * member_vectors).transpose(0, 2, 1)
        sq_distances += sq_norms[members][:, :, None]
        sq_distances += sq_norms[members][:, None, :]
        # Skip pairs where neither member is new, as they have already been compared.
        mask = (sq_distances < sq_bounds[members][:, :, None]) & (
            is_new[:, :, None] | is_new[:, None, :]
        )
        mask &= ~np.eye(members.shape[1], dtype=bool)
        if np.count_nonzero(mask) > members.size * degree:
            mask &= (
                sq_distances <= np.partition(sq_distances, degree)[:, :, degree, None]
            )
        pivot, src, dst = mask.nonzero()
        pair_distances = np.sqrt(np.abs(sq_distances[mask])).clip(
            max=np.finfo(np.float32).max
        )
        candidates.append(
            (
                members[pivot, src],
                members[pivot, dst],
                pair_distances.astype(np.float32),
            )
        )
        if sum(len(chunk[0]) for chunk in candidates[1:]) > _PAIRS_PER_BATCH:
            candidates = [_select_best_candidates(candidates, degree)]

    src, dst, distance = _select_best_candidates(candidates, degree)
    nodes = batch["node"].to_numpy()
    return pa.table(
        _to_adjacency_lists(nodes[src], nodes[dst], distance, np.ones(len(src), bool))
    )


def _neighbourhood_matrices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matrices of member indices and ``fresh`` flags, one row per equal-sized neighbourhood."""
    (member, pivot), (_, is_new) = flatten_list_array(
        batch["pivot"]
    ), flatten_list_array(batch["fresh"])
    order = np.lexsort((is_new, member, pivot))
    order = order[_run_start_mask(pivot[order]) | _run_start_mask(member[order])]
    group_starts = np.flatnonzero(_run_start_mask(pivot[order]))
    sizes = np.diff(group_starts, append=len(order))
    for size in np.unique(sizes).tolist():
        indices = order[group_starts[sizes == size, None] + np.arange(size)]
        for chunk in slice_by_weight(np.full(len(indices), size**2), _PAIRS_PER_BATCH):
            yield member[indices[chunk]], is_new[indices[chunk]]


def _select_best_candidates(
    candidates: list[tuple], degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    src, dst, distance = map(np.concatenate, zip(*candidates, strict=True))
    top_k = _top_k_indices(src, dst, distance, degree)
    return src[top_k], dst[top_k], distance[top_k]


def _merge_neighbour_lists(degree: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    row_idx, dst = flatten_list_array(batch["neighbours"])
    distance = flatten_list_array(batch["distances"])[1]
    is_new = flatten_list_array(batch["fresh"])[1]
    nodes = batch["node"].to_numpy()
    src = np.cumsum(_run_start_mask(nodes))[row_idx]
    # Sort existing neighbours first so that they win deduplication and are not flagged as new again.
    order = np.argsort(np.where(is_new, distance, -np.inf))
    dst_ranks = np.unique(dst[order], return_inverse=True)[1]
    top_k = order[_top_k_indices(src[order], dst_ranks, distance[order], degree)]
    return _to_adjacency_lists(
        nodes[row_idx[top_k]], dst[top_k], distance[top_k], is_new[top_k]
    )


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, distance: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the ``k`` shortest edges per ``src``, keeping the first of any duplicates.

    ``src`` and ``dst`` must be small non-negative integers. The result is sorted by ``src``,
    ``distance`` and ``dst``.
    """
    unique_idx = np.unique(src << 32 | dst, return_index=True)[1]
    # Non-negative floats sort in the same order as their bit patterns.
    distance_bits = distance[unique_idx].view(np.uint32)
    order = unique_idx[np.argsort(src[unique_idx] << 32 | distance_bits, kind="stable")]
    return order[expand_counts(np.bincount(src[order]))[1] < k]


def _to_adjacency_lists(
    src: np.ndarray, dst: np.ndarray, distance: np.ndarray, is_new: np.ndarray
) -> pa.RecordBatch:
    """Group edges into one row per source node. The edges must be sorted by ``src``."""
    nodes, counts = np.unique(src, return_counts=True)
    columns = {"neighbours": dst, "distances": distance, "fresh": is_new}
    list_columns = {
        name: to_list_array(values, lengths_to_offsets(counts))
        for name, values in columns.items()
    }
    return pa.record_batch({"node": nodes, **list_columns})


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
