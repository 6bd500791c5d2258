"""Batch approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of the nearest nodes visited so far. Each hop expands the nodes newly added
to a beam, scores their neighbours in the blocks that store their vectors, and keeps the nearest.
The search ends when no beam improves. The graph is bucketed so that it is not shuffled; only
requests are shuffled, and nothing is broadcast.

To avoid hot blocks, identical queries are deduplicated, each query has its own random entry points,
and a query set that is large relative to the graph is searched in several batches.

Larger tables need wider beams, so recall is measured against brute force on a sample of queries,
and the search resumes with twice the beam width until recall meets the target.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.exact_search import (
    SCORED_ARROW_SCHEMA,
    SCORED_SCHEMA,
    find_nearest_nodes,
    top_n_per_key,
    compute_recall,
    find_exact_neighbours,
)
from basketcast.llm.neighbour_graph import (
    DEGREE,
    NeighbourGraph,
    block_count,
    block_for_node,
    build_graph,
    select_valid_vectors,
)
from basketcast.llm.runtime import (
    ship_package,
    get_shuffle_partitions,
    materialize,
    materialize_with_cleanup,
)
from basketcast.llm.vectors import as_matrix, count_and_width
from basketcast.operators.columns import union_all
from basketcast.sources.buckets import BucketedTable, BucketSpec
from basketcast.sources.workspace import scratch_folder

BEAM_WIDTH = 256
ENTRY_POINTS = 16
MIN_RECALL = 0.93
NUM_PROBE_QUERIES = 100
# Approximate number of queries per graph block in each query batch.
QUERIES_PER_BLOCK = 64

_log = logging.getLogger(__name__)


class LowRecallError(RuntimeError):
    """Raised when recall is below the target after all reachable nodes have been searched."""


def index_and_search(
    embeddings: DataFrame, queries: DataFrame, count: int = 10, degree: int = DEGREE
) -> DataFrame:
    """Build a graph and run ``nearest_neighbours``, doubling the degree until recall is met."""
    while True:
        graph = build_graph(embeddings, degree)
        try:
            return nearest_neighbours(graph, queries, count)
        except LowRecallError:
            if degree >= graph.size:
                raise
            degree *= 2


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 10,
    *,
    beam_width: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
    probes: int = NUM_PROBE_QUERIES,
    skip_own_id: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours per ``(vec_id, embedding)`` query.

    Columns: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance
    in double precision. Ties go to the smaller id. A search starts from a few random nodes, and
    from the query's own node if the graph contains its vector.

    Beams start at ``beam_width`` and widen until a sample of ``probes`` queries from the batch
    reaches ``min_recall``. The sampled queries still get their results from the graph search.
    Raises ``LowRecallError`` if the beams contain all reachable nodes and recall is still below
    the target.

    Invalid queries are handled like invalid rows in ``build_graph``; dropped ones get no results.
    """
    spark = queries.sparkSession
    ship_package(spark)

    def search() -> DataFrame:
        valid_queries = materialize(
            select_valid_vectors(queries).withColumnRenamed("vec_id", "asker"),
            "queries",
        )
        distinct_queries = materialize(
            valid_queries.groupBy("vector").agg(F.min("asker").alias("query_id")),
            "points",
        )
        num_queries, width = count_and_width(distinct_queries, "vector")
        searcher = _GraphSearcher.of(graph, max(graph.width, width))
        num_batches = max(
            -(-num_queries // (queries_per_block * block_count(graph.size))), 1
        )
        query_batches = (
            distinct_queries.where(F.pmod(F.hash("query_id"), num_batches) == n)
            for n in range(num_batches)
        )
        beams = union_all(
            searcher.wide_enough_beams(
                query_batch, count + 1, beam_width, min_recall, probes
            )
            for query_batch in query_batches
        )

        # A node represents all duplicates of its vector; only the smallest ids can make the top N.
        members = top_n_per_key(graph.members, "node", ["vec_id"], count + 1).drop(
            "rank"
        )
        candidates = beams.where(F.col("rank") <= count + 1).join(members, "node")
        neighbours = materialize(
            top_n_per_key(candidates, "query_id", ["score", "vec_id"], count + 1),
            "answers",
        )
        candidates = valid_queries.join(distinct_queries, "vector").join(
            neighbours, "query_id"
        )
        if skip_own_id:
            candidates = candidates.where(F.col("vec_id") != F.col("asker"))
        ranked_df = top_n_per_key(candidates, "asker", ["score", "vec_id"], count)
        return ranked_df.select(
            F.col("asker").alias("query_id"), "rank", "vec_id", "score"
        )

    return materialize_with_cleanup(spark, "nearest-neighbours", search)


@dataclass(frozen=True)
class _GraphSearcher:
    """Beam search over a graph with links bucketed by node and vectors bucketed by block."""

    graph: NeighbourGraph
    links: DataFrame
    blocks: DataFrame
    width: int

    @classmethod
    def of(cls, graph: NeighbourGraph, width: int) -> _GraphSearcher:
        spark = graph.nodes.sparkSession
        num_buckets = min(get_shuffle_partitions(spark), block_count(graph.size) // 4)

        def materialize_bucketed(df: DataFrame) -> DataFrame:
            folder = scratch_folder(spark, "graph")
            BucketedTable(BucketSpec(df.columns[:1], num_buckets), df).save(folder)
            return BucketedTable.load(spark, folder).rows()

        blocks = graph.nodes.select(
            block_for_node("node", graph.size), "node", "vector"
        )
        links = materialize_bucketed(graph.nodes.select("node", "links"))
        return cls(
            graph,
            links,
            materialize_bucketed(blocks.toDF("home", "name", "stored")),
            width,
        )

    def wide_enough_beams(
        self,
        queries: DataFrame,
        count: int,
        beam_width: int,
        min_recall: float,
        probes: int,
    ) -> DataFrame:
        ground_truth = find_exact_neighbours(
            self.graph.nodes, queries, probes, count, self.width
        )
        ground_truth = materialize(ground_truth, "true-neighbours")
        beams = None
        beam_width = max(beam_width, count)
        while True:
            beams = self._converged_beams(queries, beams, beam_width)
            recall = compute_recall(beams, ground_truth)
            _log.info("Recall is %.3f with beams of %d nodes", recall, beam_width)
            if recall >= min_recall:
                return beams
            if beams.where(F.col("rank") == beam_width).isEmpty():
                raise LowRecallError(
                    f"Recall stays at {recall:.3f}; the graph needs more links"
                )
            beam_width *= 2

    def _converged_beams(
        self, queries: DataFrame, beams: DataFrame | None, beam_width: int
    ) -> DataFrame:
        """Expand until no beam improves, resuming from all nodes of narrower ``beams`` if given."""
        requests = (
            self._entries(queries) if beams is None else self._onwards_from(beams)
        )
        while True:
            bounded_requests = requests.join(
                _with_beam_bounds(queries, beams, beam_width), "query_id"
            )
            candidates = self._measure(bounded_requests, beam_width).withColumn(
                "new", F.lit(True)
            )
            if beams is not None:
                candidates = candidates.union(
                    beams.select("query_id", "node", "score", F.lit(False))
                )
            deduped = candidates.repartition("query_id").groupBy("query_id", "node")
            deduped = deduped.agg(
                F.min("score").alias("score"), F.min("new").alias("new")
            )
            beams = materialize(
                top_n_per_key(deduped, "query_id", ["score", "node"], beam_width),
                "beams",
            )
            if beams.where("new").isEmpty():
                return beams
            requests = self._onwards_from(beams.where("new"))

    def _entries(self, queries: DataFrame) -> DataFrame:
        """Build the entry point requests. If ``nodes`` is empty, the block's scorer picks one."""
        num_blocks = block_count(self.graph.size)
        first_block = F.pmod(F.xxhash64("query_id", F.lit("entry")), F.lit(num_blocks))
        entry_blocks = F.array(
            *(
                (first_block + offset) % num_blocks
                for offset in range(min(ENTRY_POINTS, num_blocks))
            )
        )
        random_requests = queries.select(
            "query_id", F.explode(entry_blocks).alias("block"), F.array().alias("nodes")
        )
        exact_matches = queries.join(self.graph.nodes, "vector")
        exact_matches = exact_matches.withColumn(
            "links", F.array_prepend("links", F.col("node"))
        )
        return self._requests(exact_matches).unionByName(random_requests)

    def _onwards_from(self, beams: DataFrame) -> DataFrame:
        return self._requests(beams.join(self.links.hint("merge"), "node"))

    def _requests(self, steps: DataFrame) -> DataFrame:
        """Group ``(query_id, links)`` into the distinct ``nodes`` to score per query and block."""
        return (
            steps.groupBy("query_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
            .select("query_id", F.explode("links").alias("node"))
            .groupBy("query_id", block_for_node("node", self.graph.size).alias("block"))
            .agg(F.collect_list("node").alias("nodes"))
        )

    def _measure(self, requests: DataFrame, beam_width: int) -> DataFrame:
        """Score the requested nodes, and keep those that may enter a beam."""
        width = self.width

        def score_block(block_requests: pa.Table, block: pa.Table) -> pa.Table:
            if not len(block_requests) or not len(block):
                return SCORED_ARROW_SCHEMA.empty_table()
            block = block.sort_by("name")
            node_ids = block["name"].to_numpy()
            vectors = as_matrix(block["stored"], width)
            columns = (
                block_requests[name].to_numpy()
                for name in ("query_id", "nodes", "bound")
            )
            query_vectors = as_matrix(block_requests["vector"], width)
            results = []
            for query_vector, query_id, nodes, bound in zip(
                query_vectors, *columns, strict=True
            ):
                rows = (
                    np.searchsorted(node_ids, nodes)
                    if len(nodes)
                    else [query_id % len(node_ids)]
                )
                nearest = find_nearest_nodes(
                    query_id,
                    query_vector,
                    node_ids[rows],
                    vectors[rows],
                    beam_width,
                    bound,
                )
                results.append(nearest)
            return pa.Table.from_batches(results, SCORED_ARROW_SCHEMA).combine_chunks()

        cogrouped = requests.groupBy("block").cogroup(self.blocks.groupBy("home"))
        return cogrouped.applyInArrow(score_block, SCORED_SCHEMA)


def _with_beam_bounds(
    queries: DataFrame, beams: DataFrame | None, beam_width: int
) -> DataFrame:
    """Add a ``bound`` column: the score threshold for a node to enter the query's beam."""
    if beams is None:
        return queries.withColumn("bound", F.lit(float("inf")))
    last_ranked = beams.where(F.col("rank") == beam_width)
    bounds = last_ranked.select("query_id", F.col("score").alias("bound"))
    return queries.join(bounds, "query_id", "left").fillna(float("inf"), ["bound"])
