"""Test nearest-neighbour graph construction and search against brute-force pairwise distances."""

import logging
import math
import re

import numpy as np
import pytest

from basketcast.llm import graph_search, jobs
from basketcast.llm.graph_search import nearest_neighbours
from basketcast.llm.neighbour_graph import NeighbourGraph, block_count, build_graph
from basketcast.sources.tables import create_local_table
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    read_table_rows,
    table,
)


def make_embeddings(spark, vectors, start_id=0):
    rows = [(start_id + i, vector.tolist(), None) for i, vector in enumerate(vectors)]
    return table(spark, rows, EMBEDDINGS_SCHEMA)


def compute_recall(results, vectors, queries):
    """Validate the scores and ranks of each query's results and return recall@10."""
    hits = 0
    for query_id, query in queries.items():
        distances = {
            vec_id: math.dist(vector, query) for vec_id, vector in vectors.items()
        }
        distances.pop(query_id, None)
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_results), rel=1e-14
        )
        hits += len(
            {row.vec_id for row in query_results}
            & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / (10 * len(queries))


def test_nn_descent_has_high_recall_for_indexed_vectors_and_new_queries(spark):
    points = np.random.default_rng(0).normal(size=(3030, 12)).astype(np.float32)
    vectors, queries = points[:3000], points[3000:]
    graph = build_graph(make_embeddings(spark, vectors), degree=12)

    adjacency = dict(graph.nodes.select("node", "links").collect())
    assert set(adjacency) == set(range(3000))
    true_neighbours = [
        np.argsort(((vectors - vector) ** 2).sum(1))[1:11] for vector in vectors[:200]
    ]
    assert (
        np.mean(
            [
                np.isin(neighbours, adjacency[node])
                for node, neighbours in enumerate(true_neighbours)
            ]
        )
        > 0.9
    )

    results = nearest_neighbours(
        graph, make_embeddings(spark, queries, 5000), beam_width=32
    ).collect()
    assert (
        compute_recall(
            results, dict(enumerate(vectors)), dict(enumerate(queries, 5000))
        )
        > 0.97
    )


def test_beam_width_increases_until_target_recall_is_reached(spark, caplog):
    points = np.random.default_rng(2).normal(size=(830, 32)).astype(np.float32)
    vectors, queries = points[:800], points[800:]
    graph = build_graph(make_embeddings(spark, vectors), degree=6, max_iterations=2)
    with caplog.at_level(logging.INFO, "basketcast.llm.graph_search"):
        results = nearest_neighbours(
            graph, make_embeddings(spark, queries, 5000), beam_width=1
        ).collect()
    logged_recalls = [record.args[0] for record in caplog.records]
    assert logged_recalls[0] < 0.8 and logged_recalls[-1] >= 0.93
    actual_recall = compute_recall(
        results, dict(enumerate(vectors)), dict(enumerate(queries, 5000))
    )
    assert actual_recall == pytest.approx(logged_recalls[-1], abs=0.02)


def test_low_recall_rebuilds_graph_with_higher_degree_then_raises(spark, monkeypatch):
    rows = [(node, [node + 1.0], []) for node in range(200)]
    nodes = create_local_table(
        spark, rows, "node long, vector array<float>, links array<long>"
    )
    edgeless_graph = NeighbourGraph(
        nodes, nodes.selectExpr("node AS vec_id", "node"), len(rows), 1
    )
    degrees = []
    monkeypatch.setattr(
        graph_search, "build_graph", lambda _, d: degrees.append(d) or edgeless_graph
    )
    with pytest.raises(graph_search.LowRecallError, match="Recall stays at"):
        graph_search.index_and_search(
            nodes, make_embeddings(spark, np.array([[0.5]]), 5000), degree=100
        )
    assert degrees == [100, 200]


def test_search_bounds_requests_per_block_and_does_not_shuffle_graph(
    spark, monkeypatch
):
    rows = [(node, [node + 1.0], list(range(40))) for node in range(40)]
    nodes = create_local_table(
        spark, rows, "node long, vector array<float>, links array<long>"
    )
    complete_graph = NeighbourGraph(
        nodes, nodes.selectExpr("node AS vec_id", "node"), len(rows), 1
    )
    original_measure = graph_search._GraphSearcher._measure
    group_sizes = []
    plans = []

    def measure_spy(searcher, requests, beam_width):
        group_sizes.extend(
            count for _, count in requests.groupBy("block").count().collect()
        )
        scored = original_measure(searcher, requests, beam_width)
        plans.append(scored._jdf.queryExecution().executedPlan().toString())
        return scored

    monkeypatch.setattr(graph_search._GraphSearcher, "_measure", measure_spy)
    points = np.array([*np.arange(17, 497, 2) / 16, *[7.25] * 2000])[:, None]
    results = nearest_neighbours(
        complete_graph, make_embeddings(spark, points, 100), 1, queries_per_block=9
    )
    assert [row.vec_id for row in sorted(results.collect())] == (
        points[:, 0].round() - 1
    ).tolist()
    assert max(group_sizes) <= 9 * block_count(len(rows))
    assert not re.search(r"hashpartitioning\(home", "".join(plans))
    assert plans[-1].count("Bucketed: true") == 2


def test_recall_is_robust_to_separated_clusters_and_outlier(spark):
    rng = np.random.default_rng(1)
    centroids = 1000 + 30 * rng.normal(size=(50, 16))
    points = (np.tile(centroids, (41, 1)) + rng.normal(size=(2050, 16))).astype(
        np.float32
    )
    vectors, queries = points[:2000], points[2000:]
    vectors[0] = 3e38
    graph = build_graph(make_embeddings(spark, vectors), degree=12)
    results = nearest_neighbours(graph, make_embeddings(spark, queries, 5000)).collect()
    assert (
        compute_recall(
            results, dict(enumerate(vectors)), dict(enumerate(queries, 5000))
        )
        > 0.97
    )


def test_orders_duplicates_and_ties_by_id_and_ignores_invalid_rows(spark):
    rows = [(100 + i, vector, 0) for i, vector in enumerate(EDGE_CASE_VECTORS)]
    rows += [(vec_id, [1.0, 0.0], 0) for vec_id in range(200, 500)]
    rows += [(1, [1.0, 1.0], 0), (1, [1.0, 1.0], 0), (2, [1.0, 2.0], 0), (3, [4.0], 0)]
    embeddings = table(spark, [*rows, (None, [1.0, 1.0], 0)], EMBEDDINGS_SCHEMA)
    queries = embeddings.where("vec_id IN (1, 3, 100, 104, 201)")
    results = nearest_neighbours(build_graph(embeddings), queries, 3)
    assert sorted(results.collect()) == [
        *[(1, 1, 2, 1.0), (1, 2, 200, 1.0), (1, 3, 201, 1.0)],
        *[(3, 1, 200, 3.0), (3, 2, 201, 3.0), (3, 3, 202, 3.0)],
        *[(201, 1, 200, 0.0), (201, 2, 202, 0.0), (201, 3, 203, 0.0)],
    ]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 5.0), (1, 1, 0, 5.0)])]
)
def test_handles_fewer_rows_than_requested_neighbours(spark, count, expected):
    embeddings = make_embeddings(spark, np.diag([3.0, 4.0])[:count])
    assert (
        sorted(nearest_neighbours(build_graph(embeddings), embeddings).collect())
        == expected
    )


def test_search_embeddings_job_has_high_recall(spark, small_shop):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_shop, "embeddings")
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    assert (
        compute_recall(
            jobs.search_embeddings(spark, small_shop).collect(), vectors, queries
        )
        >= 0.98
    )
