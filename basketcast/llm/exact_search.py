"""Exact distances and rankings, used for scoring in graph search and as its ground truth."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.runtime import Batches, map_arrow_batches
from basketcast.llm.vectors import as_matrix

SCORED_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
)
SCORED_SCHEMA = "query_id long, node long, score double"


def find_exact_neighbours(
    nodes: DataFrame, queries: DataFrame, num_queries: int, count: int, width: int
) -> DataFrame:
    """Return ``(query_id, node, score)`` for the ``count`` nearest nodes of each sampled query.

    ``num_queries`` queries are sampled by a hash of their id. Only these are sent to the executors,
    and the nodes are scanned once.
    """
    sampled_queries = (
        queries.orderBy(F.xxhash64("query_id")).limit(num_queries).toArrow()
    )
    query_ids = sampled_queries["query_id"].to_pylist()
    query_vectors = as_matrix(sampled_queries["vector"], width)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            vectors = as_matrix(batch["vector"], width)
            for query_id, query_vector in zip(query_ids, query_vectors, strict=True):
                yield find_nearest_nodes(
                    query_id, query_vector, node_ids, vectors, count
                )

    scored_df = map_arrow_batches(
        nodes.select("node", "vector"), score_batches, SCORED_SCHEMA
    )
    return top_n_per_key(scored_df, "query_id", ["score", "node"], count).drop("rank")


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` pairs ``(query_id, node)`` present in ``results``.

    A query's own vector is a trivial match and is excluded. Recall is 1 if no pairs remain.
    """
    hits = results.select("query_id", "node", F.lit(1.0).alias("hit"))
    expected_df = ground_truth.where(F.col("score") > 0).join(
        hits, ["query_id", "node"], "left"
    )
    return expected_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
        0
    ]


def find_nearest_nodes(
    query_id: int,
    query_vector: np.ndarray,
    node_ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
    max_distance: float = np.inf,
) -> pa.RecordBatch:
    """Return the ``count`` nearest nodes within ``max_distance``, by exact Euclidean distance."""
    scores = np.sqrt(((vectors - query_vector) ** 2).sum(axis=1))
    top_indices = np.lexsort((node_ids, scores))[
        : min(count, np.count_nonzero(scores <= max_distance))
    ]
    return pa.record_batch(
        [
            np.full(len(top_indices), query_id),
            node_ids[top_indices],
            scores[top_indices],
        ],
        SCORED_ARROW_SCHEMA,
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: list[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)
