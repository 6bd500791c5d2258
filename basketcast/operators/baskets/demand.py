"""Estimate reorder demand per order and per product from reorder scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import flush_to_zero
from basketcast.functions.probability import convolve_distributions, count_distribution
from basketcast.operators.baskets.ranking import clean_candidates, build_ranked_lists
from basketcast.operators.baskets.selection import choose_baskets, mark_candidates
from basketcast.operators.groups import explode_range, with_row_number
from basketcast.sources.workspace import materialize

# Number of partial distributions that one task merges at a time.
_FAN_IN = 16


def compute_none_probability(scored_df: DataFrame) -> DataFrame:
    """Compute each order's expected reorder count and ``p_none``, the probability of no reorders."""
    return (
        clean_candidates(scored_df)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("candidates"),
            F.sum("p").alias("expected_reorders"),
            flush_to_zero(F.product(1 - F.col("p"))).alias("p_none"),
        )
    )


def compute_reorder_count_distribution(
    scored_df: DataFrame, top_k: int | None = None
) -> DataFrame:
    """Compute the ``probability`` of each possible reorder count (``hits``) per order.

    With a positive ``top_k``, only that many of the highest-scoring candidates are counted.
    """
    full_lists, chunks = build_ranked_lists(scored_df)
    probabilities = count_distribution(F.col("items.p"))
    distribution_df = _take_top_items(full_lists, top_k).select(
        "order_id", F.posexplode_outer(probabilities).alias("hits", "probability")
    )
    if chunks is not None:
        distribution_df = distribution_df.unionByName(
            _merge_chunk_distributions(_take_top_items(chunks, top_k))
        )
    return distribution_df.withColumn("probability", flush_to_zero("probability"))


def estimate_product_demand(scored_df: DataFrame) -> DataFrame:
    """Compute each product's reorder mean and variance, and how many predicted baskets contain it."""
    p = F.col("p")
    return (
        mark_candidates(choose_baskets(scored_df))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("candidate_orders"),
            F.sum(p).alias("expected_orders"),
            F.sum(p * (1 - p)).alias("demand_variance"),
            F.count_if("is_chosen").alias("basket_orders"),
        )
    )


def _take_top_items(ranked_lists: DataFrame, top_k: int | None) -> DataFrame:
    if top_k is None:
        return ranked_lists
    item_limit = top_k - F.col("skipped")
    return ranked_lists.where(item_limit > 0).withColumn(
        "items", F.slice("items", 1, item_limit)
    )


def _merge_chunk_distributions(chunks: DataFrame) -> DataFrame:
    """Convolve each order's per-chunk count distributions using tree aggregation."""
    partials = chunks.select(
        "order_id",
        "skipped",
        F.size("items").cast("long").alias("length"),
        F.struct(
            F.lit(0).alias("lowest"),
            count_distribution(F.col("items.p")).alias("chances"),
        ).alias("count"),
    )
    chunk_numbers = with_row_number(
        chunks.drop("items"), ["order_id"], ["skipped"], "part"
    )
    remaining_partials = chunk_numbers.agg(F.max("part")).first()[0] or 0
    partials = partials.join(chunk_numbers, ["order_id", "skipped"])
    while remaining_partials > 1:
        partials = partials.groupBy(
            "order_id", F.ceil(F.col("part") / _FAN_IN).alias("part")
        ).agg(
            F.sum("length").alias("length"),
            convolve_distributions(F.sort_array(F.collect_list("count"))).alias(
                "count"
            ),
        )
        remaining_partials = -(-remaining_partials // _FAN_IN)

    merged_df = materialize(
        partials.select("order_id", "length", "count.*"), "count-distributions"
    )
    probabilities_df = merged_df.select(
        "*", F.posexplode("chances").alias("place", "probability")
    ).select(
        "order_id", (F.col("lowest") + F.col("place")).alias("hits"), "probability"
    )
    possible_counts = explode_range(
        merged_df.select("order_id", "length"), F.lit(0), F.col("length"), "hits"
    )
    possible_counts = possible_counts.select("order_id", F.col("hits").cast("int"))
    return possible_counts.join(probabilities_df, ["order_id", "hits"], "left").fillna(
        0.0, ["probability"]
    )
