"""Frequency-based reorder probabilities, for use without a model and as a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import clip, safe_divide
from basketcast.operators.features.pairs import aggregate_purchase_totals
from basketcast.operators.features.table import generate_candidates
from basketcast.operators.features.users import user_order_stats
from basketcast.operators.history import is_later_order, is_reorder, order_history


def compute_frequency_scores(
    headers: DataFrame, lines: DataFrame, with_none: bool = False
) -> DataFrame:
    """Return all candidates with a ``score``: purchases per order, counting the target order.

    ``with_none`` adds ``p_none`` from ``estimate_user_none_rate``.
    """
    users = user_order_stats(headers).select("user_id", "user_orders")
    if with_none:
        users = users.join(
            estimate_user_none_rate(headers, lines), "user_id", "left"
        ).fillna(0.5, ["p_none"])
    candidates = generate_candidates(
        aggregate_purchase_totals(order_history(headers, lines)), headers, users
    )
    purchase_rate = safe_divide("up_orders", F.col("user_orders").cast("long") + 1)
    return candidates.withColumn("score", F.coalesce(clip(purchase_rate), F.lit(0.0)))


def estimate_user_none_rate(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate ``p_none`` per user: the fraction of orders after the first with no reorder.

    Add-one (Laplace) smoothing keeps the estimate near 0.5 for users with few orders.
    """
    reorder_flags = lines.groupBy("order_id").agg(
        F.bool_or(is_reorder()).alias("has_reorder")
    )
    return (
        headers.where(is_later_order())
        .join(reorder_flags, "order_id")
        .groupBy("user_id")
        .agg(
            ((F.count_if(~F.col("has_reorder")) + 1) / (F.count("*") + 2)).alias(
                "p_none"
            )
        )
    )
