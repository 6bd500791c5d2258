"""User-level features: order cadence from the headers and basket statistics from the lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide, round_half_even, total
from basketcast.operators.features.pairs import with_order_id_recency
from basketcast.operators.history import (
    TRAIN,
    is_prior,
    select_new_product_lines,
    select_prior_orders,
)
from basketcast.sources.workspace import materialize


def order_cadence_aggregates() -> list[Column]:
    """Return aggregate expressions that summarize a user's prior order headers.

    ``user_orders`` is the maximum order number, so a missing header does not shorten the history.
    """
    gap_days = F.when(is_prior(), F.col("days_since_prior_order"))
    return [
        F.max(F.when(is_prior(), F.col("order_number"))).alias("user_orders"),
        total(gap_days).alias("user_period"),
        F.avg(gap_days).alias("user_mean_days_since_prior"),
    ]


def user_order_stats(headers: DataFrame) -> DataFrame:
    """Compute tenure, order frequency and order timing for each user with a prior order."""
    return (
        select_prior_orders(headers)
        .groupBy("user_id")
        .agg(
            *order_cadence_aggregates(),
            F.max("order_id").alias("user_max_order_id"),
            round_half_even(F.avg("order_dow")).cast("int").alias("user_mean_dow"),
            round_half_even(F.avg("order_hour_of_day"))
            .cast("int")
            .alias("user_mean_hour"),
        )
    )


def compute_user_basket_stats(pairs: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Roll up user-product totals to per-user purchase, reorder and new-product statistics."""
    mean_cart_position = safe_divide(F.sum("cart_sum"), F.sum("cart_count"))
    return pairs.groupBy("user_id").agg(
        F.sum("up_orders").alias("user_total_products"),
        F.count("*").alias("user_distinct_products"),
        safe_divide(F.sum("reorders"), F.sum("later_lines")).alias(
            "user_reorder_ratio"
        ),
        round_half_even(mean_cart_position).cast("int").alias("user_add_to_cart"),
        F.sum("order_number_sum").alias("user_order_sum"),
        F.sum("new_lines").alias("user_new_products"),
        *extra_aggregates,
    )


def user_new_products(history: DataFrame) -> DataFrame:
    """Count each user's first-time purchases after their first order, omitting users with none."""
    lines = select_new_product_lines(history)
    return lines.groupBy("user_id").agg(F.count("*").alias("user_new_products"))


def get_active_users(headers: DataFrame) -> DataFrame:
    """Return the users with both a prior and a target order, and their ``train_orders`` count."""
    return (
        headers.groupBy("user_id")
        .agg(
            (F.bool_or(is_prior()) & F.bool_or(~is_prior())).alias("is_active"),
            F.count_if(F.col("eval_set") == TRAIN).alias("train_orders"),
        )
        .where("is_active")
        .drop("is_active")
    )


def with_average_basket_size(users: DataFrame) -> DataFrame:
    """Add ``user_average_basket``, the mean number of lines per prior order."""
    return users.withColumn(
        "user_average_basket", safe_divide("user_total_products", "user_orders")
    )


def with_new_product_rate(users: DataFrame) -> DataFrame:
    """Add ``first_orders``: new products per order after the first, or 0 with no later orders."""
    order_count = F.col("user_orders")
    rate = F.when(
        order_count > 1, safe_divide("user_new_products", order_count - 1)
    ).otherwise(0.0)
    return users.withColumn("first_orders", rate)


def build_user_features(
    headers: DataFrame, pairs: DataFrame, descriptive: bool = False
) -> DataFrame:
    """Build order and basket features for every user with both a prior order and purchases."""
    order_stats = user_order_stats(headers)
    if descriptive:
        max_order_id = F.max("max_order_id").alias("max_order_id")
        basket_stats = materialize(
            compute_user_basket_stats(pairs, max_order_id), "user-stats"
        )
        order_stats = with_order_id_recency(
            order_stats, basket_stats, user_mean_order="user_max_order_id"
        )
        # The feature table exposes the distinct product count under two column names.
        basket_stats = basket_stats.withColumn(
            "user_distinct_prod", F.col("user_distinct_products")
        )
    else:
        basket_stats = compute_user_basket_stats(pairs)
    return with_new_product_rate(
        with_average_basket_size(order_stats.join(basket_stats, "user_id"))
    )


def join_user_features(target_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join user features to the target orders, dropping orders with no matching user."""
    return target_orders.join(users, "user_id")
