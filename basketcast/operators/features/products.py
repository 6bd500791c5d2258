"""Product-level features, aggregated across all users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide, round_half_even
from basketcast.operators.features.pairs import with_order_id_recency
from basketcast.sources.workspace import materialize

# Columns of ``aggregate_pair_totals`` required by ``product_stats(descriptive=False)``.
PAIR_INPUTS = ("product_id", "up_orders", "reorders", "cart_sum", "cart_count")

REORDER_RATIOS = (
    "prod_reorder_probability",
    "prod_reorder_times",
    "prod_reorder_ratio",
    "prod_reorder_quotient",
)


def _rounded_mean(sum_col: str, count_col: str) -> Column:
    return round_half_even(safe_divide(F.sum(sum_col), F.sum(count_col)))


def product_stats(pairs: DataFrame, descriptive: bool = False) -> DataFrame:
    """Roll up the output of ``aggregate_pair_totals`` to one row per product.

    Each user-product pair is one distinct buyer, so even a hot product key needs only a partial
    sum per task.
    """
    aggregates = [
        F.sum("up_orders").alias("prod_orders"),
        F.count("*").alias("prod_distinct_user"),
        F.count_if(F.col("up_orders") > 1).alias("prod_repeat_users"),
        F.sum("reorders").alias("prod_reorders"),
        _rounded_mean("cart_sum", "cart_count").cast("int").alias("prod_add_to_cart"),
    ]
    if descriptive:
        aggregates += [
            _rounded_mean("dow_sum", "dow_count").cast("int").alias("prod_mean_dow"),
            _rounded_mean("hour_sum", "hour_count").cast("int").alias("prod_mean_hour"),
            _rounded_mean("order_id_sum", "up_orders").alias("mean_order_id"),
            F.max("max_order_id").alias("max_order_id"),
        ]
    return pairs.groupBy("product_id").agg(*aggregates)


def with_product_ratios(stats: DataFrame) -> DataFrame:
    """Add the product reorder ratios: per buyer, per order line, and weighted by volume."""
    reorder_ratio = safe_divide("prod_reorders", "prod_orders")
    return stats.withColumns(
        {
            "prod_reorder_probability": safe_divide(
                "prod_repeat_users", "prod_distinct_user"
            ),
            "prod_reorder_times": safe_divide("prod_reorders", "prod_distinct_user"),
            "prod_reorder_ratio": reorder_ratio,
            "prod_reorder_quotient": reorder_ratio * F.col("prod_reorders"),
        }
    )


def with_distinct_orders(
    stats: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add ``prod_distinct_ord``: the product's line count minus duplicates within an order.

    Duplicates are rare, so finding them takes only a shuffle of two id columns and a small join.
    """
    duplicate_counts = (
        lines.groupBy("order_id", "product_id")
        .count()
        .where(F.col("count") > 1)
        .join(headers.select("order_id"), "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("count") - 1).alias("repeats"))
    )
    distinct_orders = F.col("prod_orders") - F.coalesce("repeats", F.lit(0))
    return stats.join(duplicate_counts, "product_id", "left").select(
        *stats.columns, distinct_orders.alias("prod_distinct_ord")
    )


def build_reorder_features(pairs: DataFrame) -> DataFrame:
    """Build the product counts and ratios used by the model from the user-product totals."""
    return with_product_ratios(product_stats(pairs))


def with_order_recency(stats: DataFrame) -> DataFrame:
    """Add each product's mean and maximum order id, normalized by the global maximum."""
    stats = materialize(stats, "product-stats")
    return with_order_id_recency(
        stats, stats, prod_mean_order="mean_order_id", prod_recent_order="max_order_id"
    )


def build_product_features(
    pairs: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build all product features from descriptive user-product totals and their source tables."""
    stats = with_distinct_orders(product_stats(pairs, descriptive=True), headers, lines)
    return with_product_ratios(with_order_recency(stats))
