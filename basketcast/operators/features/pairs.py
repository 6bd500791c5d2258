"""User-product pair features.

``aggregate_pair_totals`` is the only aggregation over order lines that the model inputs need. It
keeps sums and counts rather than means, so product, user and category features can all be rolled
up from it, and distinct counts of users or products become plain row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide, total
from basketcast.operators.columns import fill_missing
from basketcast.operators.features.names import LABEL
from basketcast.operators.history import (
    PAIR_KEYS,
    attach_user,
    is_later_order,
    is_new_product,
    is_reorder,
    select_reorder_lines,
)

PURCHASE_STATS = (
    "up_orders",
    "up_first_order",
    "up_last_order",
    "up_average_cart_position",
)


def _purchase_aggregates() -> list[Column]:
    return [
        F.count("*").alias("up_orders"),
        F.min("order_number").alias("up_first_order"),
        F.max("order_number").alias("up_last_order"),
        total("add_to_cart_order").alias("cart_sum"),
        F.count("add_to_cart_order").alias("cart_count"),
        total(F.when(is_reorder(), F.col("order_number"))).alias("sum_order"),
    ]


def _behaviour_aggregates() -> list[Column]:
    return [
        F.avg("days_since_prior_order").alias("up_mean_gap"),
        F.count_if(is_reorder()).alias("reorders"),
        F.count_if(is_later_order()).alias("later_lines"),
        F.count_if(is_new_product()).alias("new_lines"),
        F.sum("order_number").alias("order_number_sum"),
    ]


def _descriptive_aggregates() -> list[Column]:
    return [
        F.sum("order_dow").alias("dow_sum"),
        F.count("order_dow").alias("dow_count"),
        F.sum("order_hour_of_day").alias("hour_sum"),
        F.count("order_hour_of_day").alias("hour_count"),
        # Cast to double because summing 64-bit ids can overflow a long.
        F.sum(F.col("order_id").cast("double")).alias("order_id_sum"),
        F.max("order_id").alias("max_order_id"),
    ]


def aggregate_pair_totals(history: DataFrame, descriptive: bool = False) -> DataFrame:
    """Aggregate the history to one row per user and product, without deduplicating lines.

    ``descriptive`` adds the totals needed for the analysis-only features.
    """
    extra_aggregates = _descriptive_aggregates() if descriptive else []
    # Repartition first: a pair's lines are spread across orders and therefore across tasks, so
    # map-side aggregation would buffer a row for nearly every line and shuffle several times
    # the bytes.
    by_pair = history.repartition(*PAIR_KEYS).groupBy(*PAIR_KEYS)
    return by_pair.agg(
        *_purchase_aggregates(), *_behaviour_aggregates(), *extra_aggregates
    )


def aggregate_purchase_totals(history: DataFrame) -> DataFrame:
    """Compute the subset of ``aggregate_pair_totals`` updated incrementally between rebuilds.

    Also supports streaming DataFrames.
    """
    return history.groupBy(*PAIR_KEYS).agg(*_purchase_aggregates())


def purchase_merge_aggregates() -> list[Column]:
    """Return aggregates that merge a pair's ``aggregate_purchase_totals`` rows across batches."""
    return [
        F.sum("up_orders").alias("up_orders"),
        F.min("up_first_order").alias("up_first_order"),
        F.max("up_last_order").alias("up_last_order"),
        F.sum("cart_sum").alias("cart_sum"),
        F.sum("cart_count").alias("cart_count"),
        F.sum("sum_order").alias("sum_order"),
    ]


def with_cart_position(totals: DataFrame) -> DataFrame:
    """Add ``up_average_cart_position``, which is null if all of the pair's positions are null."""
    return totals.withColumn(
        "up_average_cart_position", safe_divide("cart_sum", "cart_count")
    )


def user_product_stats(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each pair's purchase count, first and last order number and mean cart position.

    Any ``extra_columns`` are appended to the output.
    """
    return with_cart_position(totals).select(
        *PAIR_KEYS, *PURCHASE_STATS, *extra_columns
    )


def get_max_order_id(totals: DataFrame) -> DataFrame:
    """Return one row with the history's maximum order id, from any table of descriptive totals."""
    return totals.agg(F.max("max_order_id").alias("max_order_id"))


def with_order_id_recency(
    df: DataFrame, totals: DataFrame, **id_columns: str
) -> DataFrame:
    """Add order ids normalized by the history's maximum, specified as ``new_name=id_column``."""
    max_order_id = get_max_order_id(totals).scalar()
    return df.withColumns(
        {name: safe_divide(source, max_order_id) for name, source in id_columns.items()}
    )


def compute_reorder_recency(history: DataFrame) -> DataFrame:
    """Compute ``sum_order`` for pairs with a reorder; it grows with both frequency and recency."""
    return aggregate_purchase_totals(select_reorder_lines(history)).select(
        *PAIR_KEYS, "sum_order"
    )


def attach_labels(
    df: DataFrame, train_lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Add the label: the maximum ``reordered`` flag in the pair's train lines, or null if none."""
    labels = (
        attach_user(train_lines, headers)
        .groupBy(*PAIR_KEYS)
        .agg(F.max(LABEL).alias(LABEL))
    )
    return df.join(labels, PAIR_KEYS, "left")


def with_user_product_ratios(candidates: DataFrame) -> DataFrame:
    """Add pair frequency, recency, gap and cart position features relative to user history."""
    user_orders = F.col("user_orders")
    orders_since_first = user_orders.cast("long") - F.col("up_first_order")
    ratios = with_cart_position(candidates).withColumns(
        {
            "prod_user_mean_days_since_prior": safe_divide(
                user_orders * F.col("up_mean_gap"), "user_period"
            ),
            "up_order_rate": safe_divide("up_orders", user_orders),
            "up_orders_since_last_order": user_orders - F.col("up_last_order"),
            "up_order_rate_since_first_order": safe_divide(
                "up_orders", orders_since_first
            ),
            "recent_ratio": safe_divide("sum_order", "up_orders"),
            "prod_user_recent": safe_divide("up_last_order", user_orders),
            "user_prod_recent_quotient": safe_divide("sum_order", "user_order_sum"),
            "user_product_priority": safe_divide(
                "up_average_cart_position", "up_last_order"
            ),
        }
    )
    return fill_missing(
        ratios, ["prod_user_mean_days_since_prior", "up_order_rate_since_first_order"]
    )
