"""Repeat purchase reports: top products, retention, repurchase intervals and reorder timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide
from basketcast.operators.groups import explode_range, with_previous, with_running_sum
from basketcast.operators.history import PAIR_KEYS, is_reorder, order_history
from basketcast.sources.workspace import materialize


def get_top_reordered_products(
    product_features: DataFrame,
    catalog: DataFrame,
    top_n: int = 10,
    min_buyers: int = 10,
) -> DataFrame:
    """Return the ``top_n`` products in each department, ranked by reorder probability.

    ``catalog`` must be an enriched catalog. ``min_buyers`` prevents products with very few buyers
    from dominating the ranking.
    """
    rank_window = Window.partitionBy("department_id").orderBy(
        F.desc("prod_reorder_probability"), F.desc("buyers"), "product_id"
    )
    return (
        product_features.withColumnRenamed("prod_distinct_user", "buyers")
        .where(F.col("buyers") >= min_buyers)
        .join(catalog, "product_id")
        .select(
            "department_id",
            F.row_number().over(rank_window).alias("product_rank"),
            "product_id",
            "product_name",
            "aisle",
            "department",
            "buyers",
            "prod_reorder_probability",
        )
        .where(F.col("product_rank") <= top_n)
    )


def compute_repeat_purchase_curve(history: DataFrame) -> DataFrame:
    """Count the buyers who reached each ``product_time`` of a product, and those who bought again.

    Buyers are grouped by purchase count. A product with ``n`` lines has fewer than ``sqrt(2n)``
    distinct purchase counts, so window partitions stay small even for hot product keys.
    """
    pairs = history.groupBy(*PAIR_KEYS).agg(F.count("*").alias("purchases"))
    histogram = pairs.groupBy("product_id", "purchases").agg(
        F.count("*").alias("stopping")
    )
    desc_window = Window.partitionBy("product_id").orderBy(F.desc("purchases"))
    ranges = histogram.withColumns(
        {
            "buyers": F.sum("stopping").over(desc_window),
            "first": F.lead("purchases", default=0).over(desc_window) + 1,
        }
    )
    curve = explode_range(ranges, F.col("first"), F.col("purchases"), "product_time")
    churned = F.when(
        F.col("product_time") == F.col("purchases"), F.col("stopping")
    ).otherwise(0)
    retained = F.col("buyers") - churned
    return curve.select(
        "product_id",
        F.col("product_time").cast("int"),
        "buyers",
        retained.alias("returning_buyers"),
        safe_divide(retained, "buyers").alias("return_rate"),
    )


def compute_repurchase_intervals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and maximum of each product's repurchase intervals.

    A running sum of the days between a user's orders gives each order a day offset. An interval
    is the difference in days between consecutive purchases of a product by the same user.
    """
    order_by = ["order_number", "order_id"]
    gap_days = F.coalesce("days_since_prior_order", F.lit(0.0))
    orders = headers.select("user_id", *order_by, "days_since_prior_order")
    order_days = with_running_sum(orders, ["user_id"], order_by, gap_days, "day")
    order_days = materialize(
        order_days.select("user_id", *order_by, "day"), "dated-orders"
    )
    purchases = order_history(order_days, lines.select("order_id", "product_id"))
    purchases = purchases.withColumn("purchase", F.struct("order_id", "day"))
    # A duplicate line has the same order id as the previous row, so it produces no interval.
    histogram = (
        with_previous(purchases, PAIR_KEYS, order_by, "purchase", "previous")
        .where(F.col("previous.order_id") != F.col("order_id"))
        .groupBy("product_id", (F.col("day") - F.col("previous.day")).alias("days"))
        .count()
    )
    histogram = materialize(histogram, "interval-lengths")

    days = F.col("days")
    count = F.col("count")
    interval_count = F.col("interval_count")
    totals = histogram.groupBy("product_id").agg(F.sum(count).alias("interval_count"))
    cumulative_counts = with_running_sum(
        histogram, ["product_id"], ["days"], count, "place"
    )
    lower_median = F.min(F.when(2 * F.col("place") >= interval_count, days))
    upper_median = F.min(F.when(2 * F.col("place") > interval_count, days))
    return (
        cumulative_counts.join(totals, "product_id")
        .groupBy("product_id", "interval_count")
        .agg(
            (F.sum(days * count) / interval_count).alias("mean_days"),
            ((lower_median + upper_median) / 2).alias("median_days"),
            F.max(days).alias("max_days"),
        )
    )


def compute_reorder_rate_by_time(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute order, user and line counts, basket size and reorder ratio by weekday and hour."""
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_if(is_reorder()).alias("reorders")
    )
    return (
        headers.join(baskets, "order_id")
        .groupBy("order_dow", "order_hour_of_day")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("lines").alias("line_count"),
            F.avg("lines").alias("average_basket"),
            safe_divide(F.sum("reorders"), F.sum("lines")).alias("reorder_ratio"),
        )
    )
