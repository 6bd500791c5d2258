"""Build, filter and sort the purchase history: order lines joined to their headers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators.columns import cast_columns, fill_missing
from basketcast.operators.groups import (
    find_oversized_keys,
    with_group_aggregate,
    with_row_number,
)
from basketcast.sources.workspace import materialize

PRIOR, TRAIN, TEST = "prior", "train", "test"
PAIR_KEYS = ["user_id", "product_id"]

_HISTORY_SORT_KEYS = ["user_id", "order_number", "product_id"]


def is_prior() -> Column:
    """Match prior order headers. Any other ``eval_set`` marks a target order."""
    return F.col("eval_set") == PRIOR


def is_reorder() -> Column:
    """Match order lines flagged as reorders in the source data."""
    return F.col("reordered") == 1


def is_later_order() -> Column:
    """Match orders after a user's first, where a reorder is possible."""
    return F.col("order_number") > 1


def is_new_product() -> Column:
    """Match order lines where a returning user bought a product for the first time."""
    return is_later_order() & ~is_reorder()


def select_prior_orders(headers: DataFrame) -> DataFrame:
    """Return the headers of prior orders."""
    return headers.where(is_prior())


def select_target_orders(headers: DataFrame) -> DataFrame:
    """Return the target orders with their only known feature: days since the previous order."""
    return headers.where(~is_prior()).select(
        "user_id",
        "order_id",
        "eval_set",
        F.col("days_since_prior_order").alias("time_since_last_order"),
    )


def order_history(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join order lines to their headers, preserving duplicate lines."""
    return headers.join(lines, "order_id")


def attach_user(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``user_id`` to each line, or null if no header matches. The row count is preserved."""
    return lines.join(headers.select("order_id", "user_id"), "order_id", "left")


def select_reorder_lines(history: DataFrame) -> DataFrame:
    """Return the order lines flagged as reorders."""
    return history.where(is_reorder())


def count_reorders(headers: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Return every ``train`` order with ``reorders``, its count of distinct reordered products."""
    product_count = F.count_distinct("product_id").alias("reorders")
    counts = select_reorder_lines(train_lines).groupBy("order_id").agg(product_count)
    train_orders = headers.where(F.col("eval_set") == TRAIN).select("order_id")
    return fill_missing(train_orders.join(counts, "order_id", "left"), ["reorders"])


def select_new_product_lines(history: DataFrame) -> DataFrame:
    """Return first-time purchases made after the user's first order."""
    return history.where(is_new_product())


def sort_history(history: DataFrame) -> DataFrame:
    """Sort the history by user, order number and product. The input should be materialized."""
    if find_oversized_keys(history, _HISTORY_SORT_KEYS) is None:
        return history.orderBy(*_HISTORY_SORT_KEYS)
    return build_purchase_sequence(history).select(*history.columns)


def build_purchase_sequence(history: DataFrame) -> DataFrame:
    """Sort the history and add ``product_time``, the purchase number per user-product pair.

    Numbering and sorting share a single shuffle unless a user has too many rows for one task.
    ``history`` is first sampled to detect skew, so it should be materialized.
    """
    order_by = [
        "order_number",
        "order_id",
        F.col("add_to_cart_order").asc_nulls_last(),
        "reordered",
    ]
    if find_oversized_keys(history, ["user_id"]) is not None:
        numbered = with_row_number(history, PAIR_KEYS, order_by, "product_time")
        # Break ties on the purchase number so that even duplicate lines spread across tasks.
        sorted_history = numbered.orderBy(*_HISTORY_SORT_KEYS, "product_time")
        return cast_columns(sorted_history, {"product_time": "int"})
    product_time = F.row_number().over(
        Window.partitionBy(*PAIR_KEYS).orderBy(*order_by)
    )
    partitioned = history.repartitionByRange("user_id").withColumn(
        "product_time", product_time
    )
    return partitioned.sortWithinPartitions(*_HISTORY_SORT_KEYS)


def skip_first_orders(orders: DataFrame) -> DataFrame:
    """Drop first orders from headers or history, since they can only dilute reorder rates."""
    return orders.where(is_later_order())


def skip_lowest_order_ids(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop the header with the lowest ``order_id`` among each user's non-empty orders.

    Filtering the headers leaves a single join for the much larger lines table, and materializing
    the result lets Spark split any skewed partitions in that join.
    """
    non_empty_orders = headers.join(
        lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    min_ids = non_empty_orders.groupBy("user_id").agg(
        F.min("order_id").alias("order_id")
    )
    return materialize(
        headers.join(min_ids.select("order_id"), "order_id", "left_anti"), "headers"
    )


class HoldoutTables(NamedTuple):
    """Order tables with each user's last prior order held out as their ``train`` order."""

    order_headers: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame


def hold_out_last_orders(headers: DataFrame, lines: DataFrame) -> HoldoutTables:
    """Drop the target orders and relabel each user's last prior order as ``train``."""
    prior_orders = select_prior_orders(headers)
    last_order_id = F.max(F.struct("order_number", "order_id"))["order_id"].alias(
        "order_id"
    )
    holdout_ids = materialize(
        prior_orders.groupBy("user_id").agg(last_order_id).select("order_id"),
        "last-orders",
    )
    flagged = prior_orders.join(
        holdout_ids.withColumn("relabelled", F.lit(TRAIN)), "order_id", "left"
    )
    relabelled = flagged.withColumn("eval_set", F.coalesce("relabelled", "eval_set"))
    return HoldoutTables(
        materialize(relabelled.drop("relabelled"), "rewound-headers"),
        lines.join(holdout_ids, "order_id", "left_anti"),
        lines.join(holdout_ids, "order_id", "left_semi"),
    )


def find_inconsistent_reorder_flags(history: DataFrame) -> DataFrame:
    """Return lines whose ``reordered`` flag contradicts the history, with ``first_order_number``.

    A line is an actual reorder if the user bought the product in an order with a lower number.
    """
    lines = history.select(*PAIR_KEYS, "order_id", "order_number", "reordered")
    lines = with_group_aggregate(
        lines, PAIR_KEYS, F.min("order_number"), "first_order_number"
    )
    return lines.where(
        is_reorder() != (F.col("order_number") > F.col("first_order_number"))
    )
