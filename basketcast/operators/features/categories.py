"""Aisle and department features, including each user's favourite categories."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import safe_divide
from basketcast.operators.columns import cast_columns
from basketcast.operators.history import PAIR_KEYS


class CategoryLevel(NamedTuple):
    """A level of the catalog hierarchy: its name, id column and feature name prefix."""

    name: str
    key: str
    prefix: str


AISLE = CategoryLevel("aisle", "aisle_id", "aisle")
DEPARTMENT = CategoryLevel("department", "department_id", "dept")
CATEGORY_LEVELS = (AISLE, DEPARTMENT)


def attach_categories(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's aisle and department ids, dropping products not in the catalog."""
    return df.join(
        catalog.select("product_id", AISLE.key, DEPARTMENT.key), "product_id"
    )


def with_category_level(df: DataFrame, level: CategoryLevel) -> DataFrame:
    """Replace a level's id column with ``category_level`` and ``category_id`` to allow unions."""
    other_columns = [name for name in df.columns if name != level.key]
    return df.select(
        F.lit(level.name).alias("category_level"),
        F.col(level.key).alias("category_id"),
        *other_columns,
    )


def select_train_pairs(pairs: DataFrame, active_users: DataFrame) -> DataFrame:
    """The pairs behind the labelled candidates; each stands for ``train_orders`` of them."""
    return pairs.select(*PAIR_KEYS).join(
        active_users.where(F.col("train_orders") > 0), "user_id"
    )


def compute_category_reorder_ratio(
    train_pairs: DataFrame, products: DataFrame, level: CategoryLevel
) -> DataFrame:
    """Compute each category's reorder ratio, weighting products by labelled candidate count.

    ``products`` holds product statistics and category ids. Candidates are pre-aggregated by
    product, so the join and multiplication process at most one row per product. The weighted sums
    grow quadratically with the data and therefore use exact 38-digit decimals.
    """
    weights = train_pairs.groupBy("product_id").agg(
        F.sum("train_orders").alias("weight")
    )
    weighted = products.join(
        cast_columns(weights, {"weight": "decimal(19,0)"}), "product_id"
    )
    return (
        weighted.groupBy(level.key)
        .agg(
            F.sum(F.col("weight") * F.col("prod_orders")).alias("weighted_lines"),
            F.sum(F.col("weight") * F.col("prod_reorders")).alias("weighted_reorders"),
        )
        .withColumn("reorder_ratio", safe_divide("weighted_reorders", "weighted_lines"))
    )


def compute_category_reach(
    train_pairs: DataFrame, catalog: DataFrame, level: CategoryLevel
) -> DataFrame:
    """Count the distinct users and ``train`` orders that have a candidate in each category.

    Each order belongs to one user, so summing per-user order counts does not double count.
    """
    buyers = attach_categories(train_pairs, catalog).select(
        level.key, "user_id", "train_orders"
    )
    return (
        buyers.distinct()
        .groupBy(level.key)
        .agg(
            F.count("*").alias("user_count"), F.sum("train_orders").alias("order_count")
        )
    )


def compute_category_stats(
    train_pairs: DataFrame,
    product_stats: DataFrame,
    catalog: DataFrame,
    level: CategoryLevel,
    reach: bool = True,
) -> DataFrame:
    """Compute the reorder ratio and optionally the reach of categories with labelled candidates."""
    stats = compute_category_reorder_ratio(
        train_pairs, attach_categories(product_stats, catalog), level
    )
    return (
        stats.join(compute_category_reach(train_pairs, catalog, level), level.key)
        if reach
        else stats
    )


def join_category_stats(
    df: DataFrame, stats: DataFrame, level: CategoryLevel
) -> DataFrame:
    """Join one level's features, dropping rows whose category has no labelled candidates."""
    features = stats.drop("weighted_lines", "weighted_reorders").withColumnsRenamed(
        {
            "user_count": f"{level.prefix}_users",
            "order_count": f"{level.prefix}_ordercnt",
            "reorder_ratio": f"{level.prefix}_reorder_ratio",
        }
    )
    return df.join(features, level.key)


def count_user_category_products(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the distinct products each user has bought in each aisle and each department.

    Rows per user are bounded by the catalog size, so it is safe to repartition by user once.
    Counting, flagging top categories and selecting favourites then need no further shuffle.
    """
    categorized = attach_categories(pairs.select(*PAIR_KEYS), catalog).repartition(
        "user_id"
    )
    categories = categorized.unpivot(
        "user_id",
        [F.col(level.key).alias(level.name) for level in CATEGORY_LEVELS],
        "category_level",
        "category_id",
    )
    return categories.groupBy(*categories.columns).agg(
        F.count("*").alias("product_count")
    )


def mark_top_categories(counts: DataFrame) -> DataFrame:
    """Add ``is_top``, flagging each user's highest count per category level, including ties.

    ``counts`` is the output of ``count_user_category_products``. A window partition has one row
    per category, regardless of the user's purchase volume.
    """
    max_count = F.max("product_count").over(
        Window.partitionBy("user_id", "category_level")
    )
    return counts.withColumn("is_top", F.col("product_count") == max_count)


def user_favourites(counts: DataFrame) -> DataFrame:
    """Return each user's top aisle and top department, breaking ties by lowest id."""
    top_categories = mark_top_categories(counts).where("is_top")
    return top_categories.groupBy("user_id").agg(
        *(
            F.min(
                F.when(F.col("category_level") == level.name, F.col("category_id"))
            ).alias(f"user_fav_{level.prefix}")
            for level in CATEGORY_LEVELS
        )
    )


def join_favourites(df: DataFrame, favourites: DataFrame) -> DataFrame:
    """Join favourite categories, which exist for every user who has bought a catalog product."""
    return df.join(favourites, "user_id")
