"""Diagnostics for validating candidates and their features before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import clip, safe_divide
from basketcast.functions.moments import PAIR_MOMENTS_SCHEMA, pair_moments
from basketcast.operators.features.categories import (
    CATEGORY_LEVELS,
    attach_categories,
    select_train_pairs,
)
from basketcast.operators.features.names import CANDIDATE_KEYS
from basketcast.operators.features.users import get_active_users
from basketcast.operators.history import (
    PAIR_KEYS,
    TRAIN,
    order_history,
    select_target_orders,
)
from basketcast.sources.tables import Tables
from basketcast.sources.workspace import materialize


def compute_candidate_funnel(tables: Tables) -> DataFrame:
    """Return ``candidates``, ``in_catalog`` and ``retained`` counts and a status per target order.

    A candidate is retained if both its categories have statistics, which requires at least one
    labelled candidate in each.
    """
    headers = tables.order_headers
    catalog = tables.products
    history = order_history(headers, tables.prior_lines)
    pairs = materialize(history.select(*PAIR_KEYS).distinct(), "pairs")
    active_users = get_active_users(headers)
    train_products = attach_categories(
        select_train_pairs(pairs, active_users).select("product_id").distinct(), catalog
    )
    train_categories = train_products.select(
        *(level.key for level in CATEGORY_LEVELS)
    ).distinct()
    train_categories = materialize(train_categories, "trained-categories")
    is_retained = F.lit(True)
    for level in CATEGORY_LEVELS:
        is_retained &= F.col(level.key).isin(train_categories.select(level.key))
    products = catalog.select("product_id", is_retained.alias("is_retained"))

    user_counts = (
        pairs.join(products, "product_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("candidates"),
            F.count("is_retained").alias("in_catalog"),
            F.count_if("is_retained").alias("retained"),
        )
        .join(active_users, "user_id", "left_semi")
    )
    count_columns = ["candidates", "in_catalog", "retained"]
    status = (
        F.when(F.col("candidates") == 0, "no_history")
        .when(F.col("in_catalog") == 0, "not_in_catalog")
        .when(F.col("retained") == 0, "no_category_stats")
        .otherwise("ok")
    )
    orders = (
        select_target_orders(headers)
        .join(user_counts, "user_id", "left")
        .fillna(0, count_columns)
    )
    return orders.select(
        "order_id", "user_id", "eval_set", *count_columns, status.alias("status")
    )


def compute_candidate_coverage(tables: Tables) -> DataFrame:
    """Compute, per department, the fraction of ``train`` purchases the user had bought before.

    This is the upper bound on recall for any reorder model.
    """
    headers = tables.order_headers
    prior_pairs = (
        order_history(headers, tables.prior_lines).select(*PAIR_KEYS).distinct()
    )
    purchases = order_history(
        headers.where(F.col("eval_set") == TRAIN),
        tables.train_lines.select(*CANDIDATE_KEYS).distinct(),
    )
    product_counts = (
        purchases.groupBy(*PAIR_KEYS)
        .count()
        .join(prior_pairs.withColumn("is_known", F.lit(True)), PAIR_KEYS, "left")
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("purchases"),
            F.sum(F.when(F.col("is_known"), F.col("count")).otherwise(0)).alias(
                "covered"
            ),
        )
    )
    return (
        product_counts.join(tables.products, "product_id", "left")
        .groupBy("department_id")
        .agg(F.sum("purchases").alias("purchases"), F.sum("covered").alias("covered"))
        .withColumn("coverage", safe_divide("covered", "purchases"))
    )


def profile_features(
    df: DataFrame, features: Sequence[str], group_column: str = "eval_set"
) -> DataFrame:
    """Compute null count, range, mean and population standard deviation per feature and group."""
    value = F.col("value")
    stddev = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))
    profile = _group_by_feature_index(df, features, group_column).agg(
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        stddev.alias("std_value"),
    )
    return _resolve_feature_names(profile, features, "feature")


def approx_feature_quantiles(
    df: DataFrame, features: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature's non-null values using KLL sketches.

    Each ``estimate`` is an observed value. With the default size, its rank error is within 0.02%
    with 99% confidence. Sketches are merged in two stages, so that no single task has to read
    every partition's sketches.
    """
    probabilities = F.lit([percent / 100 for percent in range(1, 100)])
    sketches = (
        _group_by_feature_index(
            df.withColumn("lane", F.spark_partition_id() % 256), features, "lane"
        )
        .agg(
            F.count("value").alias("value_count"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .where(F.col("value_count") > 0)
        .groupBy("feature")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumn(
            "estimates", F.kll_sketch_get_quantile_double("sketch", probabilities)
        )
    )
    quantiles = sketches.select(
        "*", F.posexplode("estimates").alias("place", "estimate")
    )
    return _resolve_feature_names(quantiles, features, "feature").select(
        "feature",
        (F.col("place") + 1).alias("percent_point"),
        "value_count",
        "estimate",
    )


def compute_feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where neither is null.

    The result is null if either column is constant on those rows. Each task computes moments
    about its local means, which are then pooled. This is single-pass and numerically stable.
    """
    names = sorted(columns)
    partial_moments = df.select(
        *(F.col(name).cast("double") for name in names)
    ).mapInArrow(partial(pair_moments, width=len(names)), PAIR_MOMENTS_SCHEMA)
    count = F.col("rows")
    pair_window = Window.partitionBy("a", "b")
    for side in ("a", "b"):
        mean = F.col(f"mean_{side}")
        pooled_mean = safe_divide(
            F.sum(count * mean).over(pair_window), F.sum(count).over(pair_window)
        )
        partial_moments = partial_moments.withColumn(
            f"shift_{side}", mean - pooled_mean
        )

    def pool_moment(left: str, right: str) -> Column:
        mean_correction = count * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        return F.sum(F.col(f"moment_{left}{right}") + mean_correction)

    both_non_constant = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    coefficient = safe_divide(
        pool_moment("a", "b"),
        F.sqrt(pool_moment("a", "a")) * F.sqrt(pool_moment("b", "b")),
    )
    correlations = partial_moments.groupBy(
        F.col("a").alias("feature_a"), F.col("b").alias("feature_b")
    ).agg(
        F.sum(count).alias("row_count"),
        F.when(both_non_constant, clip(coefficient, -1.0, 1.0)).alias("correlation"),
    )
    return _resolve_feature_names(correlations, names, "feature_a", "feature_b")


def _group_by_feature_index(
    df: DataFrame, features: Sequence[str], *group_columns: str
) -> GroupedData:
    """Unpivot the features and group by feature index, which is cheaper than grouping by name."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    return df.select(
        *group_columns, F.posexplode(values).alias("feature", "value")
    ).groupBy(*group_columns, "feature")


def _resolve_feature_names(
    df: DataFrame, features: Sequence[str], *index_columns: str
) -> DataFrame:
    names = F.lit(list(features))
    return df.withColumns(
        {name: F.get(names, F.col(name).cast("int")) for name in index_columns}
    )
