"""Jobs that expose intermediate steps of the feature pipeline, for debugging unexpected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import round_half_even
from basketcast.operators import columns
from basketcast.operators.features import (
    categories,
    pairs,
    products,
    table,
    users,
    variants,
)
from basketcast.operators.features.names import (
    CANDIDATE_KEYS,
    ID_COLUMNS,
    PRODUCT_FEATURES,
    PROFILE_FEATURES,
)
from basketcast.operators.history import PAIR_KEYS
from basketcast.plans import features
from basketcast.sources.tables import Tables, open_tables
from basketcast.sources.workspace import materialize

_OPTIONAL_FEATURES = ("sum_order", "user_new_products")


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's line, buyer and reorder counts, and mean cart position and order time."""
    tables = open_tables(spark, data_dir)
    totals = features.compute_history_totals(tables, descriptive=True)
    stats = products.product_stats(totals, descriptive=True)
    return products.with_distinct_orders(
        stats, tables.order_headers, tables.prior_lines
    )


def product_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four reorder ratios for each product."""
    ratios = products.build_reorder_features(
        features.compute_history_totals(open_tables(spark, data_dir))
    )
    return ratios.select("product_id", *products.REORDER_RATIOS)


def max_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order id in the purchase history, used to normalize other order ids."""
    history = table.build_purchase_history(open_tables(spark, data_dir))
    return pairs.get_max_order_id(
        history.select(F.col("order_id").alias("max_order_id"))
    )


def order_id_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each product's mean and maximum order id by the maximum in the purchase history."""
    totals = features.compute_history_totals(
        open_tables(spark, data_dir), descriptive=True
    )
    stats = products.product_stats(totals, descriptive=True)
    order_ids = stats.select("product_id", "mean_order_id", "max_order_id")
    normalized = products.with_order_recency(order_ids)
    return normalized.select("product_id", "prod_mean_order", "prod_recent_order")


def typical_cart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean cart position before and after rounding half to even."""
    mean = F.avg("add_to_cart_order")
    by_product = table.build_purchase_history(open_tables(spark, data_dir)).groupBy(
        "product_id"
    )
    return by_product.agg(
        mean.alias("mean_position"), round_half_even(mean).alias("position")
    )


def whole_day_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order cadence with a string id and integer days, for export to other systems."""
    column_types = {
        "user_id": "string",
        "user_orders": "long",
        "user_period": "long",
        "user_mean_days_since_prior": "long",
    }
    return columns.cast_columns(
        features.user_order_stats(spark, data_dir), column_types
    ).select(*column_types)


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average basket size, in lines per prior order."""
    return _build_user_features(open_tables(spark, data_dir)).select(
        "user_id", "user_orders", "user_total_products", "user_average_basket"
    )


def user_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new products each user bought after their first order, omitting users with none."""
    return users.user_new_products(
        table.build_purchase_history(open_tables(spark, data_dir))
    )


def new_product_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's new products per order, excluding the first order."""
    return _build_user_features(open_tables(spark, data_dir)).select(
        "user_id", "user_orders", "user_new_products", "first_orders"
    )


def reorder_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the order numbers of the reorders for each user-product pair."""
    return pairs.compute_reorder_recency(
        table.build_purchase_history(open_tables(spark, data_dir))
    )


def join_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user-product, product and user features, before candidates are filtered by the catalog."""
    tables = open_tables(spark, data_dir)
    totals = materialize(
        features.compute_history_totals(tables, descriptive=True), "pairs"
    )
    candidates = table.join_candidate_features(
        pairs.with_cart_position(totals),
        tables.order_headers,
        users.build_user_features(tables.order_headers, totals, descriptive=True),
        products.build_product_features(
            totals, tables.order_headers, tables.prior_lines
        ),
    )
    return candidates.select(
        *ID_COLUMNS, *pairs.PURCHASE_STATS, *PRODUCT_FEATURES, *PROFILE_FEATURES
    )


def join_optional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the two optional features, leaving nulls for unmatched candidates."""
    tables = open_tables(spark, data_dir)
    totals = features.compute_history_totals(tables).select(
        *PAIR_KEYS, "reorders", "sum_order", "new_lines"
    )
    totals = materialize(totals, "pairs")
    new_products_by_user = totals.where("new_lines > 0").groupBy("user_id")
    candidates = table.join_optional_features(
        _build_candidate_ids(tables, totals),
        totals.where("reorders > 0").select(*PAIR_KEYS, "sum_order"),
        new_products_by_user.agg(F.sum("new_lines").alias("user_new_products")),
    )
    return candidates.select(*ID_COLUMNS, *_OPTIONAL_FEATURES)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the two optional features with 0."""
    return columns.fill_missing(
        join_optional_features(spark, data_dir), _OPTIONAL_FEATURES
    )


def labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates of train orders with their binary label."""
    return table.select_labelled_candidates(features.attach_labels(spark, data_dir))


def attach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add aisle and department ids to each candidate in the catalog."""
    tables = open_tables(spark, data_dir)
    return _build_candidates_with_categories(
        tables, features.compute_history_totals(tables)
    )


def aisle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aisle's reorder ratio and reach over the train candidates."""
    return _select_category_level(
        features.category_stats(spark, data_dir), categories.AISLE
    )


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's reorder ratio and reach over the train candidates."""
    return _select_category_level(
        features.category_stats(spark, data_dir), categories.DEPARTMENT
    )


def category_reorder_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder ratio of every aisle and department, as used by the model."""
    stats = features.category_stats(spark, data_dir)
    return stats.select("category_level", "category_id", "reorder_ratio")


def join_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the six category features, dropping candidates whose category has no training data."""
    tables = open_tables(spark, data_dir)
    totals = features.materialize_product_totals(tables)
    candidates = _build_candidates_with_categories(tables, totals)
    for level, stats in features.compute_stats_by_level(tables, totals).items():
        candidates = categories.join_category_stats(candidates, stats, level).drop(
            level.key
        )
    return candidates


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each active user's top categories by product count, including ties."""
    return features.user_category_counts(spark, data_dir).where("is_top").drop("is_top")


def favourite_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active user's favourite aisle."""
    return features.user_favourites(spark, data_dir).select("user_id", "user_fav_aisle")


def favourite_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active user's favourite department."""
    return features.user_favourites(spark, data_dir).select("user_id", "user_fav_dept")


def join_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user's favourite aisle and department to each candidate in the catalog."""
    tables = open_tables(spark, data_dir)
    user_products = materialize(
        features.compute_history_totals(tables).select(*PAIR_KEYS), "pairs"
    )
    counts = categories.count_user_category_products(user_products, tables.products)
    categorized = _build_candidates_with_categories(tables, user_products)
    candidates = categories.join_favourites(
        categorized, categories.user_favourites(counts)
    )
    return candidates.select(*ID_COLUMNS, "user_fav_aisle", "user_fav_dept")


def purchases_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average purchases per buyer, including the first purchase."""
    stats = products.product_stats(
        features.compute_history_totals(open_tables(spark, data_dir))
    )
    return stats.select(
        "product_id", variants.purchases_per_buyer().alias("purchases_per_buyer")
    )


def inclusive_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's purchases per order, from its first purchase onward (inclusive)."""
    rate = variants.inclusive_order_rate().alias("inclusive_order_rate")
    return _build_candidates_with_counts(open_tables(spark, data_dir)).select(
        *CANDIDATE_KEYS, "user_id", rate
    )


def user_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's purchase rate weighted by its number of purchases."""
    propensity = variants.user_propensity().alias("user_prop")
    return _build_candidates_with_counts(open_tables(spark, data_dir)).select(
        *CANDIDATE_KEYS, "user_id", propensity
    )


def _build_candidates_with_counts(tables: Tables) -> DataFrame:
    return table.generate_candidates(
        features.compute_history_totals(tables), tables.order_headers
    )


def _build_candidate_ids(tables: Tables, totals: DataFrame) -> DataFrame:
    return table.generate_candidates(totals, tables.order_headers).select(*ID_COLUMNS)


def _build_candidates_with_categories(tables: Tables, totals: DataFrame) -> DataFrame:
    categorized = categories.attach_categories(
        _build_candidate_ids(tables, totals), tables.products
    )
    return categorized.select(
        *ID_COLUMNS, *(level.key for level in categories.CATEGORY_LEVELS)
    )


def _build_user_features(tables: Tables) -> DataFrame:
    return users.build_user_features(
        tables.order_headers, features.compute_history_totals(tables)
    )


def _select_category_level(
    stats: DataFrame, level: categories.CategoryLevel
) -> DataFrame:
    level_stats = stats.where(F.col("category_level") == level.name).drop(
        "category_level"
    )
    return level_stats.withColumnRenamed("category_id", level.key)
