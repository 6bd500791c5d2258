"""Jobs that compute individual feature groups and the full feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.columns import union_all
from basketcast.operators.features import (
    categories,
    incremental,
    pairs,
    products,
    table,
    users,
    variants,
)
from basketcast.operators.features.names import (
    CANDIDATE_KEYS,
    ID_COLUMNS,
    LABEL,
    PRODUCT_FEATURES,
    PROFILE_FEATURES,
    RATE_FEATURES,
)
from basketcast.operators.history import (
    PAIR_KEYS,
    TEST,
    TRAIN,
    order_history,
    select_target_orders,
)
from basketcast.operators.model import boosting
from basketcast.sources import csv_files
from basketcast.sources.batched import compute_content_id
from basketcast.sources.tables import Tables, open_tables
from basketcast.sources.workspace import materialize, output_folder

# An uncompressed feature export is about 50 times the size of its source order lines.
MAX_PLAIN_EXPORT_LINES = 1_000_000


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool | None = None,
) -> DataFrame:
    """Build all 47 features and the label for each reorder candidate, and export them as CSV.

    If ``compress`` is None, the files are gzipped when the history has more than
    ``MAX_PLAIN_EXPORT_LINES`` lines.
    """
    tables = open_tables(spark, data_dir)
    features = materialize(_build_features_clustered_by_product(tables), "features")
    _export_features(features, tables, output_dir, compress)
    return features


def exported_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress: bool | None = None,
) -> DataFrame:
    """Export the feature table as CSV and read it back."""
    tables = open_tables(spark, data_dir)
    features = _build_features_clustered_by_product(tables)
    path = _export_features(features, tables, output_dir, compress)
    return csv_files.scan_csv(spark, path, features.schema)


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the 28 model inputs and the label for each reorder candidate."""
    return table.build_feature_table(open_tables(spark, data_dir))


def train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs and binary label for each training candidate."""
    return table.select_training_rows(prune_features(spark, data_dir))


def test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for each test candidate, ready for scoring."""
    return table.select_scoring_rows(
        table.build_feature_table(open_tables(spark, data_dir), labelled=False)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the feature arrays passed to the model for train and test candidates."""
    eval_set = F.col("eval_set")
    candidates = prune_features(spark, data_dir).where(eval_set.isin(TRAIN, TEST))
    return candidates.select(
        *CANDIDATE_KEYS,
        eval_set,
        boosting.assemble_features().alias("features"),
        F.when(eval_set == TRAIN, F.coalesce(LABEL, F.lit(0))).alias(LABEL),
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's popularity, timing and reorder features."""
    tables = open_tables(spark, data_dir)
    pair_totals = compute_history_totals(tables, descriptive=True)
    features = products.build_product_features(
        pair_totals, tables.order_headers, tables.prior_lines
    )
    return features.select("product_id", *PRODUCT_FEATURES)


def skip_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product reorder features excluding first orders, which cannot contain reorders."""
    options = table.FeatureOptions(skip_first_orders=True)
    pair_totals = pairs.aggregate_pair_totals(
        table.build_purchase_history(open_tables(spark, data_dir), options)
    )
    return products.build_reorder_features(pair_totals).select(
        "product_id", "prod_orders", "prod_distinct_user", *products.REORDER_RATIOS
    )


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order frequency and timing statistics from the order headers."""
    return users.user_order_stats(open_tables(spark, data_dir).order_headers)


def user_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's purchase volume, reorder and new-product statistics."""
    return users.compute_user_basket_stats(
        compute_history_totals(open_tables(spark, data_dir))
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all user features to each target order."""
    tables = open_tables(spark, data_dir)
    pair_totals = compute_history_totals(tables, descriptive=True)
    user_features = users.build_user_features(
        tables.order_headers, pair_totals, descriptive=True
    )
    profiles = users.join_user_features(
        select_target_orders(tables.order_headers), user_features
    )
    return profiles.select("order_id", "user_id", "eval_set", *PROFILE_FEATURES)


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase statistics for each user-product pair in the history."""
    pair_totals = compute_history_totals(open_tables(spark, data_dir))
    return pairs.user_product_stats(pair_totals, "up_mean_gap", "sum_order")


def user_product_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's order rate, recency, order gap and priority relative to its user."""
    tables = open_tables(spark, data_dir)
    pair_totals = materialize(compute_history_totals(tables), "pairs")
    user_features = users.build_user_features(tables.order_headers, pair_totals)
    candidates = table.generate_candidates(
        pair_totals, tables.order_headers, user_features
    )
    return pairs.with_user_product_ratios(candidates).select(
        *CANDIDATE_KEYS, "user_id", "prod_user_mean_days_since_prior", *RATE_FEATURES
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the candidates that were reordered; the others have a null label."""
    tables = open_tables(spark, data_dir)
    labelled_pairs = pairs.attach_labels(
        compute_history_totals(tables), tables.train_lines, tables.order_headers
    )
    return table.generate_candidates(labelled_pairs, tables.order_headers).select(
        *ID_COLUMNS, LABEL
    )


def variant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three alternative feature formulas for every candidate."""
    tables = open_tables(spark, data_dir)
    pair_totals = compute_history_totals(tables).select(
        "user_id", "up_first_order", *products.PAIR_INPUTS
    )
    pair_totals = materialize(pair_totals, "pairs")
    candidates = table.generate_candidates(pair_totals, tables.order_headers)
    return candidates.join(products.product_stats(pair_totals), "product_id").select(
        *CANDIDATE_KEYS,
        "user_id",
        variants.purchases_per_buyer().alias("purchases_per_buyer"),
        variants.inclusive_order_rate().alias("inclusive_order_rate"),
        variants.user_propensity().alias("user_prop"),
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder ratio and reach per aisle and per department over the training candidates.

    The weighted sums use exact 38-digit decimals to avoid 64-bit overflow on large datasets.
    """
    tables = open_tables(spark, data_dir)
    stats_by_level = compute_stats_by_level(tables, materialize_product_totals(tables))
    return union_all(
        categories.with_category_level(stats, level)
        for level, stats in stats_by_level.items()
    )


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each active user's distinct products per category, and flag the top categories."""
    return categories.mark_top_categories(
        _compute_category_counts(open_tables(spark, data_dir))
    )


def user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active user's favourite aisle and department."""
    return categories.user_favourites(
        _compute_category_counts(open_tables(spark, data_dir))
    )


def merge_user_product_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge newly completed orders (``train_lines``) into the stored user-product statistics.

    Only the first run for an ``output_dir`` reads ``prior_lines``, as the initial load. The merge
    is idempotent per ``delivery_id``, which defaults to an id derived from the content.
    ``change_kind`` reports how each pair changed in this delivery or any later one.
    """
    tables = open_tables(spark, data_dir)
    output_path = output_folder(spark, output_dir, "pair-stats")
    totals_table = incremental.open_purchase_totals(spark, f"{output_path}/pairs")
    if not totals_table.has_batch(0):
        incremental.merge_purchases(
            totals_table, table.build_purchase_history(tables), 0
        )
    delivery_id = delivery_id or compute_content_id(tables.train_lines)
    batch_id = totals_table.batch_of(delivery_id)
    new_purchases = order_history(tables.order_headers, tables.train_lines)
    incremental.merge_purchases(totals_table, new_purchases, batch_id, delivery_id)
    return pairs.user_product_stats(
        totals_table.read_changes(batch_id), "sum_order", "change_kind"
    )


def compute_history_totals(tables: Tables, descriptive: bool = False) -> DataFrame:
    """Aggregate the full purchase history by user-product pair."""
    return pairs.aggregate_pair_totals(
        table.build_purchase_history(tables), descriptive
    )


def materialize_product_totals(tables: Tables) -> DataFrame:
    """Materialize the pair-total columns needed for product statistics so they can be reused."""
    return materialize(
        compute_history_totals(tables).select("user_id", *products.PAIR_INPUTS), "pairs"
    )


def compute_stats_by_level(
    tables: Tables, pair_totals: DataFrame
) -> dict[categories.CategoryLevel, DataFrame]:
    """Compute all aisle and department statistics from ``materialize_product_totals`` output."""
    train_pairs = categories.select_train_pairs(
        pair_totals, users.get_active_users(tables.order_headers)
    )
    product_stats = products.product_stats(pair_totals)
    return {
        level: categories.compute_category_stats(
            train_pairs, product_stats, tables.products, level
        )
        for level in categories.CATEGORY_LEVELS
    }


def _build_features_clustered_by_product(tables: Tables) -> DataFrame:
    """Build the full feature table, sorted by product within each partition.

    Product features make up half of each row, so clustering by product improves compression.
    """
    return table.build_feature_table(tables, descriptive=True).sortWithinPartitions(
        "product_id"
    )


def _export_features(
    features: DataFrame, tables: Tables, output_dir: str | None, compress: bool | None
) -> str:
    if compress is None:
        compress = _has_more_rows(tables.prior_lines, MAX_PLAIN_EXPORT_LINES)
    output_path = output_folder(features.sparkSession, output_dir, "features")
    return csv_files.write_features(features, output_path, compress)


def _has_more_rows(rows: DataFrame, count: int) -> bool:
    """Check for more than ``count`` rows, stopping early to avoid a full count."""
    return rows.select().offset(count).first() is not None


def _compute_category_counts(tables: Tables) -> DataFrame:
    """Count distinct products per category for each user with both a prior and a target order."""
    counts = categories.count_user_category_products(
        compute_history_totals(tables).select(*PAIR_KEYS), tables.products
    )
    return counts.join(
        users.get_active_users(tables.order_headers), "user_id", "left_semi"
    )
