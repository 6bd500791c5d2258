"""Feature table assembly: one row per target order and product the user previously bought."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import history
from basketcast.operators.columns import fill_missing
from basketcast.operators.features import categories, variants
from basketcast.operators.features.names import (
    CANDIDATE_KEYS,
    FEATURES,
    ID_COLUMNS,
    LABEL,
    MODEL_INPUTS,
)
from basketcast.operators.features.pairs import (
    attach_labels,
    aggregate_pair_totals,
    with_user_product_ratios,
)
from basketcast.operators.features.products import (
    build_product_features,
    build_reorder_features,
)
from basketcast.operators.features.users import (
    get_active_users,
    build_user_features,
    user_order_stats,
    join_user_features,
)
from basketcast.session import run_concurrently
from basketcast.sources.lookups import build_id_pushdown_filter, write_for_lookups
from basketcast.sources.sizing import broadcast_if_small
from basketcast.sources.tables import Tables, read_table, session_for
from basketcast.sources.workspace import materialize


@dataclass(frozen=True)
class FeatureOptions:
    """Optional changes to the standard features, all disabled by default.

    The two ``skip_*`` options filter the purchase history. ``purchases_per_buyer`` and
    ``inclusive_order_rate`` each replace a formula with its variant, keeping the column name.
    ``user_propensity`` adds the model input ``user_prop``.
    """

    skip_first_orders: bool = False
    skip_lowest_order_ids: bool = False
    purchases_per_buyer: bool = False
    inclusive_order_rate: bool = False
    user_propensity: bool = False

    def columns(self, descriptive: bool = False) -> tuple[str, ...]:
        """Return the model input names, or all feature names if ``descriptive`` is set."""
        base_columns = FEATURES if descriptive else MODEL_INPUTS
        return (*base_columns, "user_prop") if self.user_propensity else base_columns


DEFAULT_FEATURE_OPTIONS = FeatureOptions()


def select_history_headers(tables: Tables, options: FeatureOptions) -> DataFrame:
    """Return the order headers for the purchase history, excluding any skipped by ``options``."""
    headers = tables.order_headers
    if options.skip_first_orders:
        headers = history.skip_first_orders(headers)
    if options.skip_lowest_order_ids:
        headers = history.skip_lowest_order_ids(headers, tables.prior_lines)
    return headers


def build_purchase_history(
    tables: Tables, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> DataFrame:
    """Join the prior order lines to the headers from ``select_history_headers``."""
    return history.order_history(
        select_history_headers(tables, options), tables.prior_lines
    )


def generate_candidates(
    pairs: DataFrame, headers: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Join each target order to its user's purchased products and features from ``users``.

    ``users`` defaults to the order count of every user with a prior order.
    """
    if users is None:
        users = user_order_stats(headers).select("user_id", "user_orders")
    # Materialize first so that Spark can use a broadcast join or split a skewed user's partition.
    profiles = materialize(
        join_user_features(history.select_target_orders(headers), users), "profiles"
    )
    return pairs.join(profiles, "user_id")


def join_candidate_features(
    pairs: DataFrame, headers: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the candidates with their user-product, user and product features."""
    return generate_candidates(pairs, headers, users).join(products, "product_id")


def join_optional_features(
    candidates: DataFrame, reorder_recency: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Left join ``sum_order`` and ``user_new_products``, which exist for only some candidates."""
    with_recency = candidates.join(reorder_recency, history.PAIR_KEYS, "left")
    return with_recency.join(new_products, "user_id", "left")


@dataclass(frozen=True)
class FeatureStore:
    """Features available before a target order arrives, with one table per grain.

    Category features are stored with the products and favourites with the users, so the wide
    candidate rows are built only in the final step and are never aggregated or self-joined.
    """

    pairs: DataFrame
    products: DataFrame
    users: DataFrame

    @classmethod
    def build(
        cls,
        tables: Tables,
        *,
        descriptive: bool = False,
        labelled: bool = True,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    ) -> FeatureStore:
        """Build the feature store, joining the order lines to their headers only once."""
        history_headers = select_history_headers(tables, options)
        pairs = aggregate_pair_totals(
            history.order_history(history_headers, tables.prior_lines), descriptive
        )
        if labelled:
            # The pairs are still partitioned by the label join key here, which avoids a shuffle.
            pairs = attach_labels(pairs, tables.train_lines, tables.order_headers)
        pairs = materialize(pairs, "pairs")
        products, users = run_concurrently(
            pairs.sparkSession,
            lambda: _build_product_dimension(
                tables, history_headers, pairs, descriptive
            ),
            lambda: _build_user_dimension(tables, pairs, descriptive),
        )
        return cls(pairs, products, users)

    def save(self, path: str) -> FeatureStore:
        """Write the three tables to a new directory, optimized for lookups, and reload them."""
        partitioned_pairs = self.pairs.repartitionByRange(*history.PAIR_KEYS)
        write_for_lookups(partitioned_pairs, f"{path}/pair_features.parquet", "user_id")
        write_for_lookups(
            self.products, f"{path}/product_features.parquet", "product_id"
        )
        write_for_lookups(self.users, f"{path}/user_features.parquet", "user_id")
        return self.load(self.pairs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStore:
        """Load a feature store written by ``save``."""
        session = session_for(spark, path, "pair_features")
        return cls(
            read_table(session, path, "pair_features"),
            read_table(session, path, "product_features"),
            read_table(session, path, "user_features"),
        )

    def near(self, headers: DataFrame) -> FeatureStore:
        """Prune the store with a pushdown filter on the users in a small batch of orders.

        The filter is approximate, so some rows for other users may remain.
        """
        user_filter = build_id_pushdown_filter(headers, "user_id")
        return FeatureStore(
            self.pairs.where(user_filter), self.products, self.users.where(user_filter)
        )

    def candidates(
        self, headers: DataFrame, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
    ) -> DataFrame:
        """Return the candidates for the target orders in ``headers``, with all stored features."""
        products = broadcast_if_small(self.products)
        df = join_candidate_features(self.pairs, headers, self.users, products)
        df = with_user_product_ratios(df)
        if options.purchases_per_buyer:
            df = df.withColumn("prod_reorder_times", variants.purchases_per_buyer())
        if options.inclusive_order_rate:
            df = df.withColumn(
                "up_order_rate_since_first_order", variants.inclusive_order_rate()
            )
        if options.user_propensity:
            df = df.withColumn("user_prop", variants.user_propensity())
        return df


def build_feature_table(
    tables: Tables,
    *,
    descriptive: bool = False,
    labelled: bool = True,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
) -> DataFrame:
    """Build the table of identifiers, features and labels for all target order candidates.

    Computes the 28 model inputs by default, or all 47 features if ``descriptive`` is set. The
    label is null where the user has no train line for the product.
    """
    store = FeatureStore.build(
        tables, descriptive=descriptive, labelled=labelled, options=options
    )
    candidates = store.candidates(tables.order_headers, options)
    return prune_features(candidates, options.columns(descriptive))


def prune_features(
    candidates: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Select the identifiers, ``features`` in the given order, and the label if present."""
    label_cols = [LABEL] if LABEL in candidates.columns else []
    return candidates.select(*ID_COLUMNS, *features, *label_cols)


def select_labelled_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates for ``train`` orders, filling null labels with 0 (not purchased)."""
    return fill_missing(candidates.where(F.col("eval_set") == history.TRAIN), [LABEL])


def select_training_rows(
    candidates: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the training set: keys, model inputs and a 0/1 label."""
    return select_labelled_candidates(candidates).select(
        *CANDIDATE_KEYS, *input_cols, LABEL
    )


def select_scoring_rows(
    candidates: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the scoring set: keys and model inputs of the candidates for ``test`` orders."""
    return candidates.where(F.col("eval_set") == history.TEST).select(
        *CANDIDATE_KEYS, *input_cols
    )


def _build_product_dimension(
    tables: Tables, history_headers: DataFrame, pairs: DataFrame, descriptive: bool
) -> DataFrame:
    """Build product and category features for catalog products that have category statistics."""
    if descriptive:
        stats = build_product_features(pairs, history_headers, tables.prior_lines)
    else:
        stats = build_reorder_features(pairs)
    catalog = broadcast_if_small(tables.products)
    train_pairs = categories.select_train_pairs(
        pairs, get_active_users(tables.order_headers)
    )
    products = categories.attach_categories(stats, catalog)
    for level in categories.CATEGORY_LEVELS:
        level_stats = categories.compute_category_stats(
            train_pairs, stats, catalog, level, reach=descriptive
        )
        products = categories.join_category_stats(products, level_stats, level)
    return materialize(products, "products")


def _build_user_dimension(
    tables: Tables, pairs: DataFrame, descriptive: bool
) -> DataFrame:
    """Build the user features, including favourite categories if ``descriptive`` is set."""
    users = build_user_features(tables.order_headers, pairs, descriptive)
    if descriptive:
        counts = categories.count_user_category_products(
            pairs, broadcast_if_small(tables.products)
        )
        users = categories.join_favourites(users, categories.user_favourites(counts))
    return materialize(users, "users")
