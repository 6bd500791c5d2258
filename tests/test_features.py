"""Test the worked example's features against hand-computed values."""

import pytest
from pytest import approx

from basketcast.operators.features import categories, table
from basketcast.operators.features.names import FEATURES, MODEL_INPUTS
from basketcast.plans import feature_steps, features, history, ingestion, insights
from basketcast.sources.tables import open_tables, create_local_table
from tests.shops import WORKED_EXAMPLE
from tests.support import assert_same_table, collect_sorted_rows, write_tables


def assert_rows(df, expected):
    assert collect_sorted_rows(df) == [approx(row) for row in expected]


def test_model_uses_28_of_47_features():
    assert (len(set(FEATURES)), len(MODEL_INPUTS)) == (47, 28)


def test_product_features(spark, worked_shop):
    # Product 30 is bought at hours 10 and 15: the mean of 12.5 rounds to 12 (half to even).
    assert_rows(
        features.product_features(spark, worked_shop),
        [
            (10, 5, 3, 5, 1, 2, 12, 104 / 107, 106 / 107, 1 / 3, 2 / 3, 2 / 5, 4 / 5),
            (11, 2, 1, 2, 2, 2, 10, 104 / 107, 105 / 107, 1, 1, 1 / 2, 1 / 2),
            (20, 3, 2, 3, 1, 2, 10, 103 / 107, 106 / 107, 1 / 2, 1 / 2, 1 / 3, 1 / 3),
            (30, 2, 2, 2, 2, 4, 12, 104 / 107, 1, 0, 0, 0, 0),
        ],
    )


def test_user_profiles(spark, worked_shop):
    assert_rows(
        features.user_profile(spark, worked_shop),
        [
            (
                110,
                1,
                "train",
                3,
                21,
                10.5,
                105 / 107,
                1,
                9,
                6,
                3,
                3 / 4,
                2,
                3,
                12,
                2,
                5,
            ),
            (111, 2, "test", 2, 0, 0, 106 / 107, 2, 10, 4, 3, 1 / 2, 2, 3, 6, 2, 30),
            (112, 3, "train", 1, 0, None, 104 / 107, 6, 20, 1, 1, None, 1, 1, 1, 1, 3),
            (113, 4, "test", 1, 0, None, 1, 5, 15, 1, 1, None, 1, 1, 1, 1, 9),
        ],
    )


def test_user_product_ratios(spark, worked_shop):
    assert_rows(
        features.user_product_ratios(spark, worked_shop),
        [
            (110, 10, 1, 3 / 2, 1 / 2, 1, 0, 3 / 2, 5 / 3, 1, 5 / 12, 4 / 9),
            (110, 11, 1, 3 / 2, 1 / 2, 2 / 3, 0, 2, 3 / 2, 1, 1 / 4, 1 / 2),
            (110, 20, 1, 0, 1 / 2, 1 / 3, 2, 1 / 2, 0, 1 / 3, 0, 2),
            (111, 10, 2, 0, 1, 1 / 2, 0, 0, 0, 1, 0, 1),
            (111, 20, 2, 0, 1, 1, 0, 2, 1, 1, 1 / 3, 1 / 2),
            (111, 30, 2, 0, 1, 1 / 2, 1, 1, 0, 1 / 2, 0, 2),
            (112, 10, 3, 0, 0, 1, 0, 0, 0, 1, 0, 1),
            (113, 30, 4, 0, 0, 1, 0, 0, 0, 1, 0, 1),
        ],
    )


def test_category_ratios_count_product_once_per_train_candidate(spark, worked_shop):
    # Computed over unweighted order lines, the ratio for aisle 1 would be 3/7.
    assert_rows(
        features.category_stats(spark, worked_shop),
        [
            ("aisle", 1, 12, 5, 5 / 12, 2, 2),
            ("aisle", 2, 3, 1, 1 / 3, 1, 1),
            ("department", 1, 12, 5, 5 / 12, 2, 2),
            ("department", 2, 3, 1, 1 / 3, 1, 1),
        ],
    )


def test_category_ratio_avoids_int64_overflow(spark):
    train_df = create_local_table(
        spark, [(1, 10**12)], "product_id long, train_orders long"
    )
    products_df = create_local_table(
        spark,
        [(1, 7, 4 * 10**12, 10**12)],
        "product_id long, aisle_id long, prod_orders long, prod_reorders long",
    )
    stats_df = categories.compute_category_reorder_ratio(
        train_df, products_df, categories.AISLE
    )
    assert collect_sorted_rows(stats_df) == [(7, 4 * 10**24, 10**24, 0.25)]


def test_user_favourites_break_ties_by_lowest_id(spark, worked_shop):
    favourites_df = features.user_favourites(spark, worked_shop)
    assert collect_sorted_rows(favourites_df) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 1),
        (4, 3, 2),
    ]


def test_train_labels(spark, worked_shop):
    labels_df = features.train_set(spark, worked_shop).select(
        "order_id", "product_id", "reordered"
    )
    assert collect_sorted_rows(labels_df) == [
        (110, 10, 1),
        (110, 11, 0),
        (110, 20, 0),
        (112, 10, 0),
    ]


def test_drops_candidates_in_aisles_without_train_buyers(spark, worked_shop):
    candidates_df = features.test_set(spark, worked_shop).select(
        "order_id", "product_id"
    )
    assert collect_sorted_rows(candidates_df) == [(111, 10), (111, 20)]
    dropped_df = insights.candidate_funnel(spark, worked_shop).where("status <> 'ok'")
    assert collect_sorted_rows(dropped_df) == [
        (113, 4, "test", 1, 1, 0, "no_category_stats")
    ]


def test_features_have_no_label_leakage(spark, worked_shop, tmp_path):
    relabelled_dir = write_tables(
        tmp_path, {**WORKED_EXAMPLE, "train_lines": [(112, 10, 1, 1)] * 3}
    )
    assert_same_table(
        features.train_set(spark, relabelled_dir).drop("reordered"),
        features.train_set(spark, worked_shop).drop("reordered"),
    )


def test_feature_options_override_default_formulas(spark, worked_shop):
    options = table.FeatureOptions(
        purchases_per_buyer=True, inclusive_order_rate=True, user_propensity=True
    )
    features_df = table.build_feature_table(
        open_tables(spark, worked_shop), options=options
    )
    changed_columns = [
        "prod_reorder_times",
        "up_order_rate_since_first_order",
        "user_prop",
    ]
    assert_rows(
        features_df.where("order_id = 110").select("product_id", *changed_columns),
        [(10, 5 / 3, 1, 3), (11, 2, 1, 4 / 3), (20, 3 / 2, 1 / 3, 1 / 3)],
    )


@pytest.mark.parametrize("option", ["skip_first_orders", "skip_lowest_order_ids"])
def test_skipped_orders_produce_no_candidates(spark, worked_shop, option):
    options = table.FeatureOptions(**{option: True})
    features_df = table.build_feature_table(
        open_tables(spark, worked_shop), options=options
    )
    counts_df = features_df.select("order_id", "product_id", "up_orders", "user_orders")
    assert collect_sorted_rows(counts_df) == [
        (110, 10, 2, 3),
        (110, 11, 2, 3),
        (111, 10, 1, 2),
    ]


def test_selects_reorder_and_new_product_lines(spark, worked_shop):
    def collect_lines(job):
        return collect_sorted_rows(
            job(spark, worked_shop).select("user_id", "order_number", "product_id")
        )

    assert collect_lines(history.reorder_lines) == [
        (1, 2, 10),
        (1, 3, 10),
        (1, 3, 11),
        (2, 2, 20),
    ]
    # Products in a user's first order do not count as new products.
    assert collect_lines(history.new_product_lines) == [(1, 2, 11), (2, 2, 10)]


def test_optional_features_are_null_for_unmatched_candidates(spark, worked_shop):
    recency_df = feature_steps.reorder_recency(spark, worked_shop)
    assert collect_sorted_rows(recency_df) == [(1, 10, 2 + 3), (1, 11, 3), (2, 20, 2)]
    assert collect_sorted_rows(feature_steps.user_new_products(spark, worked_shop)) == [
        (1, 1),
        (2, 1),
    ]

    joined_df = feature_steps.join_optional_features(spark, worked_shop)
    assert collect_sorted_rows(
        joined_df.select("order_id", "product_id", "sum_order", "user_new_products")
    ) == [
        *[(110, 10, 5, 1), (110, 11, 3, 1), (110, 20, None, 1)],
        *[(111, 10, None, 1), (111, 20, 2, 1), (111, 30, None, 1)],
        *[(112, 10, None, None), (113, 30, None, None)],
    ]


def test_enrich_catalog_drops_products_with_unknown_categories(spark, tmp_path):
    products = [
        *WORKED_EXAMPLE["products"],
        (50, "No aisle", 9, 1),
        (60, "No department", 1, 9),
    ]
    data_dir = write_tables(tmp_path, {**WORKED_EXAMPLE, "products": products})
    assert collect_sorted_rows(ingestion.enrich_catalog(spark, data_dir)) == [
        (10, "Apple", "fruit", "produce"),
        (11, 'Pear, 3" wide', "fruit", "produce"),
        (20, "Whole Milk", "milk", "drinks"),
        (30, "Thé Vert", "tea", "drinks"),
        (40, "Plum", "fruit", "produce"),
    ]


def test_casts_ids_to_string_and_truncates_fractional_days(spark, worked_shop):
    cadence_df = feature_steps.whole_day_rhythm(spark, worked_shop)
    expected = [("1", 3, 21, 10), ("2", 2, 0, 0), ("3", 1, 0, None), ("4", 1, 0, None)]
    assert collect_sorted_rows(cadence_df) == expected
