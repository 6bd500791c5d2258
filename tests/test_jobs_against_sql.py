"""Check that every job with an exact result matches its reference SQL query."""

import pytest

from basketcast.plans import (
    baskets,
    baskets_sql,
    evaluation,
    evaluation_sql,
    feature_steps,
    feature_steps_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    insights,
    insights_sql,
    layouts,
)
from tests.support import assert_same_table, run_sql

REFERENCE_QUERIES = {
    ingestion.scan_orders_csv: ingestion_sql.PARSED_ORDERS,
    ingestion.scan_lines_csv: ingestion_sql.PARSED_LINES,
    ingestion.scan_catalog_csv: ingestion_sql.PARSED_CATALOG,
    ingestion.infer_csv_types: ingestion_sql.INFERRED_TYPES,
    ingestion.upsert_catalog: ingestion_sql.MERGED_CATALOG,
    ingestion.validate_inputs: ingestion_sql.INPUT_VIOLATIONS,
    ingestion.quarantine_lines: ingestion_sql.LINE_STATUS,
    ingestion.enrich_catalog: ingestion_sql.ENRICHED_CATALOG,
    ingestion.encode_categories: ingestion_sql.CATEGORY_CODES,
    ingestion.encode_categories_by_locale: ingestion_sql.CATEGORY_CODES_IN_ENGLISH_ORDER,
    layouts.bucketed_order_history: history_sql.ORDER_HISTORY,
    layouts.bucketed_candidates: features_sql.PRUNED_FEATURES,
    history.order_history: history_sql.ORDER_HISTORY,
    history.sort_history: history_sql.SORTED_HISTORY,
    history.purchase_sequence: history_sql.PURCHASE_SEQUENCE,
    history.audit_reorder_flags: history_sql.WRONG_REORDER_FLAGS,
    history.skip_lowest_order_ids: history_sql.HISTORY_WITHOUT_LOWEST_ORDER_IDS,
    history.prior_orders: history_sql.PRIOR_ORDERS,
    history.target_orders: history_sql.TARGET_ORDERS,
    history.reorder_lines: history_sql.REORDER_LINES,
    history.new_product_lines: history_sql.NEW_PRODUCT_LINES,
    history.attach_user: history_sql.TRAIN_LINES_WITH_USER,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.exported_features: features_sql.FEATURE_TABLE,
    features.prune_features: features_sql.PRUNED_FEATURES,
    features.train_set: features_sql.TRAIN_SET,
    features.test_set: features_sql.TEST_SET,
    features.assemble_features: features_sql.ASSEMBLED_FEATURES,
    features.product_features: features_sql.PRODUCT_FEATURE_TABLE,
    features.skip_first_orders: features_sql.PRODUCT_RATIOS_AFTER_FIRST_ORDERS,
    features.user_order_stats: features_sql.USER_ORDER_STATS,
    features.user_basket_stats: features_sql.USER_BASKET_STATS,
    features.user_profile: features_sql.USER_PROFILES,
    features.user_product_stats: features_sql.USER_PRODUCT_STATS,
    features.user_product_ratios: features_sql.USER_PRODUCT_RATIOS,
    features.attach_labels: features_sql.CANDIDATE_LABELS,
    features.variant_features: features_sql.VARIANT_FEATURES,
    features.category_stats: features_sql.CATEGORY_STATS,
    features.user_category_counts: features_sql.USER_CATEGORY_COUNTS,
    features.user_favourites: features_sql.USER_FAVOURITES,
    features.merge_user_product_stats: features_sql.MERGED_USER_PRODUCT_STATS,
    feature_steps.product_stats: feature_steps_sql.PRODUCT_STATS,
    feature_steps.product_ratios: feature_steps_sql.PRODUCT_RATIOS,
    feature_steps.max_order_id: feature_steps_sql.MAX_ORDER_ID,
    feature_steps.order_id_recency: feature_steps_sql.ORDER_ID_RECENCY,
    feature_steps.typical_cart_positions: feature_steps_sql.TYPICAL_CART_POSITIONS,
    feature_steps.whole_day_rhythm: feature_steps_sql.WHOLE_DAY_RHYTHM,
    feature_steps.average_basket: feature_steps_sql.AVERAGE_BASKETS,
    feature_steps.user_new_products: feature_steps_sql.USER_NEW_PRODUCTS,
    feature_steps.new_product_rate: feature_steps_sql.NEW_PRODUCT_RATES,
    feature_steps.reorder_recency: feature_steps_sql.REORDER_RECENCY,
    feature_steps.join_candidate_features: feature_steps_sql.JOINED_CANDIDATE_FEATURES,
    feature_steps.join_optional_features: feature_steps_sql.OPTIONAL_FEATURES,
    feature_steps.fill_missing: feature_steps_sql.FILLED_OPTIONAL_FEATURES,
    feature_steps.labelled_candidates: feature_steps_sql.LABELLED_CANDIDATES,
    feature_steps.attach_categories: feature_steps_sql.CANDIDATE_CATEGORIES,
    feature_steps.aisle_stats: feature_steps_sql.AISLE_STATS,
    feature_steps.department_stats: feature_steps_sql.DEPARTMENT_STATS,
    feature_steps.category_reorder_ratio: feature_steps_sql.CATEGORY_REORDER_RATIOS,
    feature_steps.join_category_stats: feature_steps_sql.CANDIDATE_CATEGORY_FEATURES,
    feature_steps.top_categories: feature_steps_sql.TOP_CATEGORIES,
    feature_steps.favourite_aisle: feature_steps_sql.FAVOURITE_AISLES,
    feature_steps.favourite_department: feature_steps_sql.FAVOURITE_DEPARTMENTS,
    feature_steps.join_favourites: feature_steps_sql.CANDIDATE_FAVOURITES,
    feature_steps.purchases_per_buyer: feature_steps_sql.PURCHASES_PER_BUYER,
    feature_steps.inclusive_order_rate: feature_steps_sql.INCLUSIVE_ORDER_RATES,
    feature_steps.user_propensity: feature_steps_sql.USER_PROPENSITIES,
    baskets.optimal_baskets: baskets_sql.OPTIMAL_BASKETS,
    baskets.publish_submission_file: baskets_sql.SUBMISSION_LINES,
    baskets.describe_baskets: baskets_sql.DESCRIBED_BASKETS,
    baskets.rank_candidates: baskets_sql.RANKED_CANDIDATES,
    baskets.expected_f1_curve: baskets_sql.EXPECTED_F1_CURVES,
    baskets.best_basket_size: baskets_sql.BEST_BASKET_SIZES,
    baskets.basket_items: baskets_sql.BASKET_ITEMS,
    baskets.threshold_scores: baskets_sql.THRESHOLD_PREDICTIONS,
    baskets.threshold_baskets: baskets_sql.THRESHOLD_BASKETS,
    baskets.none_probability: baskets_sql.NONE_PROBABILITIES,
    baskets.reorder_count_distribution: baskets_sql.REORDER_COUNT_DISTRIBUTIONS,
    baskets.expected_product_demand: baskets_sql.PRODUCT_DEMAND,
    baskets.frequency_baskets: baskets_sql.FREQUENCY_BASKETS,
    baskets.export_frequency_baskets: baskets_sql.FREQUENCY_BASKETS,
    baskets.baskets_with_supplied_none: baskets_sql.BASKETS_WITH_SUPPLIED_NONE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.accuracy_significance: evaluation_sql.ACCURACY_SIGNIFICANCE,
    evaluation.score_quality: evaluation_sql.SCORE_QUALITY,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.basket_f1: evaluation_sql.ACHIEVED_F1,
    evaluation.cutoff_sweep: evaluation_sql.CUTOFF_SWEEP,
    evaluation.compare_basket_rules: evaluation_sql.BASKET_RULE_COMPARISON,
    evaluation.backtest_baskets: evaluation_sql.BACKTEST,
    insights.top_reordered_products: insights_sql.TOP_REORDERED_PRODUCTS,
    insights.repeat_purchase_curve: insights_sql.REPEAT_PURCHASE_CURVES,
    insights.repurchase_intervals: insights_sql.REPURCHASE_INTERVALS,
    insights.reorder_rate_by_time: insights_sql.REORDER_RATES_BY_TIME,
    insights.candidate_funnel: insights_sql.CANDIDATE_FUNNEL,
    insights.candidate_coverage: insights_sql.CANDIDATE_COVERAGE,
    insights.feature_profile: insights_sql.FEATURE_PROFILE,
    insights.feature_correlations: insights_sql.FEATURE_CORRELATIONS,
}

# Jobs with a separate code path for oversized groups or lists.
SPLITTING_JOBS = [
    ingestion.quarantine_lines,
    ingestion.encode_categories,
    ingestion.encode_categories_by_locale,
    layouts.bucketed_order_history,
    layouts.bucketed_candidates,
    history.purchase_sequence,
    history.audit_reorder_flags,
    baskets.optimal_baskets,
    baskets.rank_candidates,
    baskets.expected_f1_curve,
    baskets.best_basket_size,
    baskets.basket_items,
    baskets.threshold_baskets,
    baskets.reorder_count_distribution,
    baskets.expected_product_demand,
    baskets.baskets_with_supplied_none,
    evaluation.score_quality,
    evaluation.basket_f1,
    evaluation.compare_basket_rules,
    evaluation.backtest_baskets,
    insights.repurchase_intervals,
]


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop", "empty_shop"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, job, shop, request):
    data_dir = request.getfixturevalue(shop)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, REFERENCE_QUERIES[job]))


@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_job_matches_reference_sql_with_split_groups(
    spark, job, awkward_shop, tiny_limits
):
    assert_same_table(
        job(spark, awkward_shop), run_sql(awkward_shop, REFERENCE_QUERIES[job])
    )
