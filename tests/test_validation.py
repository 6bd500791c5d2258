"""Tests for the exact, deterministic holdout split and the model validation experiments."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from basketcast.operators.features.names import FEATURES
from basketcast.operators.features.table import select_labelled_candidates
from basketcast.operators.history import hold_out_last_orders
from basketcast.operators.model.boosting import BoostingSettings
from basketcast.plans import features, modelling
from basketcast.sources.csv_files import scan_csv
from basketcast.sources.tables import open_tables
from basketcast.sources.workspace import materialize
from tests import shops
from tests.support import best_basket, collect_sorted_rows, write_tables

FAST_SETTINGS = BoostingSettings(rounds=3, max_depth=4)


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).select(
        F.expr("id div 10").alias("order_id"),
        (F.col("id") % 10).alias("product_id"),
        (F.col("id") < num_positives).cast("int").alias("reordered"),
    )


def test_stratified_split_covers_training_set(spark, awkward_shop):
    split_df = modelling.stratified_split(spark, awkward_shop).drop("split_name")
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        features.train_set(spark, awkward_shop).select(split_df.columns)
    )


def test_confusion_matrix_matches_holdout_predictions(spark, habitual_shop, tmp_path):
    rows = modelling.holdout_scores(spark, habitual_shop, FAST_SETTINGS).collect()
    holdout = [row for row in rows if row.split_name == "holdout"]
    assert all(row.predicted == (row.score > 0.19) for row in holdout)
    assert all(row[-2:] == (None, None) for row in rows if row.split_name == "fit")

    counts = Counter((row.predicted, row.reordered) for row in holdout)
    matrix = modelling.holdout_validation(
        spark, habitual_shop, str(tmp_path), FAST_SETTINGS
    ).collect()
    assert sorted(row.positive_class for row in matrix) == [0, 1]
    for row in matrix:
        pos = row.positive_class
        neg = 1 - row.positive_class
        assert (row.fit_rows, row.holdout_rows) == (
            len(rows) - len(holdout),
            len(holdout),
        )
        assert (row.tp, row.fp, row.fn) == (
            counts[pos, pos],
            counts[pos, neg],
            counts[neg, pos],
        )
        assert row.sensitivity + row.specificity > 1.6
    importance_df = scan_csv(spark, f"{tmp_path}/importance.csv").select(
        "gain", "cover", "frequency"
    )
    assert importance_df.count() == 28
    assert importance_df.groupBy().sum().first() == approx((1, 1, 1))


def test_ablation_trials_beat_constant_baseline(spark, habitual_shop):
    trials = modelling.ablate_features(spark, habitual_shop, FAST_SETTINGS).collect()
    assert [row[:2] for row in trials] == [
        ("full", 47),
        ("pruned", 28),
        ("ablated", 25),
    ]
    assert len({(row.holdout_rows, row.constant_mse) for row in trials}) == 1
    assert all(row.holdout_mse < 0.7 * row.constant_mse for row in trials)


def test_grid_search_selects_lowest_holdout_mse(spark, habitual_shop):
    trials = modelling.tune_reorder_model(spark, habitual_shop, FAST_SETTINGS).collect()
    assert [row[:2] for row in trials] == [
        (d, rate) for d in (4, 6, 8) for rate in (0.05, 0.1)
    ]
    best = min(
        trials, key=lambda row: (row.holdout_mse, row.max_depth, row.learning_rate)
    )
    assert [row for row in trials if row.is_best] == [best]
    assert best.holdout_mse < 0.7 * best.constant_mse


def test_feature_elimination_retains_predictive_features(spark, habitual_shop):
    report = modelling.eliminate_features(spark, habitual_shop, FAST_SETTINGS).collect()
    selected_features = {row.feature for row in report if row.is_kept}
    assert sorted(row.feature for row in report) == sorted(FEATURES)
    assert len(selected_features) == 28 and selected_features & {
        "up_orders",
        "up_order_rate",
    }
    assert {row.dropped_at_step for row in report} == {None, *range(1, 20)}
    assert [row.feature_count for row in report if not row.is_kept] == list(
        range(47, 28, -1)
    )
    assert all(row.holdout_mse < 0.7 * row.constant_mse for row in report)


@pytest.mark.parametrize("learning_rate", [0.05, 1.0])
def test_early_stopping_triggers_twenty_rounds_after_best(
    spark, habitual_shop, learning_rate
):
    settings = replace(
        FAST_SETTINGS,
        rounds=28,
        max_depth=2,
        learning_rate=learning_rate,
        split_penalty=0,
    )
    curve = modelling.choose_boosting_rounds(spark, habitual_shop, settings).collect()
    best = min(curve, key=lambda row: row.holdout_mse)
    assert [row for row in curve if row.is_best] == [best]
    assert [row[0] for row in curve] == list(
        range(1, min(28, best.round_number + 20) + 1)
    )
    assert best.holdout_mse < best.constant_mse


def test_cross_validated_baskets_beat_both_baselines(spark, habitual_shop):
    labels_by_order = {}
    for row in features.train_set(spark, habitual_shop).collect():
        labels_by_order.setdefault(row.order_id, []).append(row.reordered)

    folds = modelling.cross_validate_baskets(
        spark, habitual_shop, FAST_SETTINGS
    ).collect()
    assert sorted(row.fold for row in folds) == [0, 1, 2]
    for row in folds:
        fold_labels = [
            ys
            for order_id, ys in labels_by_order.items()
            if (order_id - 1) // 8 % 3 == row.fold
        ]
        assert (row.order_count, row.candidate_count) == (
            len(fold_labels),
            sum(map(len, fold_labels)),
        )
        assert row.none_f1 == approx(np.mean([sum(ys) == 0 for ys in fold_labels]))
        assert row.all_f1 == approx(
            np.mean([2 * sum(ys) / (len(ys) + sum(ys)) for ys in fold_labels])
        )
        assert row.mean_f1 > max(row.none_f1, row.all_f1) + 0.2


def test_holdout_moves_each_users_last_prior_order_to_train(spark, worked_shop):
    tables = open_tables(spark, worked_shop)
    headers_df, prior_lines_df, train_lines_df = hold_out_last_orders(
        tables.order_headers, tables.prior_lines
    )
    last_order_ids = [103, 104, 106, 107]
    expected = {
        order_id: "train" if order_id in last_order_ids else "prior"
        for order_id in range(101, 108)
    }
    assert dict(headers_df.select("order_id", "eval_set").collect()) == expected
    lines = sorted(shops.WORKED_EXAMPLE["prior_lines"])
    assert collect_sorted_rows(train_lines_df) == [
        line for line in lines if line[0] in last_order_ids
    ]
    assert collect_sorted_rows(prior_lines_df) == [
        line for line in lines if line[0] not in last_order_ids
    ]


def test_backtest_model_generalizes_without_label_leakage(
    spark, habitual_shop, tmp_path
):
    periods_df = modelling.backtest_reorder_model(spark, habitual_shop, FAST_SETTINGS)
    next_period, past_period = sorted(periods_df.collect())
    labels = [
        row.reordered for row in features.train_set(spark, habitual_shop).collect()
    ]
    assert next_period[:4] == ("next", 225, len(labels), sum(labels))
    assert past_period[:2] == ("past", 300)
    for period in (next_period, past_period):
        positive_rate = period.positives / period.candidate_count
        assert period.mse < 0.7 * positive_rate * (1 - positive_rate)
        assert period.mean_f1 > max(period.none_f1, period.all_f1) + 0.2

    unlabelled_dir = write_tables(
        tmp_path, shops.make_repeat_buyer_shop() | {"train_lines": []}
    )
    assert max(
        modelling.backtest_reorder_model(spark, unlabelled_dir, FAST_SETTINGS).collect()
    ) == approx(past_period)


def test_backtest_with_insufficient_history_returns_only_baselines(spark, tmp_path):
    headers = [row for row in shops.WORKED_EXAMPLE["order_headers"] if row[1] == 3]
    data_dir = write_tables(tmp_path, shops.WORKED_EXAMPLE | {"order_headers": headers})
    expected = [("next", 1, 1, 0, 1.0, 0.0, None, None)]
    assert (
        collect_sorted_rows(modelling.backtest_reorder_model(spark, data_dir))
        == expected
    )
