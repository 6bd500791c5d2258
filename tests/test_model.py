"""Test that the reorder model learns a synthetic purchase pattern and reports correct metrics."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

import basketcast
from basketcast.operators.features.names import MODEL_INPUTS
from basketcast.operators.model.boosting import (
    FINAL_SETTINGS,
    BoostingSettings,
    ReorderModel,
    assemble_feature_vector,
    choose_fit_partition_count,
)
from basketcast.plans import features, modelling
from basketcast.sources.workspace import materialize
from tests.shops import get_staple_products
from tests.support import read_csv_rows, collect_sorted_rows

FAST_SETTINGS = replace(FINAL_SETTINGS, rounds=6, split_penalty=0.0)

SINGLE_CORE_FIT_SCRIPT = """
import sys
from basketcast.operators.model.boosting import BoostingSettings, ReorderModel
from basketcast.session import build_session

spark = build_session("local[1]")
train = spark.read.parquet(f"{sys.argv[1]}/train")
ReorderModel.fit(train, BoostingSettings(rounds=3)).save(spark, f"{sys.argv[1]}/model")
"""


@pytest.fixture(scope="module")
def train(spark, habitual_shop):
    return materialize(features.train_set(spark, habitual_shop), "train")


@pytest.fixture(scope="module")
def training(spark, habitual_shop, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    report = modelling.train_reorder_model(
        spark, habitual_shop, str(output_dir), FAST_SETTINGS
    ).first()
    return f"{output_dir}/model", report


def test_model_outperforms_constant_baseline(train, training):
    _, report = training
    base_rate = report.positives / report.train_rows
    assert (report.train_rows, report.rounds) == (train.count(), 6)
    assert (
        report.mse
        < 0.7 * report.constant_mse
        == approx(0.7 * base_rate * (1 - base_rate))
    )


def test_staple_products_score_high_on_test_set(spark, habitual_shop, training):
    scores = modelling.score_candidates(spark, habitual_shop, training[0]).collect()
    assert len(scores) == features.test_set(spark, habitual_shop).count()
    assert all(0 <= row.score <= 1 for row in scores)
    is_staple = np.array(
        [
            row.product_id in get_staple_products((row.order_id - 1) // 8)
            for row in scores
        ]
    )
    values = np.array([row.score for row in scores])
    assert values[is_staple].mean() > 0.7 and values[~is_staple].mean() < 0.08


def test_refit_on_repartitioned_data_matches_saved_model(spark, train, training):
    saved_model = ReorderModel.load(spark, training[0])
    refit_model = ReorderModel.fit(
        train.orderBy(F.desc("product_id")).repartition(5), FAST_SETTINGS
    )
    assert (saved_model.inputs, saved_model.settings) == (MODEL_INPUTS, FAST_SETTINGS)
    assert collect_sorted_rows(refit_model.score(train)) == collect_sorted_rows(
        saved_model.score(train)
    )


def test_fit_is_independent_of_core_count(spark, medium_shop, tmp_path):
    df = features.train_set(spark, medium_shop)
    df.union(df.withColumn("order_id", -F.col("order_id"))).write.parquet(
        f"{tmp_path}/train"
    )
    command = [sys.executable, "-c", SINGLE_CORE_FIT_SCRIPT, str(tmp_path)]
    subprocess.run(
        command, cwd=Path(basketcast.__file__).parents[1], check=True, timeout=600
    )

    train_df = spark.read.parquet(f"{tmp_path}/train")
    single_core_model = ReorderModel.load(spark, f"{tmp_path}/model")
    multi_core_model = ReorderModel.fit(train_df, single_core_model.settings)
    assert choose_fit_partition_count(multi_core_model.train_rows) > 1
    assert collect_sorted_rows(multi_core_model.score(train_df)) == collect_sorted_rows(
        single_core_model.score(train_df)
    )


def test_loss_curve_matches_cumulative_tree_predictions(
    spark, habitual_shop, train, training
):
    model_dir, report = training
    ensemble = ReorderModel.load(spark, model_dir).trees
    df = train.select(assemble_feature_vector(MODEL_INPUTS), "reordered")
    for index, tree in enumerate(ensemble.trees):
        df = tree.transform(df).withColumnRenamed("prediction", f"tree{index}")
    values = df.drop("features").toPandas().to_numpy()
    labels = values[:, :1]
    scores = np.cumsum(values[:, 1:] * ensemble.treeWeights, axis=1)
    probs = scores.clip(1e-15, 1 - 1e-15)
    logloss = -(labels * np.log(probs) + (1 - labels) * np.log(1 - probs)).mean(axis=0)
    mse = np.square(scores.clip(0, 1) - labels).mean(axis=0)

    curve = collect_sorted_rows(
        modelling.training_logloss(spark, habitual_shop, model_dir)
    )
    assert curve == [approx((n + 1, len(labels), logloss[n], mse[n])) for n in range(6)]
    assert curve[-1][2:] == approx((report.logloss, report.mse))
    assert mse[-1] < mse[0]


def test_feature_importance_ranks_purchase_frequency_first(
    spark, habitual_shop, training
):
    ranking = modelling.feature_importance(spark, habitual_shop, training[0]).collect()
    assert [MODEL_INPUTS[row.input_number - 1] for row in ranking] == [
        r.feature for r in ranking
    ]
    assert ranking == sorted(ranking, key=lambda row: (-row.gain, row.input_number))
    assert [row.gain_rank for row in ranking] == list(range(1, 29))
    assert sum(row.gain for row in ranking) == approx(1)
    assert (
        ranking[0].feature in ("up_orders", "up_order_rate") and ranking[0].gain > 0.5
    )
    # Every customer in this dataset has the same number of orders.
    assert {row.feature: row.gain for row in ranking}["user_orders"] == 0


def test_split_usage_matches_tree_structure(
    spark, habitual_shop, train, training, tmp_path
):
    usage = modelling.feature_split_usage(
        spark, habitual_shop, training[0], output_dir=tmp_path
    )
    usage = {row.feature: row for row in usage.collect()}
    tree_dump = ReorderModel.load(spark, training[0]).trees.toDebugString
    total_cover = sum(row.covered_rows for row in usage.values())
    for feature_index, row in enumerate(map(usage.get, MODEL_INPUTS)):
        assert row.split_count == tree_dump.count(f"If (feature {feature_index} ")
        assert row.frequency == approx(row.split_count / tree_dump.count("If (feature"))
        assert row.cover == approx(row.covered_rows / total_cover)
        assert (
            52 * row.split_count <= row.covered_rows <= row.train_rows * row.split_count
        )
    assert usage["user_orders"][1:] == (train.count(), 0, 0, 0, 0)
    assert len(read_csv_rows(tmp_path / "importance.csv")) == 28


def test_fits_and_scores_rows_with_missing_features(spark, awkward_shop):
    test_df = features.test_set(spark, awkward_shop)
    assert test_df.dropna().count() < test_df.count()
    scores_df = modelling.score_candidates(spark, awkward_shop, settings=FAST_SETTINGS)
    assert scores_df.where("score BETWEEN 0 AND 1").count() == test_df.count()


def test_fit_rejects_empty_training_set(spark, train):
    with pytest.raises(ValueError, match="no labelled candidates"):
        ReorderModel.fit(train.limit(0))


def test_trains_with_default_settings_on_typical_data(spark, small_shop, tmp_path):
    report = modelling.train_reorder_model(spark, small_shop, str(tmp_path)).first()
    assert report.rounds == 400 and report.mse < report.constant_mse

    curve = collect_sorted_rows(
        modelling.training_logloss(spark, small_shop, f"{tmp_path}/model")
    )
    assert [point[0] for point in curve] == list(range(1, 401))
    assert curve[0][-1] > curve[-1][-1] == approx(report.mse)

    model = ReorderModel.load(spark, f"{tmp_path}/model")
    assert (
        model.score(features.test_set(spark, small_shop)).corr("score", "up_order_rate")
        > 0.4
    )
