"""Jobs that evaluate scores, baskets and basket rules against known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.baskets import evaluation
from basketcast.operators.baskets.selection import threshold_scores
from basketcast.operators.model import metrics
from basketcast.sources.tables import open_tables


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the default threshold, with each class as the positive class."""
    return metrics.compute_confusion_matrix(
        threshold_scores(_load_outcomes(spark, data_dir))
    )


def accuracy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact confidence interval for accuracy and test it against the no-information rate.

    Predictions use the default threshold. The positive class is 0, "not reordered".
    """
    predictions = threshold_scores(_load_outcomes(spark, data_dir))
    return metrics.compute_accuracy_significance(
        metrics.compute_confusion_matrix(predictions, [0])
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics: log loss, mean squared error and AUC."""
    return metrics.compute_score_metrics(_load_outcomes(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve, since basket selection assumes calibrated probabilities."""
    return metrics.compute_calibration_curve(_load_outcomes(spark, data_dir))


def basket_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual F1 of each order's optimal basket."""
    scores = open_tables(spark, data_dir).external_scores
    return evaluation.basket_f1(metrics.filter_known_outcomes(scores))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean basket F1 at every score threshold, for tuning a fixed threshold."""
    return evaluation.cutoff_sweep(_load_outcomes(spark, data_dir))


def compare_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five model-free basket rules by mean F1, as baselines that a model must beat."""
    tables = open_tables(spark, data_dir)
    return evaluation.compare_basket_rules(
        tables.order_headers, tables.prior_lines, tables.train_lines
    )


def backtest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the frequency threshold rule on all users to show how F1 varies with history length."""
    tables = open_tables(spark, data_dir)
    return evaluation.backtest_baskets(tables.order_headers, tables.prior_lines)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.deduplicate_outcomes(open_tables(spark, data_dir).external_scores)
