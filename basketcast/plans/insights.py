"""Jobs for repeat purchase reporting and for candidate and feature diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import insights, reach
from basketcast.operators.catalog import enrich_catalog
from basketcast.operators.features import diagnostics
from basketcast.operators.features.names import LABEL, MODEL_INPUTS
from basketcast.operators.features.products import build_reorder_features
from basketcast.operators.features.table import (
    build_feature_table,
    build_purchase_history,
)
from basketcast.operators.history import TEST, TRAIN
from basketcast.plans import features
from basketcast.sources.tables import open_tables, store_table
from basketcast.sources.workspace import output_folder


def top_reordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most likely to be reordered in each department."""
    tables = open_tables(spark, data_dir)
    catalog = enrich_catalog(tables.products, tables.aisles, tables.departments)
    reorder_features = build_reorder_features(features.compute_history_totals(tables))
    return insights.get_top_reordered_products(reorder_features, catalog)


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers of each product who make a second, third or subsequent purchase."""
    return insights.compute_repeat_purchase_curve(
        build_purchase_history(open_tables(spark, data_dir))
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days between repeat purchases of each product."""
    tables = open_tables(spark, data_dir)
    return insights.compute_repurchase_intervals(
        tables.order_headers, tables.prior_lines
    )


def reorder_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume, basket size and reorder rate by day of week and hour."""
    tables = open_tables(spark, data_dir)
    return insights.compute_reorder_rate_by_time(
        tables.order_headers, tables.prior_lines
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers and orders in bounded memory per product."""
    return reach.approx_product_reach(
        build_purchase_history(open_tables(spark, data_dir))
    )


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable buyer sketches and estimate distinct buyers per category and overall."""
    tables = open_tables(spark, data_dir)
    sketches = reach.build_buyer_sketches(
        build_purchase_history(tables), tables.products
    )
    output_path = output_folder(spark, output_dir, "reach")
    return reach.approx_category_reach(
        store_table(sketches, output_path, "buyer_sketches")
    )


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate drop-off by stage for each target order, to explain missing predictions."""
    return diagnostics.compute_candidate_funnel(open_tables(spark, data_dir))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of target order lines covered by prior purchases, per department."""
    return diagnostics.compute_candidate_coverage(open_tables(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model input in the train and test sets to detect missing values and drift."""
    return diagnostics.profile_features(
        _load_candidates(spark, data_dir, TRAIN, TEST), MODEL_INPUTS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model input's percentiles for split points and outlier detection."""
    return diagnostics.approx_feature_quantiles(
        _load_candidates(spark, data_dir, TRAIN), MODEL_INPUTS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature and label correlations to find redundant or uninformative inputs."""
    train_df = features.train_set(spark, data_dir)
    return diagnostics.compute_feature_correlations(train_df, [*MODEL_INPUTS, LABEL])


def _load_candidates(spark: SparkSession, data_dir: str, *eval_sets: str) -> DataFrame:
    candidates = build_feature_table(open_tables(spark, data_dir), labelled=False)
    return candidates.where(F.col("eval_set").isin(*eval_sets))
