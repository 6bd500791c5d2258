"""Jobs that build, filter and audit the purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import history
from basketcast.operators.features.table import FeatureOptions, build_purchase_history
from basketcast.sources.tables import open_tables, store_table
from basketcast.sources.workspace import materialize, output_folder, scratch_scope


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prior order lines to their order headers."""
    return build_purchase_history(open_tables(spark, data_dir))


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the purchase history by user, order number and product."""
    return history.sort_history(materialize(order_history(spark, data_dir), "history"))


def purchase_sequence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted history with purchase sequence numbers for each user-product pair."""
    with scratch_scope():
        sequenced_history = history.build_purchase_sequence(
            materialize(order_history(spark, data_dir), "history")
        )
        return store_table(
            sequenced_history, output_folder(spark, output_dir, "history"), "history"
        )


def audit_reorder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose reorder flag is inconsistent with the user's purchase history."""
    return history.find_inconsistent_reorder_flags(order_history(spark, data_dir))


def skip_lowest_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase history excluding each user's order with the lowest id."""
    options = FeatureOptions(skip_lowest_order_ids=True)
    return build_purchase_history(open_tables(spark, data_dir), options)


def prior_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of prior orders."""
    return history.select_prior_orders(open_tables(spark, data_dir).order_headers)


def target_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled and unlabelled target orders with the days since the previous order."""
    return history.select_target_orders(open_tables(spark, data_dir).order_headers)


def reorder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior order lines flagged as reorders."""
    return history.select_reorder_lines(order_history(spark, data_dir))


def new_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior order lines not flagged as reorders, excluding each user's first order."""
    return history.select_new_product_lines(order_history(spark, data_dir))


def attach_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``user_id`` from the order headers to each training order line."""
    tables = open_tables(spark, data_dir)
    return history.attach_user(tables.train_lines, tables.order_headers)
