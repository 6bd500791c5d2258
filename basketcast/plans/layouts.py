"""Jobs that persist bucketed copies of their input so later runs avoid shuffling order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.features.colocated import ColocatedFeatures, ColocatedOrders
from basketcast.operators.features.table import FeatureStore, prune_features
from basketcast.sources.csv_files import INPUT_FILES
from basketcast.sources.tables import open_tables
from basketcast.sources.versions import get_or_build_version, describe_sources
from basketcast.sources.workspace import output_folder, scratch_scope


def bucketed_order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join order lines to headers using bucketed tables, rebuilding them if the input changes.

    Any other job can use ``output_dir/tables`` as its input to avoid the same shuffle.
    """
    build = partial(ColocatedOrders.save, open_tables(spark, data_dir))
    output_path = f"{output_folder(spark, output_dir, 'buckets')}/tables"
    version_path = get_or_build_version(
        spark, output_path, _describe_inputs(spark, data_dir), build
    )
    return ColocatedOrders.load(spark, version_path).history()


def bucketed_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build candidates from bucketed feature tables, which are rebuilt if the input changes."""
    tables = open_tables(spark, data_dir)

    def build(path: str) -> None:
        with scratch_scope():
            ColocatedFeatures.save(FeatureStore.build(tables), path)

    output_path = f"{output_folder(spark, output_dir, 'buckets')}/features"
    version_path = get_or_build_version(
        spark, output_path, _describe_inputs(spark, data_dir), build
    )
    return prune_features(
        ColocatedFeatures.load(spark, version_path).candidates(tables.order_headers)
    )


def _describe_inputs(spark: SparkSession, data_dir: str) -> str:
    return describe_sources(
        spark, data_dir, [f"{name}.parquet" for name in INPUT_FILES]
    )
