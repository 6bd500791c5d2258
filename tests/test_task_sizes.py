"""Shuffle partitions scale with input size, keeping task size constant and results unchanged."""

import math

import pytest

from basketcast.operators.features.table import FeatureStore
from basketcast.plans import (
    baskets,
    evaluation,
    feature_steps,
    features,
    ingestion,
    insights,
)
from basketcast.session import derived_session
from basketcast.sources import filesystem
from basketcast.sources.sizing import TASK_BYTES_SETTING
from basketcast.sources.tables import open_tables
from tests.support import assert_same_table

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def make_session_for_task_count(spark, path, num_tasks):
    """Return a session whose task size splits the table at ``path`` into ``num_tasks`` tasks."""
    task_bytes = math.ceil(filesystem.total_bytes(spark, path) / num_tasks)
    return derived_session(spark, {TASK_BYTES_SETTING: task_bytes})


@pytest.mark.parametrize("count", [12, 60])
def test_shuffle_partitions_scale_with_prior_lines_size(spark, medium_shop, count):
    session = make_session_for_task_count(
        spark, f"{medium_shop}/prior_lines.parquet", count
    )
    tuned_session = open_tables(session, medium_shop).order_headers.sparkSession
    assert tuned_session.conf.get(SHUFFLE_PARTITIONS_SETTING) == str(count)
    assert int(tuned_session.conf.get(ADVISORY_SIZE_SETTING)) == 4 * int(
        session.conf.get(TASK_BYTES_SETTING)
    )
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING
    )


def test_sizing_never_increases_task_size(spark, medium_shop):
    assert open_tables(spark, medium_shop).prior_lines.sparkSession is spark
    session = make_session_for_task_count(
        spark, f"{medium_shop}/prior_lines.parquet", 12
    )
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "500")
    session.conf.set(ADVISORY_SIZE_SETTING, "1k")
    tuned_session = open_tables(session, medium_shop).prior_lines.sparkSession
    assert (
        tuned_session.conf.get(SHUFFLE_PARTITIONS_SETTING),
        tuned_session.conf.get(ADVISORY_SIZE_SETTING),
    ) == ("500", "1024")


def test_loaded_feature_store_sizes_partitions_from_pair_features(
    spark, small_shop, tmp_path
):
    FeatureStore.build(open_tables(spark, small_shop)).save(f"{tmp_path}/store")
    session = make_session_for_task_count(
        spark, f"{tmp_path}/store/pair_features.parquet", 12
    )
    store = FeatureStore.load(session, f"{tmp_path}/store")
    assert store.pairs.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING) == "12"


@pytest.mark.parametrize(
    "job",
    [
        features.skip_first_orders,
        ingestion.validate_inputs,
        insights.repeat_purchase_curve,
        baskets.frequency_baskets,
        evaluation.backtest_baskets,
        feature_steps.top_categories,
    ],
)
def test_results_are_independent_of_task_size(spark, small_shop, job):
    result_df = job(
        make_session_for_task_count(spark, f"{small_shop}/prior_lines.parquet", 12),
        small_shop,
    )
    assert result_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING) == "12"
    assert_same_table(result_df, job(spark, small_shop))
