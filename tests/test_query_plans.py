"""Check the physical plans of performance-critical queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketcast.operators.baskets import selection
from basketcast.operators.features import pairs, table, users
from basketcast.operators.groups import MAX_GROUP_ROWS_SETTING
from basketcast.operators.history import order_history
from basketcast.plans import feature_steps, features, history
from basketcast.sources.tables import open_tables


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def all_plans_of(spark, small_shop, monkeypatch, capsys):
    """Return a function that captures the plans of a job's intermediate writes and result."""

    def with_explain(write):
        def explain_and_write(writer, *args, **options):
            writer._df.explain("formatted")
            write(writer, *args, **options)

        return explain_and_write

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_explain(getattr(DataFrameWriter, name))
        )

    def capture_plans(job):
        job(spark, small_shop).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def inject_hot_key(default_key):
    return F.when(F.col("id") % 3 == 0, 7).otherwise(default_key)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_shop, plan_of):
    stats_df = users.user_order_stats(open_tables(spark, small_shop).order_headers)
    plan = plan_of(stats_df.select("user_id", "user_orders"))
    assert "EqualTo(eval_set,prior)" in plan
    assert "ReadSchema: struct<user_id:bigint,eval_set:string,order_number:int>" in plan


@pytest.mark.parametrize(
    "operator",
    [selection.optimal_baskets, selection.basket_items, selection.expected_f1_curve],
)
def test_basket_operators_use_one_shuffle_and_one_udf_step(
    spark, small_shop, plan_of, operator
):
    plan = plan_of(operator(open_tables(spark, small_shop).external_scores))
    assert re.findall(r"\w*(?:Exchange|EvalPython)", plan) == [
        "ArrowEvalPython",
        "Exchange",
    ]


def test_order_history_uses_skew_join_for_hot_order(cluster_like, small_shop, plan_of):
    lines_df = cluster_like.range(0, 200_000, numPartitions=8).select(
        inject_hot_key(F.col("id") % 1000).alias("order_id"),
        F.pmod(F.xxhash64("id"), 50).alias("product_id"),
        F.hash("id").alias("add_to_cart_order"),
        F.lit(0).alias("reordered"),
    )
    history_df = order_history(
        open_tables(cluster_like, small_shop).order_headers, lines_df
    )
    plan = plan_of(pairs.aggregate_pair_totals(history_df, descriptive=True))
    assert "skew=true" in plan
    assert plan.count("Exchange") == 3


def test_candidate_generation_uses_skew_join_for_hot_user(
    cluster_like, small_shop, plan_of
):
    totals_df = cluster_like.range(0, 100_000, numPartitions=8).select(
        inject_hot_key(F.col("id") % 5000).alias("user_id"),
        F.xxhash64("id").alias("product_id"),
    )
    headers_df = open_tables(cluster_like, small_shop).order_headers
    assert "skew=true" in plan_of(table.generate_candidates(totals_df, headers_df))


@pytest.mark.parametrize(
    "job",
    [
        feature_steps.join_optional_features,
        feature_steps.fill_missing,
        feature_steps.join_category_stats,
        feature_steps.join_favourites,
        feature_steps.order_id_recency,
        features.train_set,
        history.purchase_sequence,
    ],
)
def test_prior_lines_are_scanned_once(all_plans_of, job):
    assert all_plans_of(job).count("prior_lines.parquet") == 1


def test_widest_feature_table_join_runs_once(all_plans_of):
    assert all_plans_of(features.feature_table).count("/profiles-") == 1


@pytest.mark.parametrize("job", [history.purchase_sequence, history.sort_history])
def test_skewed_duplicates_are_range_partitioned_by_product_time(
    spark, all_plans_of, tiny_limits, job
):
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "1")
    assert "product_time" in re.findall(r"rangepartitioning\(.*", all_plans_of(job))[-1]
