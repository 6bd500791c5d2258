"""Test the error bounds of approximate reports and the numerical stability of correlations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from basketcast.operators import reach
from basketcast.operators.features import diagnostics
from basketcast.operators.features.names import MODEL_INPUTS
from basketcast.plans import features_sql, insights
from basketcast.plans.history_sql import ORDER_HISTORY
from basketcast.sources.schemas import PRODUCTS
from basketcast.sources.tables import create_local_table
from tests.support import collect_sorted_rows, run_sql


def run_exact_query(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, f"{sql} ORDER BY ALL").to_pylist()
    ]


def near(count):
    return approx(count, rel=0.05, abs=2)


def test_product_reach(spark, medium_shop):
    sql = f"""SELECT product_id, count(*), count(DISTINCT user_id), count(DISTINCT order_id)
              FROM ({ORDER_HISTORY}) GROUP BY ALL"""
    assert collect_sorted_rows(insights.approx_product_reach(spark, medium_shop)) == [
        (product_id, line_count, near(user_count), near(order_count))
        for product_id, line_count, user_count, order_count in run_exact_query(
            medium_shop, sql
        )
    ]


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_category_reach(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    sql = f"""SELECT level, id, count(*), count(DISTINCT user_id)
              FROM (SELECT user_id, unnest(['aisle', 'department', 'all']) AS level,
                           unnest([aisle_id, department_id, NULL]) AS id
                    FROM ({ORDER_HISTORY}) JOIN products USING (product_id))
              GROUP BY ALL"""
    assert collect_sorted_rows(insights.approx_category_reach(spark, data_dir)) == [
        (*exact_fields, near(user_count))
        for *exact_fields, user_count in run_exact_query(data_dir, sql)
    ]


def test_sketches_of_overlapping_periods_are_compact_and_mergeable(spark):
    catalog_df = create_local_table(spark, [(1, "Tea", 4, 2)], PRODUCTS)

    def build_period_sketches(start_user_id, end_user_id):
        lines_df = spark.range(start_user_id, end_user_id).selectExpr(
            "id AS user_id", "1L AS product_id"
        )
        return reach.build_buyer_sketches(lines_df, catalog_df)

    sketches_df = build_period_sketches(0, 600_000).union(
        build_period_sketches(400_000, 1_000_000)
    )
    assert sketches_df.agg(F.max(F.length("buyers"))).first()[0] < 40_000
    overall_df = reach.approx_category_reach(sketches_df).where(
        "category_level = 'all'"
    )
    assert collect_sorted_rows(overall_df) == [
        ("all", None, 1_200_000, near(1_000_000))
    ]


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_feature_quantiles(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    train = run_sql(data_dir, features_sql.TRAIN_SET)
    quantiles = collect_sorted_rows(insights.approx_feature_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (name, percentile)
        for name in sorted(MODEL_INPUTS)
        for percentile in range(1, 100)
    ]
    sorted_values = {name: np.sort(train[name].drop_null()) for name in MODEL_INPUTS}
    for name, percentile, count, estimate in quantiles:
        values = sorted_values[name]
        min_rank = values.searchsorted(estimate) + 1
        max_rank = values.searchsorted(estimate, "right")
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_correlations_with_nulls_constants_and_a_large_offset(spark):
    df = spark.range(0, 50_000, numPartitions=3).selectExpr(
        "1e12 + id % 7 AS offset",
        "if(id % 3 = 0, NULL, -(id % 7) + id % 2) AS gappy",
        "if(id % 3 = 0, id, 0.1D) AS flat_beside_gappy",
        "CAST(NULL AS double) AS absent",
    )
    pairs = diagnostics.compute_feature_correlations(df, df.columns).collect()
    actual = {row[:2]: row[2:] for row in pairs}
    non_null_ids = np.flatnonzero(np.arange(50_000) % 3)
    expected = np.corrcoef(non_null_ids % 7, non_null_ids % 2 - non_null_ids % 7)[0, 1]
    assert len(actual) == 6
    assert actual["gappy", "offset"] == (len(non_null_ids), approx(expected, rel=1e-7))
    assert actual["flat_beside_gappy", "gappy"] == (len(non_null_ids), None)
    assert actual["absent", "offset"] == (0, None)
