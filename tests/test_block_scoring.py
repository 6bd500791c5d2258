"""Test that batch scoring matches Spark ML's row-by-row predictions."""

import pytest
from pyspark.sql import functions as F
from pytest import approx
from basketcast.operators.model.boosting import BoostingSettings, ReorderModel
from tests.support import collect_sorted_rows

INPUTS = ["a", "b"]


def make_labelled_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS order_id",
        "1 AS product_id",
        "double(id % 37) AS a",
        "nullif(id % 11, 3) AS b",
        "int(pmod(hash(id), 50) < id % 37 + id % 11) AS reordered",
    )


@pytest.mark.parametrize("side", [False, True])
def test_batch_scoring_matches_spark_ml_and_evaluates_udf_once(spark, capsys, side):
    settings = BoostingSettings(rounds=3, learn_missing_side=side)
    model = ReorderModel.fit(make_labelled_df(spark, 3000), settings, INPUTS)
    non_finite = F.expr(
        "get(array(double('NaN'), double('inf'), double('-inf')), int(order_id % 100))"
    )
    df = make_labelled_df(spark, 70_000).withColumn("a", F.coalesce(non_finite, "a"))
    spark_ml_df = model.trees.transform(df.select("order_id", model.encoding.vector()))
    expected = dict(collect_sorted_rows(spark_ml_df.select("order_id", "prediction")))
    scores = dict(
        collect_sorted_rows(model.estimate(df).select("order_id", "raw_score"))
    )
    assert scores == approx(expected, abs=1e-12)
    assert model.score(df.where("order_id < 0")).collect() == []
    model.score(df).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
