"""Training on binned blocks produces the same trees as Spark ML at a fraction of the cost."""

import gc
import socket
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx
from basketcast.operators.model import tree_growth
from basketcast.operators.model.boosting import (
    BoostingSettings,
    ReorderModel,
    boosting_partitions,
)
from basketcast.sources.workspace import materialize
from tests.support import collect_sorted_rows

INPUTS = ["a", "b", "c"]
UNSAMPLED_SETTINGS = BoostingSettings(
    rounds=4, max_depth=4, row_sample=1.0, input_sample=1.0
)


@pytest.fixture(scope="module")
def train(spark):
    def make_random_int_col(salt, upper_bound):
        return F.pmod(F.xxhash64("id", F.lit(salt)), upper_bound)

    df = spark.range(6000).select(
        F.col("id").alias("order_id"),
        F.lit(1).alias("product_id"),
        make_random_int_col(1, 7).alias("a"),
        (make_random_int_col(2, 900) / 9 + 1).alias("b"),
        F.when(make_random_int_col(3, 5) > 0, make_random_int_col(4, 20)).alias("c"),
        make_random_int_col(5, 1000).alias("luck"),
    )
    label = F.expr("int(luck < a * b + 15 * coalesce(c, 25))")
    return materialize(df.withColumn("reordered", label), "train")


def predict_raw_scores(model, df):
    return [
        score
        for _, score in collect_sorted_rows(
            model.estimate(df).select("order_id", "raw_score")
        )
    ]


def test_fit_does_not_shuffle_histograms(spark, train):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_shuffle_stages(rounds):
        context.setLocalProperty("spark.jobGroup.id", f"fit-{rounds}")
        try:
            ReorderModel.fit(train, replace(UNSAMPLED_SETTINGS, rounds=rounds), INPUTS)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"fit-{rounds}")))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(bool(stage and stage.numCompletedTasks) for stage in stages) - len(
            jobs
        )

    assert count_shuffle_stages(6) - count_shuffle_stages(1) < 5


def test_scores_are_independent_of_partition_count(train, monkeypatch):
    settings = BoostingSettings(rounds=3, max_depth=3)
    monkeypatch.setattr(tree_growth, "_CHECKPOINT_ROUNDS", 1)
    monkeypatch.setattr(tree_growth, "_MAX_COLLECTED", 3)
    scores = []
    for num_partitions in (1, 3, 9):
        target = "basketcast.operators.model.boosting.boosting_partitions"
        monkeypatch.setattr(
            target, lambda *_, num_partitions=num_partitions: num_partitions
        )
        scores.append(
            predict_raw_scores(ReorderModel.fit(train, settings, INPUTS), train)
        )
    assert scores[0] == scores[1] == scores[2]


def test_partition_count_is_bounded_and_aligned_to_core_count():
    row_counts = (1, 120_000, 2_500_000, 90_000_000)
    assert [boosting_partitions(row_count, cores=12) for row_count in row_counts] == [
        1,
        3,
        12,
        24,
    ]


def test_memory_mapped_blocks_match_cached_scores_and_are_cleaned_up(
    train, monkeypatch
):
    settings = BoostingSettings(rounds=3)
    original_boost = tree_growth._boost
    captured_blocks = []

    def boost_spy(blocks, *args):
        captured_blocks.append(blocks.first()[0])
        return original_boost(blocks, *args)

    monkeypatch.setattr(tree_growth, "_boost", boost_spy)
    mmap_model = ReorderModel.fit(train, settings, INPUTS)
    monkeypatch.setattr(tree_growth, "_block_folder", lambda spark: None)
    cached_model = ReorderModel.fit(train, settings, INPUTS)
    assert isinstance(captured_blocks[0], str) and isinstance(
        captured_blocks[1], np.ndarray
    )
    assert not Path(captured_blocks[0]).parent.exists()
    assert predict_raw_scores(mmap_model, train) == predict_raw_scores(
        cached_model, train
    )
