"""Compare skew-aware window operators with plain Python reference results."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from basketcast.operators import groups
from basketcast.sources.tables import create_local_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(5)
    keys = [0] * 200 + [1] * 40 + [rng.randrange(2, 200) for _ in range(300)]
    return sorted(
        (key, position, rng.randrange(-5, 50)) for position, key in enumerate(keys)
    )


def table(spark, rows):
    return create_local_table(
        spark, rows, "key long, place long, value long"
    ).repartition(5)


def group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def test_running_sum(spark, skewed, either_route):
    result_df = groups.with_running_sum(
        table(spark, skewed), ["key"], ["place"], F.col("value"), "sum"
    )
    assert collect_sorted_rows(result_df) == [
        (*row, total)
        for group in group_by_key(skewed)
        for row, total in zip(
            group, itertools.accumulate(value for _, _, value in group)
        )
    ]


def test_previous_value(spark, skewed, either_route):
    result_df = groups.with_previous(
        table(spark, skewed), ["key"], ["place"], "value", "before"
    )
    assert collect_sorted_rows(result_df) == [
        (*row, previous)
        for group in group_by_key(skewed)
        for row, previous in zip(group, [None, *(value for _, _, value in group)])
    ]


def test_group_aggregate(spark, skewed, either_route):
    result_df = groups.with_group_aggregate(
        table(spark, skewed), ["key"], F.min("value"), "lowest"
    )
    assert collect_sorted_rows(result_df) == [
        (*row, min(value for _, _, value in group))
        for group in group_by_key(skewed)
        for row in group
    ]


def test_duplicate_rows_get_consecutive_row_numbers(spark, either_route):
    numbered_df = groups.with_row_number(
        table(spark, [(1, 1, 1)] * 500), ["key"], ["place"], "n"
    )
    assert collect_sorted_rows(numbered_df.select("n")) == [(n,) for n in range(1, 501)]


def test_hot_key_is_split_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(0, 1_500_000, numPartitions=8).withColumn("key", key)
    numbered_df = groups.with_row_number(df, ["key"], ["id"], "n").withColumn(
        "task", F.spark_partition_id()
    )
    by_partition = numbered_df.where("key = -1").groupBy("task")
    counts = by_partition.agg(
        F.count("*"), F.count_if(F.col("n") != F.col("id") / 3 + 1)
    ).collect()
    assert sum(size for _, size, _ in counts) == 500_000
    assert max(size for _, size, _ in counts) < 250_000
    assert not any(mismatches for _, _, mismatches in counts)


def test_row_number_handles_many_oversized_groups(spark, tiny_limits):
    df = spark.range(36_000).withColumn("key", F.expr("id div 3"))
    numbered_df = groups.with_row_number(df, ["key"], ["id"], "n")
    assert numbered_df.where("n = id % 3 + 1").count() == 36_000


def test_evenly_distributed_groups_are_not_split(spark):
    df = spark.range(500_000).withColumn("key", F.col("id") % 100)
    assert groups.split_oversized(df, ["key"]) == (df, None)


def test_explode_range(spark):
    df = table(spark, [(1, 3, 2), (2, 5, 5), (3, -2, 9)])
    exploded_df = groups.explode_range(df, F.col("place"), F.col("value"), "n", chunk=4)
    assert collect_sorted_rows(exploded_df.select("key", "n")) == [
        (2, 5),
        *((3, n) for n in range(-2, 10)),
    ]
