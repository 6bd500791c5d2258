"""Tune partitioning to keep task size roughly constant as the order tables grow.

Spark sizes tasks by compressed bytes, up to a fixed number of shuffle partitions. An order line
takes a few bytes on disk but hundreds in a sort and a hash table, so without tuning a task
processes millions of lines, uses a gigabyte of memory and spills to disk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import derived_session
from basketcast.sources import filesystem

# Session config: the target number of on-disk table bytes per shuffle task.
TASK_BYTES_SETTING = "spark.basketcast.taskBytes"
DEFAULT_TASK_BYTES = 2**21
# About 50 MB at the row width of the product feature table.
MAX_BROADCAST_ROWS = 200_000

# Approximate ratio of shuffle size to on-disk size.
_SHUFFLE_GROWTH = 4
# Above this partition count, tracking shuffle blocks costs more than running larger tasks.
_MAX_PARTITIONS = 20_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITION_BYTES_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def sized_session(spark: SparkSession, path: str) -> SparkSession:
    """Return a session tuned for reading the table at ``path`` and the tables joined to it.

    The partition count scales with table size. Tasks are never larger than they would be in
    ``spark``, whose config is not modified. For a small table, ``spark`` itself is returned.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    table_bytes = (
        filesystem.total_bytes(spark, path) if filesystem.exists(spark, path) else 0
    )
    max_partition_bytes = _SHUFFLE_GROWTH * task_bytes
    if table_bytes <= max_partition_bytes:
        return spark
    settings = {
        name: min(_get_setting_bytes(spark, name), max_partition_bytes)
        for name in _PARTITION_BYTES_SETTINGS
    }
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )
    num_partitions = max(
        current_partitions, min(math.ceil(table_bytes / task_bytes), _MAX_PARTITIONS)
    )
    return derived_session(
        spark,
        settings
        | dict.fromkeys(
            (_SHUFFLE_PARTITIONS_SETTING, _INITIAL_PARTITIONS_SETTING), num_partitions
        ),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized product table of at most ``MAX_BROADCAST_ROWS`` rows.

    Spark considers only this table's size, not the cost of reshuffling the much larger side of the
    join. No hint is added if the session has disabled automatic broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def _get_setting_bytes(spark: SparkSession, setting: str) -> int:
    value = spark.conf.get(setting)
    # A config that falls back to another one reports no numeric default of its own.
    if not value[0].isdigit():
        return 2**63 - 1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
