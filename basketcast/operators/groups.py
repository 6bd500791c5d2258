"""Skew-aware window functions that stay parallel when one group holds many of the rows.

Spark evaluates each window partition in a single task, so these functions first detect oversized
groups. Regular groups, usually all of them, use a standard window. Oversized groups are
range-partitioned into blocks that are evaluated separately and then combined. Both paths return
the same values, so skew detection only affects performance.

Skew detection adds a scan of the key columns; materialize any input that is expensive to compute.
Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import ColumnOrName
from basketcast.sources.tables import create_local_table
from basketcast.sources.workspace import materialize

# Session config: the approximate maximum number of rows from one group that a task processes.
MAX_GROUP_ROWS_SETTING = "spark.basketcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Expected number of sampled rows for a group exactly at the limit. A group twice that size is
# missed with probability below 1e-14.
_SAMPLE_HITS = 100
# Up to this many oversized keys are inlined in the query plan; larger sets are materialized.
_SMALL_KEY_SET_LIMIT = 10_000


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the keys of groups exceeding roughly ``max_rows`` rows, or ``None`` if none do.

    Group sizes are estimated from a small sample to avoid a large shuffle.
    """
    spark = df.sparkSession
    if max_rows is None:
        max_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
    fraction = min(1.0, _SAMPLE_HITS / max_rows)
    sample_counts = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    oversized_keys = sample_counts.where(F.col("count") > max_rows * fraction).select(
        *keys
    )
    key_rows = oversized_keys.head(_SMALL_KEY_SET_LIMIT + 1)
    if len(key_rows) > _SMALL_KEY_SET_LIMIT:
        return materialize(oversized_keys, "oversized-keys")
    return (
        create_local_table(spark, key_rows, oversized_keys.schema) if key_rows else None
    )


def split_oversized(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, oversized)`` by group size; ``oversized`` may be ``None``."""
    oversized_keys = find_oversized_keys(df, keys, max_rows)
    if oversized_keys is None:
        return df, None
    return (
        df.join(oversized_keys, list(keys), "left_anti").select(*df.columns),
        df.join(oversized_keys, list(keys), "left_semi").select(*df.columns),
    )


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], aggregate: Column, output_col: str
) -> DataFrame:
    """Add a column with ``aggregate`` evaluated over each row's entire group."""
    regular, oversized = split_oversized(df, keys)
    result = regular.withColumn(output_col, aggregate.over(Window.partitionBy(*keys)))
    if oversized is None:
        return result
    aggregated = materialize(
        oversized.groupBy(*keys).agg(aggregate.alias(output_col)), "group-values"
    )
    return result.unionByName(oversized.join(aggregated, list(keys)))


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the per-group running sum of a non-null ``value``, including the current row."""
    regular, oversized = split_oversized(df, keys)
    result = regular.withColumn(
        output_col, F.sum(value).over(_cumulative_window(keys, order_by))
    )
    if oversized is None:
        return result
    return result.unionByName(
        _running_sum_by_blocks(oversized, keys, order_by, value, output_col)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group. Tied rows get consecutive numbers."""
    return with_running_sum(df, keys, order_by, F.lit(1), output_col)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``input_col`` lagged by one row per group. Only duplicates may tie on ``order_by``."""
    regular, oversized = split_oversized(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    result = regular.withColumn(output_col, F.lag(input_col).over(window))
    if oversized is None:
        return result
    numbered = _running_sum_by_blocks(oversized, keys, order_by, F.lit(1), "_place")
    shifted = numbered.select(
        *keys, (F.col("_place") + 1).alias("_place"), F.col(input_col).alias(output_col)
    )
    # Force a sort-merge join: duplicates compress so well that Spark might otherwise
    # underestimate the table size and broadcast it.
    joined = numbered.join(shifted.hint("merge"), [*keys, "_place"], "left")
    return result.unionByName(joined.drop("_place"))


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, chunk: int = 65_536
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    Rows with an empty range are dropped. Long ranges are split into chunks and distributed across
    tasks to avoid building one huge array.
    """
    chunk_starts = F.sequence(
        start.cast("long"), end.cast("long"), F.lit(chunk).cast("long")
    )
    chunks = df.where(start <= end).withColumn("_start", F.explode(chunk_starts))
    chunk_values = F.sequence("_start", F.least(F.col("_start") + (chunk - 1), end))
    return (
        chunks.repartition(_get_shuffle_partitions(df), *chunks.columns)
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_start")
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Split rows into similarly sized blocks, with ``_block`` non-decreasing along ``order_by``.

    A row id breaks ties, so even identical rows can span blocks. Row ids and range boundaries are
    nondeterministic and could change on a retry, so each is materialized before use.
    """
    with_ids = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "oversized"
    )
    blocks = with_ids.repartitionByRange(_get_shuffle_partitions(df), *order_by, "_row")
    return materialize(
        blocks.drop("_row").withColumn("_block", F.spark_partition_id()), "blocks"
    )


def _running_sum_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute a running sum per block, offset by the total of the group's preceding blocks."""
    blocks = _assign_range_blocks(df, [*keys, *order_by])
    block_keys = [*keys, "_block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only one group can span each block boundary, so there is at most one offset row per block.
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*block_keys, F.sum("_total").over(offset_window).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    return (
        blocks.repartitionById(_get_shuffle_partitions(df), "_block")
        .withColumn(
            output_col, F.sum(value).over(_cumulative_window(block_keys, order_by))
        )
        .join(F.broadcast(offsets), block_keys, "left")
        .select(
            *df.columns,
            (F.coalesce("_carried", F.lit(0)) + F.col(output_col)).alias(output_col),
        )
    )
