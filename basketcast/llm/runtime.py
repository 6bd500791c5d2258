"""Shared Spark utilities for the corpus operators: materialization, row keys and Arrow UDFs."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.arrays import rebatch_by_group
from basketcast.sources.filesystem import TemporaryFolder, write_bytes
from basketcast.sources.workspace import scratch_folder, scratch_scope, shared_folder

Batches = Iterator[pa.RecordBatch]

ROW_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

# While materializing, clean up shuffle files eagerly and send long texts to Python in small batches.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so tasks can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = TemporaryFolder(spark, shared_folder(spark), "code")
    path = f"{folder.path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches that are sorted by ``keys`` and contain only complete groups.

    Small groups are batched into one call. The caller must ensure that every group fits in a task.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_arrow_batches(
        sorted_df, lambda batches: map(func, rebatch_by_group(batches, keys)), schema
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table on shared storage and clean up its shuffle files."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables that it created."""
    folder = scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_reload(build(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/rows"
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids."""
    # Matching the materialized key's type exactly lets joins skip a cast and reuse the partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replicate_rows(df: DataFrame, key: Column, counts_df: DataFrame) -> DataFrame:
    """For each ``(key, copies)`` in ``counts_df``, repeat one matching row ``copies`` times.

    Rows with the same key have the same ``text``. Ties are broken by a hash of the other columns,
    so the result does not depend on input order.
    """
    key_col, copies_col, rank_col = (
        unique_column_name(df, name) for name in ("key", "copies", "place")
    )
    copies_df = (
        counts_df.where(F.col("copies") > 0)
        .select("key", "copies")
        .toDF(key_col, copies_col)
    )
    tie_breaker = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    return (
        df.withColumns({key_col: key, rank_col: tie_breaker})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .where(F.col(rank_col) == 1)
        .join(copies_df, key_col)
        .withColumn(rank_col, F.explode(F.sequence(F.lit(1), F.col(copies_col))))
        .drop(key_col, copies_col, rank_col)
    )


def in_hash_sample(fraction: float, *columns: Column | str) -> Column:
    """Return a deterministic, hash-based predicate that selects about ``fraction`` of the rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**40)) < fraction * 2**40
