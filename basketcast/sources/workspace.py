"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketcast.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Zstd compresses tables of IDs and counts much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting Spark's checkpoint directory if unset.

    The config is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="basketcast-"))
    return configured_path or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared directory for intermediate data and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    folder = TemporaryFolder(
        spark, f"{shared_folder(spark)}/basketcast-scratch", prefix
    )
    if scope := _active_scope.get():
        scope.callback(folder.close)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Write results elsewhere first."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def output_folder(spark: SparkSession, requested_path: str | None, prefix: str) -> str:
    """Return ``requested_path`` if given, otherwise a unique, persistent path for job output."""
    if requested_path:
        return requested_path
    folder = f"{shared_folder(spark)}/basketcast-output/{prefix}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("Writing output to %s", folder)
    return folder


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, lets each reader prune columns, and gives the
    planner an actual size for choosing between a broadcast join and a shuffle.
    """
    path = f"{scratch_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
