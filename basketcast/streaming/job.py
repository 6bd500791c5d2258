"""Shared streaming infrastructure: a file source, checkpointing, and an idempotent sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketcast.sources.schemas import TABLE_SCHEMAS
from basketcast.sources.workspace import scratch_scope

# Per-customer state outgrows the heap, so use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally maintain a table in ``folder``.

    The data has no event time, so rows are never dropped as late. A job restarted on the same folder
    resumes from its checkpoint, and replayed micro-batches are not applied twice.
    """

    # Input table names, in the order ``start`` expects their streams.
    sources: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _default_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored table with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch_df, batch_id)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, for the query being started."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
