"""Parquet tables updated in batches numbered from 0, with exactly-once semantics.

Each batch is a separate versioned output, so replays are detected and partial writes are never
visible. Every 8th batch also stores a compacted copy of the last 8, every 64th of the last 64, and
so on. Each row is therefore rewritten once per power of 8, and readers scan only a few directories
regardless of table age. Rows are sorted by the first column for lookups. Each table supports a
single writer.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketcast.sources.filesystem import find, write_text
from basketcast.sources.lookups import build_id_pushdown_filter, write_for_lookups
from basketcast.sources.tables import create_local_table
from basketcast.sources.versions import current_version, new_version

COMPACT_EVERY = 8

# Metadata columns recording the first and last batch that contributed to each row.
_BATCH_RANGE_COLUMNS = ("first_batch", "last_batch")


def compute_content_id(rows: DataFrame) -> str:
    """Compute a content-based delivery ID that is independent of row order and storage location."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    row_count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class AppendTable:
    """An append-only table written in batches.

    The optional ``prune`` callback runs during compaction to drop rows that readers no longer need.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._prune = prune

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._path(batch_id) is not None

    def next_batch_id(self) -> int:
        """Return the number of committed batches, using binary search to avoid listing them all."""
        upper_bound = 0
        while self.has_batch(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self.has_batch(n),
        )

    def batch_of(self, delivery_id: str) -> int:
        """Return the ID of the batch containing the delivery, or the next batch ID if it is new."""
        for marker in find(
            self.spark, self.folder, f"batch-*/v*/{_delivery_marker_name(delivery_id)}"
        ):
            batch_dir, version_dir, _ = marker.split("/")
            batch_id = int(batch_dir.removeprefix("batch-"))
            if self._path(batch_id) == f"{self.folder}/{batch_dir}/{version_dir}":
                return batch_id
        return self.next_batch_id()

    def append(
        self, rows: DataFrame, batch_id: int, delivery_id: str | None = None
    ) -> None:
        """Append the next batch. This is a no-op if ``batch_id`` is already committed."""
        if self.has_batch(batch_id):
            return
        if batch_id != 0 and not self.has_batch(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} is out of turn: {self.next_batch_id()} is next"
            )
        batch_range_exprs = (
            F.lit(batch_id).cast("long").alias(name) for name in _BATCH_RANGE_COLUMNS
        )
        sort_key = self.schema.names[0]
        span = _compacted_span(batch_id + 1)
        with new_version(self.spark, f"{self.folder}/batch-{batch_id}") as path:
            write_for_lookups(
                rows.select(*self.schema.names, *batch_range_exprs),
                f"{path}/rows",
                sort_key,
            )
            if span > 1:
                input_paths = [
                    *self._parts(batch_id + 1 - span, batch_id),
                    f"{path}/rows",
                ]
                compacted_df = self._prune(self._open(input_paths)).repartitionByRange(
                    *self.schema.names
                )
                write_for_lookups(compacted_df, f"{path}/compacted", sort_key)
            if delivery_id is not None:
                write_text(
                    self.spark,
                    f"{path}/{_delivery_marker_name(delivery_id)}",
                    delivery_id,
                )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on all columns of ``matching``."""
        return self._stored(matching).select(*self.schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single committed batch."""
        return self._open([f"{self._path(batch_id)}/rows"]).drop(*_BATCH_RANGE_COLUMNS)

    def live_folders(self) -> list[str]:
        """Return the directories readers scan. The owner may expire all other Parquet files."""
        return self._parts(0, self.next_batch_id())

    def _stored(self, matching: DataFrame | None) -> DataFrame:
        paths = self.live_folders()
        df = self._open(paths)
        if matching is None or not paths:
            return df
        prefiltered_df = df.where(
            build_id_pushdown_filter(matching, self.schema.names[0])
        )
        return prefiltered_df.join(matching.distinct(), matching.columns, "left_semi")

    def _parts(self, first: int, stop: int) -> list[str]:
        """Return the fewest directories that cover the batch range ``[first, stop)``."""
        paths = []
        while stop > first:
            span = _compacted_span(stop)
            paths.append(
                f"{self._path(stop - 1)}/{'compacted' if span > 1 else 'rows'}"
            )
            stop -= span
        return paths

    def _path(self, batch_id: int) -> str | None:
        return current_version(self.spark, f"{self.folder}/batch-{batch_id}")

    def _open(self, paths: list[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, LongType()) for name in _BATCH_RANGE_COLUMNS),
            ]
        )
        if not paths:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch writes only the upserted keys.

    Row versions are merged on read and during compaction, keeping the latest by default. Pass
    ``merge``, one aggregate per non-key column, to accumulate into a row without reading it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
    ):
        super().__init__(spark, folder, schema, self._merged)
        value_cols = [name for name in schema.names if name not in keys]
        self.keys = list(keys)
        self._merge = merge or [
            F.max_by(name, "last_batch").alias(name) for name in value_cols
        ]

    def upsert(
        self, rows: DataFrame, batch_id: int, delivery_id: str | None = None
    ) -> None:
        """Upsert the next batch, which must have one row per key. Committed batches are skipped."""
        self.append(rows, batch_id, delivery_id)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        keys_df = None if matching is None else matching.select(*self.keys)
        return self._merged(self._stored(keys_df)).drop(*_BATCH_RANGE_COLUMNS)

    def read_changes(self, since: int) -> DataFrame:
        """Read the current rows with their ``change_kind`` from batch ``since`` onwards."""
        change_kind = (
            F.when(F.col("first_batch") >= since, "inserted")
            .when(F.col("last_batch") >= since, "updated")
            .otherwise("unchanged")
        )
        return (
            self._merged(self._stored(None))
            .withColumn("change_kind", change_kind)
            .drop(*_BATCH_RANGE_COLUMNS)
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        batch_range_exprs = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        return versions_df.groupBy(*self.keys).agg(*self._merge, *batch_range_exprs)


def _compacted_span(count: int) -> int:
    """Return the number of batches compacted into the ``count``-th batch (1 if no compaction)."""
    span = 1
    while count % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _delivery_marker_name(delivery_id: str) -> str:
    return f"_delivery-{hashlib.sha256(delivery_id.encode()).hexdigest()}"
