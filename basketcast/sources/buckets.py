"""Bucketed tables, which are shuffled once on write instead of in every join.

A bucketed table has one sorted file for each hash bucket of its key. Two tables with the same
number of buckets are joined bucket by bucket, without a shuffle. The bucket spec is stored next to
the data files, so any later application can use it, with or without a metastore.

Each bucket is read by a single task and cannot be split. Rows with heavily skewed keys are
therefore stored in a separate *overflow* dataset that is partitioned only by size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from basketcast.functions.csv_text import quoted_name
from basketcast.sources.filesystem import (
    exists,
    is_folder,
    qualify_path,
    read_text,
    write_text,
)
from basketcast.sources.workspace import materialize

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketSpec:
    """Sort columns and bucket count. The first column of ``order`` is the bucketing key."""

    order: Sequence[str]
    buckets: int

    @property
    def key(self) -> str:
        """The bucketing column. Joins on this key avoid a shuffle."""
        return self.order[0]


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed DataFrame with an optional overflow DataFrame for skewed keys."""

    layout: BucketSpec
    bucketed: DataFrame
    overflow: DataFrame | None = None

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``save`` has finished writing a table to ``path``."""
        return is_folder(spark, path) and exists(spark, f"{path}/{_LAYOUT_FILE}")

    def save(self, path: str) -> None:
        """Write the bucketed rows, overflow rows and layout metadata to a new directory."""
        spark = self.bucketed.sparkSession
        spec = self.layout
        path = qualify_path(spark, path)
        # Use one task per bucket so that each bucket is written as a single, fully sorted file.
        writer = self.bucketed.repartition(spec.buckets, spec.key).write
        writer = writer.bucketBy(spec.buckets, spec.key).sortBy(*spec.order)
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{path}/buckets")
        if self.overflow is not None:
            self.overflow.hint("rebalance").write.parquet(f"{path}/overflow")
        metadata = {
            **asdict(spec),
            "columns": self.bucketed.schema.toNullable().toDDL(),
        }
        write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BucketedTable:
        """Load a table written by ``save``, exposing its bucket spec to the query planner."""
        path = qualify_path(spark, path)
        metadata = json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        schema_ddl = metadata.pop("columns")
        spec = BucketSpec(**metadata)
        with _temporary_table_name(spark) as table_name:
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"""
                CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                CLUSTERED BY ({quoted_name(spec.key)})
                SORTED BY ({", ".join(map(quoted_name, spec.order))})
                INTO {spec.buckets:d} BUCKETS LOCATION '{escaped_path}/buckets'
                """)
            bucketed_df = spark.table(table_name).select("*")
        if not exists(spark, f"{path}/overflow"):
            return cls(spec, bucketed_df)
        return cls(
            spec, bucketed_df, spark.read.schema(schema_ddl).parquet(f"{path}/overflow")
        )

    def rows(self) -> DataFrame:
        """Return all rows. A union with overflow loses bucketing, so Spark shuffles it as usual."""
        return (
            self.bucketed
            if self.overflow is None
            else self.bucketed.unionByName(self.overflow)
        )

    def joined(
        self,
        other_df: DataFrame,
        join_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Compute ``join_func(self.rows(), other_df)`` without shuffling the bucketed rows.

        ``join_func`` must be an inner or left join on the bucketing key. The overflow is joined
        only to the few rows of ``other_df`` with matching keys. These are materialized first, so
        Spark knows their size and can broadcast them if they are small enough.
        """
        joined_df = join_func(self.bucketed, other_df)
        if self.overflow is None:
            return joined_df
        skewed_keys_df = materialize(
            self.overflow.select(self.layout.key).distinct(), "overflow-keys"
        )
        matched_df = other_df.join(skewed_keys_df, self.layout.key, "left_semi")
        return joined_df.unionByName(
            join_func(self.overflow, materialize(matched_df, "overflow-partners"))
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"basketcast_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
