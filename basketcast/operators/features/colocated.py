"""Bucketed order and feature tables that avoid a shuffle in the two largest joins.

Lines and headers are co-bucketed by order; user-product pairs and user features by user.
Bucketing costs about as much as one such join and pays off from the second run onward.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.features.table import (
    DEFAULT_FEATURE_OPTIONS,
    FeatureOptions,
    FeatureStore,
)
from basketcast.operators.groups import split_oversized
from basketcast.operators.history import PAIR_KEYS, order_history
from basketcast.session import map_concurrently, run_concurrently
from basketcast.sources.buckets import BucketedTable, BucketSpec
from basketcast.sources.tables import Tables, read_table

ROWS_PER_BUCKET = 5_000_000

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_ORDER_TABLES = {
    "order_headers": ["order_id"],
    "prior_lines": ["order_id", "product_id"],
    "train_lines": ["order_id", "product_id"],
}
_CATALOG_TABLES = ("aisles", "departments", "products")


def choose_bucket_count(largest_table: DataFrame) -> int:
    """Choose a bucket count that gives task-sized buckets and at least one bucket per core."""
    spark = largest_table.sparkSession
    buckets_by_size = math.ceil(largest_table.count() / ROWS_PER_BUCKET)
    target_buckets = max(buckets_by_size, spark.sparkContext.defaultParallelism)
    return min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))


def save_bucketed(df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write a materialized DataFrame as a bucketed table, routing skewed keys to the overflow."""
    BucketedTable(bucket_spec, *split_oversized(df, [bucket_spec.key])).save(path)


@dataclass(frozen=True)
class ColocatedOrders:
    """Order headers and prior order lines, co-bucketed by ``order_id``."""

    headers: BucketedTable
    lines: BucketedTable

    @staticmethod
    def save(tables: Tables, path: str, num_buckets: int | None = None) -> None:
        """Write all six inputs to a new directory, a drop-in replacement for the original."""
        num_buckets = num_buckets or choose_bucket_count(tables.prior_lines)

        def write_input_table(name: str) -> None:
            df = tables.load(name)
            table_path = f"{path}/{name}.parquet"
            if name in _ORDER_TABLES:
                save_bucketed(
                    df, table_path, BucketSpec(_ORDER_TABLES[name], num_buckets)
                )
            else:
                df.write.parquet(table_path)

        spark = tables.prior_lines.sparkSession
        map_concurrently(spark, write_input_table, [*_ORDER_TABLES, *_CATALOG_TABLES])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColocatedOrders:
        """Load the bucketed headers and prior lines written by ``save``."""
        return cls(
            BucketedTable.load(spark, f"{path}/order_headers.parquet"),
            BucketedTable.load(spark, f"{path}/prior_lines.parquet"),
        )

    def history(self) -> DataFrame:
        """Run ``order_history`` as a bucketed join."""
        headers = self.headers.rows()
        return self.lines.joined(
            headers,
            lambda lines, matching_headers: order_history(matching_headers, lines),
        )


@dataclass(frozen=True)
class ColocatedFeatures:
    """A ``FeatureStore`` whose pair and user features are co-bucketed by ``user_id``."""

    pairs: BucketedTable
    products: DataFrame
    users: BucketedTable

    @staticmethod
    def save(store: FeatureStore, path: str, num_buckets: int | None = None) -> None:
        """Write the store to a new directory that ``FeatureStore.load`` can also read."""
        num_buckets = num_buckets or choose_bucket_count(store.pairs)
        pair_spec = BucketSpec(PAIR_KEYS, num_buckets)
        user_spec = BucketSpec(["user_id"], num_buckets)
        run_concurrently(
            store.pairs.sparkSession,
            lambda: save_bucketed(
                store.pairs, f"{path}/pair_features.parquet", pair_spec
            ),
            lambda: save_bucketed(
                store.users, f"{path}/user_features.parquet", user_spec
            ),
            lambda: store.products.write.parquet(f"{path}/product_features.parquet"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColocatedFeatures:
        """Load the feature tables written by ``save``."""
        return cls(
            BucketedTable.load(spark, f"{path}/pair_features.parquet"),
            read_table(spark, path, "product_features"),
            BucketedTable.load(spark, f"{path}/user_features.parquet"),
        )

    def candidates(
        self, headers: DataFrame, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
    ) -> DataFrame:
        """Run ``FeatureStore.candidates``, redistributing the target orders instead of the pairs.

        The pairs are shuffled only if the product features are too large to broadcast.
        """

        def build_candidates(pairs: DataFrame, users: DataFrame) -> DataFrame:
            return FeatureStore(pairs, self.products, users).candidates(
                headers, options
            )

        return self.pairs.joined(self.users.rows(), build_candidates)
