"""User, user-product and product statistics, updated incrementally as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.operators.features.incremental import (
    ProductCounts,
    merge_purchases,
    open_purchase_totals,
)
from basketcast.operators.features.pairs import user_product_stats
from basketcast.operators.features.products import with_product_ratios
from basketcast.operators.features.users import order_cadence_aggregates
from basketcast.operators.history import is_prior, order_history
from basketcast.sources.batched import UpsertTable
from basketcast.sources.lookups import build_id_pushdown_filter
from basketcast.streaming.job import StreamJob

_USER_ORDER_STATS_SCHEMA = (
    "user_id long, user_orders int, user_period double, user_mean_days_since_prior double, "
    "target_order_id long, eval_set string, time_since_last_order double"
)


class UserOrderStatsStream(StreamJob):
    """Maintain each user's order cadence and latest target order from a stream of order headers."""

    sources = ("order_headers",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(_USER_ORDER_STATS_SCHEMA)
        self.table = UpsertTable(spark, f"{folder}/users", schema, ["user_id"])

    def prepare(self, headers: DataFrame) -> DataFrame:
        header = F.struct(
            "order_number", "order_id", "eval_set", "days_since_prior_order"
        )
        target_order = F.max(F.when(~is_prior(), header))
        return headers.groupBy("user_id").agg(
            *order_cadence_aggregates(),
            target_order["order_id"].alias("target_order_id"),
            target_order["eval_set"].alias("eval_set"),
            target_order["days_since_prior_order"].alias("time_since_last_order"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch is already written, but must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class UserProductStatsStream(StreamJob):
    """Maintain user-product statistics from a stream of order lines joined to static ``headers``.

    The stored totals are the only state, and each micro-batch adds to them without reading them.
    """

    sources = ("prior_lines",)

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame):
        super().__init__(spark, folder)
        self.headers = headers
        self.table = open_purchase_totals(spark, f"{folder}/pairs")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_purchases(self.table, _join_headers(batch_df, self.headers), batch_id)

    def read(self) -> DataFrame:
        return user_product_stats(self.table.read(), "sum_order")


class ProductStatsStream(StreamJob):
    """Maintain product buyer counts and reorder rates from streamed lines and static ``headers``.

    Exact distinct buyer counts require chained aggregations, which streaming does not support
    without a watermark, so each micro-batch's counts are merged into stored tables instead.
    """

    sources = ("prior_lines",)

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame):
        super().__init__(spark, folder)
        self.headers = headers
        self.counts = ProductCounts(spark, folder)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(_join_headers(batch_df, self.headers), batch_id)

    def read(self) -> DataFrame:
        return with_product_ratios(self.counts.products.read()).select(
            "product_id",
            "prod_orders",
            "prod_distinct_user",
            "prod_reorder_probability",
            "prod_reorder_times",
            "prod_reorder_ratio",
        )


def _join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to their headers. Pushdown skips most headers if they are clustered by ``order_id``."""
    return order_history(
        headers.where(build_id_pushdown_filter(lines, "order_id")), lines
    )
