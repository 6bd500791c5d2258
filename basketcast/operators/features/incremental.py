"""Incrementally update stored statistics from new order lines, without reprocessing old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.operators.features.pairs import (
    purchase_merge_aggregates,
    aggregate_purchase_totals,
)
from basketcast.operators.history import PAIR_KEYS, is_reorder
from basketcast.sources.batched import AppendTable, UpsertTable
from basketcast.sources.workspace import materialize

_PURCHASE_TOTALS_SCHEMA = (
    "user_id long, product_id long, up_orders long, up_first_order int, up_last_order int, "
    "cart_sum long, cart_count long, sum_order long"
)
_PRODUCT_COUNT_COLUMNS = (
    "prod_orders",
    "prod_reorders",
    "prod_distinct_user",
    "prod_repeat_users",
)


def open_purchase_totals(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table that stores ``aggregate_purchase_totals`` results per user and product."""
    schema = StructType.fromDDL(_PURCHASE_TOTALS_SCHEMA)
    return UpsertTable(
        spark, path, schema, PAIR_KEYS, merge=purchase_merge_aggregates()
    )


def merge_purchases(
    totals_table: UpsertTable,
    history: DataFrame,
    batch_id: int,
    delivery_id: str | None = None,
) -> None:
    """Idempotently merge a batch of history lines into the pair totals, without reading them."""
    totals_table.upsert(aggregate_purchase_totals(history), batch_id, delivery_id)


class ProductCounts:
    """Stored line and buyer counts per product, exact regardless of how lines are batched.

    Whether a line adds a new or a repeat buyer depends on the pair's earlier lines, so the first
    two lines of each pair are kept as state. Later lines affect no buyer count and are not stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema_ddl = ", ".join(
            f"{name} long" for name in ("product_id", *_PRODUCT_COUNT_COLUMNS)
        )
        self.products = UpsertTable(
            spark, f"{path}/products", StructType.fromDDL(schema_ddl), ["product_id"]
        )
        self.buyers = AppendTable(
            spark,
            f"{path}/buyers",
            StructType.fromDDL("user_id long, product_id long, product_time int"),
        )

    def merge(self, history: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch of history lines into the product counts."""
        if self.products.has_batch(batch_id):
            return
        pairs = history.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("prod_orders"),
            F.count_if(is_reorder()).alias("prod_reorders"),
        )
        pairs = materialize(pairs, "new-purchases")
        self.buyers.append(self._first_two_lines(pairs), batch_id)

        buyer_deltas = self.buyers.read_batch(batch_id).select(
            "product_id",
            (F.col("product_time") == 1).cast("long").alias("prod_distinct_user"),
            (F.col("product_time") == 2).cast("long").alias("prod_repeat_users"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in _PRODUCT_COUNT_COLUMNS]
        deltas = pairs.unionByName(buyer_deltas, allowMissingColumns=True)
        # Pre-aggregate so that the lookup uses one row per product instead of one per pair.
        deltas = materialize(
            deltas.groupBy("product_id").agg(*sum_exprs), "new-product-counts"
        )
        combined = self.products.read(matching=deltas).unionByName(deltas)
        self.products.upsert(combined.groupBy("product_id").agg(*sum_exprs), batch_id)

    def _first_two_lines(self, pairs: DataFrame) -> DataFrame:
        """Return the batch's lines that are their pair's first or second purchase overall."""
        stored_counts = (
            self.buyers.read(matching=pairs.select(*PAIR_KEYS))
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("seen"))
        )
        prior_count = F.coalesce("seen", F.lit(0))
        purchase_numbers = F.sequence(
            prior_count + 1, F.least(prior_count + F.col("prod_orders"), F.lit(2))
        )
        return (
            pairs.join(stored_counts, PAIR_KEYS, "left")
            .where(prior_count < 2)
            .select(
                *PAIR_KEYS,
                F.explode(purchase_numbers.cast("array<int>")).alias("product_time"),
            )
        )
