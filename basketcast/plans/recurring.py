"""Recurring job that ingests a delivery and republishes all baskets using the saved model."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.baskets.selection import optimal_baskets
from basketcast.operators.history import TEST
from basketcast.operators.model.boosting import (
    FINAL_SETTINGS,
    BoostingSettings,
    ReorderModel,
)
from basketcast.plans.modelling import train_reorder_model
from basketcast.session import map_concurrently, run_concurrently
from basketcast.sources import deliveries, schemas
from basketcast.sources.batched import AppendTable, UpsertTable, compute_content_id
from basketcast.sources.csv_files import write_baskets
from basketcast.sources.tables import Tables, open_tables
from basketcast.sources.versions import current_version
from basketcast.sources.workspace import materialize, output_folder

# Source file layout for each target table.
_LAYOUTS = {
    "products": deliveries.CATALOG_CHANGES,
    "order_headers": deliveries.ORDERS,
    "prior_lines": deliveries.ORDER_LINES,
}


class ShopTableStore:
    """Source tables for features, stored in one directory and updated with each delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._stored = {
            name: AppendTable(spark, f"{folder}/{name}", schemas.ORDER_LINES)
            for name in ("prior_lines", "train_lines")
        }
        for name in ("products", "order_headers"):
            schema = schemas.TABLE_SCHEMAS[name]
            self._stored[name] = UpsertTable(
                spark, f"{folder}/{name}", schema, schema.names[:1]
            )

    def start_from(self, tables: Tables) -> None:
        """Write ``tables`` as the initial load (batch 0), skipping tables already initialized."""
        uninitialized = [
            name for name, table in self._stored.items() if not table.has_batch(0)
        ]
        map_concurrently(
            self.spark,
            lambda name: self._stored[name].append(tables.load(name), 0),
            uninitialized,
        )

    def merge(self, records_df: DataFrame, delivery_id: str) -> None:
        """Merge a delivery of raw CSV records into each table that has not yet committed it.

        Order lines are appended. Products and orders are upserted using the latest record per key.
        Invalid records are quarantined with their raw text in the delivery's ``intake_folder``.
        """

        def merge_into(name: str) -> None:
            table = self._stored[name]
            ingestion_path = self.intake_folder(delivery_id)
            batch_id = table.batch_of(delivery_id)
            if table.has_batch(batch_id):
                return
            valid_df = deliveries.ingest_records(
                records_df, _LAYOUTS[name], ingestion_path
            ).accepted
            if isinstance(table, UpsertTable):
                valid_df = deliveries.get_latest_records(valid_df, *table.keys)
            table.append(valid_df, batch_id, delivery_id)

        map_concurrently(self.spark, merge_into, _LAYOUTS)

    def intake_folder(self, delivery_id: str) -> str:
        """Return the directory containing a delivery's accepted and rejected records.

        Read it with ``deliveries.read_ingestion_result``.
        """
        return f"{self.folder}/intake/{hashlib.sha256(delivery_id.encode()).hexdigest()[:16]}"

    def delivered_orders(self, delivery_id: str) -> DataFrame:
        """Return the ``order_id`` of every order header in a merged delivery."""
        headers_table = self._stored["order_headers"]
        return headers_table.read_batch(headers_table.batch_of(delivery_id)).select(
            "order_id"
        )

    def tables(self) -> Tables:
        """Return the current state of the tables.

        Headers and products are read often, so they are materialized to merge row versions once.
        """

        def load_table(name: str) -> DataFrame:
            df = self._stored[name].read()
            return (
                materialize(df, name)
                if isinstance(self._stored[name], UpsertTable)
                else df
            )

        return Tables(load_table)


def predict_delivery_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    delivery_id: str | None = None,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> DataFrame:
    """Merge the delivery in ``csv_records``, refresh the features, and publish all baskets.

    The first run initializes ``output_dir`` from the other tables in ``data_dir`` and trains a
    model on them, unless ``model_dir`` points to a saved one. Later runs read only their delivery
    and never retrain. Deliveries are identified by ``delivery_id``, which defaults to a content
    hash, and are skipped if already merged.
    """
    output_path = output_folder(spark, output_dir, "recurring")
    input_tables = open_tables(spark, data_dir)
    table_store = ShopTableStore(spark, f"{output_path}/shop")
    delivery_id = delivery_id or compute_content_id(input_tables.csv_records)

    def load_or_train_model() -> ReorderModel:
        if not model_dir and not current_version(spark, f"{output_path}/model"):
            train_reorder_model(spark, data_dir, output_path, settings)
        return ReorderModel.load(spark, model_dir or f"{output_path}/model")

    def ingest_delivery() -> None:
        table_store.start_from(input_tables)
        table_store.merge(input_tables.csv_records, delivery_id)

    model, _ = run_concurrently(spark, load_or_train_model, ingest_delivery)
    candidates_df = model.features(table_store.tables(), labelled=False)
    scored_df = model.score(candidates_df.where(F.col("eval_set") == TEST))
    scores_df = materialize(
        scored_df.select(*schemas.SCORES.names, "user_id", "up_orders"), "scores"
    )
    baskets_df = write_baskets(optimal_baskets(scores_df), output_path)

    delivered_df = table_store.delivered_orders(delivery_id).withColumn(
        "is_delivered", F.lit(True)
    )
    return (
        scores_df.groupBy("order_id", "user_id")
        .agg(
            F.count("*").alias("candidates"), F.sum("up_orders").alias("history_lines")
        )
        .join(delivered_df, "order_id", "left")
        .fillna(False, ["is_delivered"])
        .join(baskets_df, "order_id")
        .select(
            "order_id",
            "user_id",
            "is_delivered",
            "candidates",
            "history_lines",
            "products",
        )
    )
