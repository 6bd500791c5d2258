"""Streaming jobs that select baskets from incoming scores or predict them for incoming orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.baskets.selection import optimal_baskets
from basketcast.operators.history import TEST
from basketcast.plans.serving import Predictor
from basketcast.sources.batched import AppendTable, UpsertTable
from basketcast.sources.schemas import BASKETS, SCORES
from basketcast.sources.workspace import materialize
from basketcast.streaming.job import StreamJob


class OptimalBasketStream(StreamJob):
    """Recompute and upsert an order's optimal basket whenever new scores arrive for it.

    Scores are stored as table rows rather than as one state value per order, so candidate lists of
    any length are handled the same way as in a batch run.
    """

    sources = ("external_scores",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.scores = AppendTable(spark, f"{folder}/scores", SCORES)
        self.baskets = UpsertTable(spark, f"{folder}/baskets", BASKETS, ["order_id"])

    def prepare(self, scores: DataFrame) -> DataFrame:
        return scores.where(F.col("score").isNotNull()).select(*SCORES.names)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_df, batch_id)
        updated_order_ids = self.scores.read_batch(batch_id).select("order_id")
        order_scores = materialize(
            self.scores.read(matching=updated_order_ids), "known-scores"
        )
        self.baskets.upsert(optimal_baskets(order_scores), batch_id)

    def read(self) -> DataFrame:
        return self.baskets.read()


class BasketPredictionStream(StreamJob):
    """Predict a basket for each ``test`` order in the header stream and append it exactly once."""

    sources = ("order_headers",)

    def __init__(self, spark: SparkSession, folder: str, predictor: Predictor):
        super().__init__(spark, folder)
        self.predictor = predictor
        self.baskets = AppendTable(spark, f"{folder}/baskets", BASKETS)

    def prepare(self, headers: DataFrame) -> DataFrame:
        return headers.where(F.col("eval_set") == TEST)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.baskets.append(self.predictor.predict(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.baskets.read()
