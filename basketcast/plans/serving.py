"""Serve on-demand predictions for individual orders from precomputed features and a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.baskets.selection import optimal_baskets
from basketcast.operators.features.table import (
    DEFAULT_FEATURE_OPTIONS,
    FeatureOptions,
    FeatureStore,
    select_training_rows,
)
from basketcast.operators.model.boosting import (
    FINAL_SETTINGS,
    BoostingSettings,
    ReorderModel,
)
from basketcast.sources.schemas import SCORES
from basketcast.sources.tables import Tables
from basketcast.sources.versions import new_version, resolve_read_path
from basketcast.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class Predictor:
    """A feature store and trained model for predicting a basket from an order header."""

    features: FeatureStore
    model: ReorderModel

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        tables: Tables,
        base_dir: str,
        settings: BoostingSettings = FINAL_SETTINGS,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    ) -> Predictor:
        """Build the features, fit the model, and save both together to ``base_dir/predictor``."""
        feature_cols = options.columns()
        with new_version(spark, f"{base_dir}/predictor") as path, scratch_scope():
            feature_store = FeatureStore.build(tables, options=options).save(
                f"{path}/features"
            )
            train_df = select_training_rows(
                feature_store.candidates(tables.order_headers, options), feature_cols
            )
            model = ReorderModel.fit(
                materialize(train_df, "train"), settings, feature_cols, options
            )
            model.save(spark, f"{path}/model")
        return cls(feature_store, model)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> Predictor:
        """Load a predictor saved by ``prepare``."""
        path = resolve_read_path(spark, f"{base_dir}/predictor")
        feature_store = FeatureStore.load(spark, f"{path}/features")
        return cls(feature_store, ReorderModel.load(spark, f"{path}/model"))

    def predict(self, headers_df: DataFrame) -> DataFrame:
        """Return the optimal basket for each target order in ``headers_df`` that has candidates."""
        candidates_df = self.features.near(headers_df).candidates(
            headers_df, self.model.options
        )
        scored_df = self.model.score(candidates_df)
        return optimal_baskets(materialize(scored_df.select(*SCORES.names), "scores"))
