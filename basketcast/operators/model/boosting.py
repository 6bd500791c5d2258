"""Reorder model: Spark ML gradient-boosted regression trees trained on the binary label."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import compress

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import clip
from basketcast.functions.ensembles import Ensemble, sum_leaf_values
from basketcast.operators.features.names import CANDIDATE_KEYS, LABEL, MODEL_INPUTS
from basketcast.operators.features.table import (
    DEFAULT_FEATURE_OPTIONS,
    FeatureOptions,
    build_feature_table,
)
from basketcast.operators.model.nodes import number_nodes, read_nodes
from basketcast.operators.model.tree_growth import fit_trees, compute_validation_errors
from basketcast.session import MAX_THREADS, Item, Result, map_concurrently
from basketcast.sources.filesystem import read_text, write_text
from basketcast.sources.tables import Tables
from basketcast.sources.versions import new_version, resolve_read_path

# Spark ML trees do not support missing values. This sentinel is below every value of the nullable
# features, so a single split can isolate the null rows.
MISSING_INPUT = -1.0
# Sentinels below and above any plausible feature value.
MISSING_LOW, MISSING_HIGH = -1e30, 1e30

# Each tree level runs as a Spark job whose tasks exchange histograms. Below the minimum row count,
# task startup overhead exceeds compute time.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 30_000, 2_000_000
# Between these limits, an extra task pays off each time the rows per task grow by this amount.
_TASK_GROWTH_ROWS = 5_000
# Equivalent limits for binned rows, which are several times smaller and faster to process.
_MIN_BINNED_ROWS = 50_000
_MAX_BINNED_ROWS = 4_000_000
# Total tasks per core across concurrent fits. Oversubscribed because each fit idles between jobs.
_SHARED_TASKS_PER_CORE = 1.5
# At this many binned rows per task, startup overhead is negligible and larger tasks gain little.
_AMPLE_BINNED_ROWS = 1_000_000

_concurrent_fits: ContextVar[int] = ContextVar("fits_at_once", default=1)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``learning_rate`` is the fraction of the residual corrected by each tree after the first.
    ``input_sample`` is the fraction of features sampled per split. ``split_penalty`` is the minimum
    reduction in total squared error for the root split of each tree after the first; deeper splits
    must achieve the same reduction per row.

    Each feature has at most ``max_bins - 1`` cut points. With ``learn_missing_side``, each split
    learns which branch nulls take; otherwise nulls always follow the low values.
    """

    rounds: int = 400
    learning_rate: float = 0.05
    max_depth: int = 8
    min_leaf_rows: int = 26
    row_sample: float = 0.72
    input_sample: float = 0.68
    split_penalty: float = 0.16
    seed: int = 4351
    max_bins: int = 32
    learn_missing_side: bool = False

    def estimator(self, row_count: int) -> GBTRegressor:
        """Build the equivalent Spark ML estimator for a training set of ``row_count`` rows."""
        # Spark fits each tree to twice the residual and measures gain as variance per row.
        return GBTRegressor(
            labelCol=LABEL,
            lossType="squared",
            maxIter=self.rounds,
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=str(float(self.input_sample)),
            minInfoGain=4 * self.split_penalty / (self.row_sample * row_count),
            seed=self.seed,
        )


FINAL_SETTINGS = BoostingSettings()
VALIDATION_SETTINGS = BoostingSettings(rounds=80)
FINE_SETTINGS = BoostingSettings(max_bins=256, learn_missing_side=True)


@dataclass(frozen=True)
class InputEncoding:
    """Encoding of input features as numeric columns, shared by training and scoring.

    Each feature in ``paired`` becomes two columns: one fills nulls with a low sentinel, the other
    with a high sentinel. Both offer the same cut points between non-null values, so choosing
    between them lets each split learn the best direction for nulls.
    """

    inputs: tuple[str, ...]
    paired: tuple[str, ...] = ()

    @classmethod
    def pairing_gaps(cls, train_df: DataFrame, inputs: Sequence[str]) -> InputEncoding:
        """Pair the features that contain nulls; the others have no null direction to learn."""
        has_nulls = train_df.agg(
            *(F.bool_or(F.col(name).isNull()) for name in inputs)
        ).first()
        return cls(tuple(inputs), tuple(compress(inputs, has_nulls)))

    def columns(self) -> list[tuple[str, float]]:
        """Return the source feature and null fill value of each encoded column."""
        low_fills = dict.fromkeys(self.inputs, MISSING_INPUT) | dict.fromkeys(
            self.paired, MISSING_LOW
        )
        return [*low_fills.items(), *((name, MISSING_HIGH) for name in self.paired)]

    def array(self) -> Column:
        """Return the encoded columns as an array of doubles."""
        exprs = (
            f"coalesce(cast(`{name}` AS double), {fill}D)"
            for name, fill in self.columns()
        )
        return F.expr(f"array({', '.join(exprs)})")

    def vector(self) -> Column:
        """Return the encoded columns as a Spark ML feature vector."""
        return array_to_vector(self.array()).alias("features")


def assemble_features(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Assemble the features into an array of doubles, in order and without paired columns."""
    return InputEncoding(tuple(inputs)).array()


def assemble_feature_vector(inputs: Sequence[str]) -> Column:
    """Return the result of ``assemble_features`` as a Spark ML feature vector."""
    return InputEncoding(tuple(inputs)).vector()


def choose_fit_partition_count(row_count: int) -> int:
    """Scale the partition count with the square root of ``row_count``, within task size limits."""
    target_count = min(
        math.sqrt(row_count / _TASK_GROWTH_ROWS), row_count / _MIN_TASK_ROWS
    )
    return math.ceil(max(target_count, row_count / _MAX_TASK_ROWS, 1))


def boosting_partitions(row_count: int, cores: int, concurrent_fits: int = 1) -> int:
    """Choose a partition count: one per core, fewer for small data, extra full waves for large data.

    Concurrent fits share the cores to avoid queuing many unnecessarily small tasks.
    """
    waves = math.ceil(row_count / (cores * _MAX_BINNED_ROWS))
    tasks_per_fit = max(
        _SHARED_TASKS_PER_CORE * cores / concurrent_fits, row_count / _AMPLE_BINNED_ROWS
    )
    return min(
        math.ceil(row_count / _MIN_BINNED_ROWS), cores * waves, math.ceil(tasks_per_fit)
    )


def map_fits(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Fit one model per item using ``map_concurrently``. Concurrency does not affect the models."""
    items = list(items)
    token = _concurrent_fits.set(max(min(len(items), MAX_THREADS), 1))
    try:
        return map_concurrently(spark, fit_fn, items)
    finally:
        _concurrent_fits.reset(token)


def repartition_for_fitting(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys`` and sort within partitions for an even, deterministic layout.

    Spark ML estimators sample by row position. A layout that depends only on the data makes
    training independent of the cluster and the input's storage layout, and lets Spark recompute a
    lost partition exactly.
    """
    return df.repartition(
        choose_fit_partition_count(row_count), *keys
    ).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class ReorderModel:
    """Fitted trees with their ordered feature names and the options used to compute the features."""

    trees: GBTRegressionModel
    encoding: InputEncoding
    settings: BoostingSettings
    train_rows: int
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input feature names, in order."""
        return self.encoding.inputs

    @cached_property
    def nodes(self) -> pa.Table:
        """The tree nodes, read once and cached for scoring and reporting."""
        return read_nodes(SparkSession.active(), self.trees)

    @cached_property
    def numbered_nodes(self) -> pa.Table:
        """The tree nodes as returned by ``number_nodes``."""
        return number_nodes(self.nodes, self.trees.treeWeights)

    @cached_property
    def ensemble(self) -> Ensemble:
        """The tree ensemble over the encoded columns, where nulls are filled and NaNs go right."""
        nodes = self.numbered_nodes.drop_columns("fitted_rows")
        nodes = nodes.append_column("feature", nodes["column"]).drop_columns("column")
        nodes = nodes.append_column("missing_left", pa.repeat(False, len(nodes)))
        return Ensemble(nodes, range(len(self.encoding.columns())))

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: BoostingSettings = FINAL_SETTINGS,
        inputs: Sequence[str] = MODEL_INPUTS,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    ) -> ReorderModel:
        """Train on all rows of ``train_df``, a materialized table built with ``options``."""
        encoding, row_count, num_partitions = _plan_fit(train_df, settings, inputs)
        encoded_df = _prepare_learner_rows(train_df, encoding, settings)
        trees = fit_trees(
            encoded_df, settings.estimator(row_count), row_count, num_partitions
        )
        return cls(trees, encoding, settings, row_count, options)

    def features(self, tables: Tables, labelled: bool = True) -> DataFrame:
        """Build a shop's candidate feature table with the options used to train this model."""
        needs_descriptive = not set(self.inputs) <= set(self.options.columns())
        return build_feature_table(
            tables,
            descriptive=needs_descriptive,
            labelled=labelled,
            options=self.options,
        )

    def estimate(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``raw_score``, the sum of the tree outputs, which may fall outside [0, 1].

        Rows are scored in batches, one tree at a time. Spark ML's ``transform`` gives the same
        result but evaluates all trees for each row in turn, which has poor CPU cache locality.
        """
        raw_score = sum_leaf_values(self.ensemble, self.encoding.array())
        return candidates_df.select("*", raw_score.alias("raw_score"))

    def score(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``score``, the estimated reorder probability, clipped to [0, 1]."""
        score = clip("raw_score").alias("score")
        return self.estimate(candidates_df).select(*candidates_df.columns, score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its metadata as a new version under ``path``."""
        metadata = {
            "inputs": self.inputs,
            "paired_inputs": self.encoding.paired,
            "settings": asdict(self.settings),
            "feature_options": asdict(self.options),
            "train_rows": self.train_rows,
        }
        with new_version(spark, path) as folder:
            self.trees.write().session(spark).save(f"{folder}/trees")
            write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=2))

    @staticmethod
    def describe(spark: SparkSession, path: str) -> dict:
        """Read a saved model's metadata without loading its trees."""
        return json.loads(
            read_text(spark, f"{resolve_read_path(spark, path)}/model.json")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReorderModel:
        """Load a model written by ``save``."""
        folder = resolve_read_path(spark, path)
        metadata = cls.describe(spark, folder)
        inputs = metadata["inputs"]
        paired = metadata.get("paired_inputs", ())
        return cls(
            GBTRegressionModel.read().session(spark).load(f"{folder}/trees"),
            InputEncoding(tuple(inputs), tuple(paired)),
            BoostingSettings(**metadata["settings"]),
            metadata["train_rows"],
            FeatureOptions(**metadata["feature_options"]),
        )


def compute_errors_by_round(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: BoostingSettings,
    rounds_needed: Callable[[list[float]], int],
    inputs: Sequence[str] = MODEL_INPUTS,
) -> list[float]:
    """Train as in ``ReorderModel.fit`` and return the validation MSE after each round.

    Stops before ``settings.rounds`` if it reaches the round count that ``rounds_needed`` returns
    for the errors so far.
    """
    encoding, row_count, num_partitions = _plan_fit(train_df, settings, inputs)
    encoded_df, validation_df = (
        _prepare_learner_rows(df, encoding, settings)
        for df in (train_df, validation_df)
    )
    learner = settings.estimator(row_count)
    return compute_validation_errors(
        encoded_df, learner, row_count, num_partitions, validation_df, rounds_needed
    )


def _plan_fit(
    train_df: DataFrame, settings: BoostingSettings, inputs: Sequence[str]
) -> tuple[InputEncoding, int, int]:
    """Return the feature encoding, row count and partition count for training."""
    row_count = train_df.count()
    if row_count == 0:
        raise ValueError("There are no labelled candidates to learn from")
    encoding = InputEncoding(tuple(inputs))
    if settings.learn_missing_side:
        encoding = InputEncoding.pairing_gaps(train_df, inputs)
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    return (
        encoding,
        row_count,
        boosting_partitions(row_count, cores, _concurrent_fits.get()),
    )


def _prepare_learner_rows(
    labelled: DataFrame, encoding: InputEncoding, settings: BoostingSettings
) -> DataFrame:
    return labelled.select(
        encoding.array().alias("values"),
        F.col(LABEL).cast("double").alias("label"),
        F.hash(F.xxhash64(*CANDIDATE_KEYS, F.lit(settings.seed))).alias("ticket"),
    )
