"""Histogram-based training of boosted regression trees at a lower per-row cost than Spark ML.

Rows are binned once and stored in blocks, using one byte per feature. Each tree level runs as one
job that aggregates residuals by node, feature and bin. Only the smaller of two siblings is
aggregated; the other is derived by subtraction from the parent. Only these histograms are sent over
the network, and their size depends on the hyperparameters rather than the row count. The result is
a standard ``GBTRegressionModel``.

Copying a cached block to a Python worker is slower than aggregating it. If the shared folder is
mounted, blocks are therefore written there and memory-mapped by tasks; otherwise Spark caches them.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions import histograms
from basketcast.functions.histograms import (
    BLOCK_ROWS,
    ERROR_RANGE,
    RESIDUAL_RANGE,
    Routes,
    WithResiduals,
)
from basketcast.sources.filesystem import qualify_path, write_text
from basketcast.sources.tables import create_local_table
from basketcast.sources.workspace import scratch_folder, scratch_scope, shared_folder

# Cut points are quantiles of a sample of about this many rows, or max_bins squared if that is
# larger, as in Spark ML.
_MIN_QUANTILE_ROWS = 10_000
_CHECKPOINT_ROUNDS = 20
# Above this many partitions, histograms are merged on the executors before reaching the driver.
_MAX_COLLECTED = 32

_NODE_DTYPE = np.dtype(
    [("column", "i4"), ("cut", "i4"), ("left", "i4"), ("depth", "i4")]
    + [("rows", "i8"), ("total", "f8"), ("gain", "f8")]
)
_NO_SPLIT = np.iinfo(np.int32).max


class _Prepickled:
    """Wrapper that pickles a function and its dependencies once instead of once per job."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs) -> Iterator:
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


_CORRECTED, _LEVEL_TOTALS = map(
    _Prepickled, (histograms.corrected, histograms.level_totals)
)


def fit_trees(
    rows: DataFrame, learner: GBTRegressor, row_count: int, partitions: int
) -> GBTRegressionModel:
    """Fit a squared-loss model to all ``rows`` using the hyperparameters of ``learner``.

    Each row needs a ``values`` array, a ``label`` and a ``ticket``, a 32-bit hash that determines
    sample membership. This makes the model independent of row order and partitioning.
    """
    with _start_boosting(rows, learner, row_count, partitions) as (cuts, tree_iter):
        trees = list(tree_iter)
    return _to_spark_model(rows.sparkSession, trees, cuts, learner)


def compute_validation_errors(
    rows: DataFrame,
    learner: GBTRegressor,
    row_count: int,
    partitions: int,
    validation_df: DataFrame,
    rounds_needed: Callable[[list[float]], int],
) -> list[float]:
    """Train as in ``fit_trees`` and return the MSE of the clipped validation scores per round.

    ``rounds_needed`` takes the errors so far and returns the round to train up to before it is
    called again. Validation scores are cached between calls, so each tree scores each row only once.
    """
    errors, validation_count = [], validation_df.count()
    with (
        _start_boosting(rows, learner, row_count, partitions) as (cuts, tree_iter),
        _stored(validation_df, cuts, partitions, 1.0) as (blocks, labels),
    ):
        scored, num_evals = _cache_blocks(labels.map(histograms.unscored)), 0
        try:
            while trees := list(islice(tree_iter, rounds_needed(errors) - len(errors))):
                weighted_trees = [
                    (
                        _build_routes(nodes),
                        (learner.getStepSize() if tree_idx else 1.0)
                        * _compute_node_means(nodes),
                    )
                    for tree_idx, nodes in enumerate(trees, len(errors))
                ]
                update_scores = partial(histograms.scored_further, trees=weighted_trees)
                previous, scored = scored, _cache_blocks(
                    blocks.zip(scored).map(update_scores)
                )
                num_evals += 1
                if num_evals % _CHECKPOINT_ROUNDS == 0:
                    scored.checkpoint()
                # Integer sums are exact, so equally good rounds have identical errors.
                error_sums = scored.map(lambda block: block[2]).treeReduce(np.add)
                errors += [
                    total / (ERROR_RANGE * validation_count) for total in error_sums
                ]
                previous.unpersist()
        finally:
            scored.unpersist()
    return errors


@contextmanager
def _start_boosting(
    rows: DataFrame, learner: GBTRegressor, row_count: int, partitions: int
) -> Iterator[tuple[list[np.ndarray], Iterator[np.ndarray]]]:
    """Yield the cut points of each feature and an iterator that trains trees lazily."""
    # Boosting checkpoints to the shared folder to truncate its growing lineage.
    shared_folder(rows.sparkSession)
    cuts = _compute_cut_points(rows, learner.getMaxBins(), row_count)
    max_abs_label = rows.agg(F.max(F.abs("label"))).first()[0]
    # Use a power of two with headroom for residuals up to four times the largest absolute label.
    unit = 2.0 ** math.ceil(math.log2(4 * (max_abs_label or 1))) / RESIDUAL_RANGE
    widths = [len(points) + 1 for points in cuts]
    with (
        _stored(rows, cuts, partitions, unit) as (blocks, labels),
        closing(_boost(blocks, labels, learner, widths, unit)) as tree_iter,
    ):
        yield cuts, tree_iter


@contextmanager
def _stored(
    rows: DataFrame, cuts: list[np.ndarray], partitions: int, unit: float
) -> Iterator[tuple[RDD, RDD]]:
    """Yield cached RDDs of the binned blocks and of their labels in multiples of ``unit``."""
    with scratch_scope():
        folder = _block_folder(rows.sparkSession)
        binned = _binned(rows, cuts, partitions, folder)
        binned.persist(StorageLevel.MEMORY_AND_DISK)
        blocks = _cache_blocks(binned.map(lambda pair: pair[0]))
        labels = _cache_blocks(binned.map(lambda pair: pair[1] / np.float32(unit)))
        if folder:
            # The RDD holds only file paths. Checkpoint it so jobs do not carry the input lineage.
            blocks.checkpoint()
        try:
            blocks.zip(labels).count()
            binned.unpersist()
            yield blocks, labels
        finally:
            for rdd in (binned, blocks, labels):
                rdd.unpersist()


def _compute_cut_points(
    rows: DataFrame, max_bins: int, row_count: int
) -> list[np.ndarray]:
    fraction = max(max_bins**2, _MIN_QUANTILE_ROWS) / row_count
    sample_df = rows.where(
        F.col("ticket").cast("long") + 2**31 < fraction * 2**32
    ).select("values")
    values = sample_df.toArrow()["values"].combine_chunks()
    matrix = values.flatten().to_numpy().reshape(len(values), -1)
    return [histograms.cut_points(column, max_bins) for column in matrix.T]


def _block_folder(spark: SparkSession) -> str | None:
    """Return the local path of a new scratch folder, or None if shared storage is not mounted."""
    uri = qualify_path(spark, scratch_folder(spark, "blocks"))
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def _binned(
    rows: DataFrame, cuts: list[np.ndarray], partitions: int, folder: str | None
) -> RDD:
    """Bin the rows, then shuffle into (block, labels) pairs. Blocks are files if ``folder`` is set."""
    bin_dtype = np.min_scalar_type(max(map(len, cuts)))
    record_dtype = np.dtype(
        [("bins", bin_dtype, (len(cuts),)), ("ticket", "u4"), ("label", "f4")]
    )
    chunk_rows = 1024

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(len(batch), len(cuts))
            records = np.empty(len(batch), record_dtype)
            records["bins"] = histograms.to_bins(values, cuts, bin_dtype)
            records["ticket"] = batch["ticket"].to_numpy().view(np.uint32)
            records["label"] = batch["label"].to_numpy()
            offsets = range(0, len(batch), chunk_rows)
            chunks = [
                records[offset : offset + chunk_rows].tobytes() for offset in offsets
            ]
            yield pa.record_batch({"piece": pa.array(chunks, pa.binary())})

    def assemble_blocks(partition: Iterator) -> Iterator[WithResiduals]:
        while chunks := [
            row.piece for _, row in zip(range(BLOCK_ROWS // chunk_rows), partition)
        ]:
            records = np.frombuffer(b"".join(chunks), record_dtype)
            *block, labels = (records[name].copy("F") for name in record_dtype.names)
            yield (
                histograms.write_block(block, folder) if folder else tuple(block)
            ), labels

    return (
        rows.mapInArrow(pack_chunks, "piece binary")
        .repartition(partitions)
        .rdd.mapPartitions(assemble_blocks)
    )


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist with a batch size of 1, which ``zip`` needs to pair RDDs without reserializing."""
    reserialized = blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return reserialized.persist(StorageLevel.MEMORY_AND_DISK)


def _boost(
    blocks: RDD, residuals: RDD, learner: GBTRegressor, widths: list[int], unit: float
) -> Iterator[np.ndarray]:
    """Yield one tree's nodes per boosting round. Residuals are stored in multiples of ``unit``."""
    previous = residuals
    try:
        for tree_idx in range(learner.getMaxIter()):
            # As in Spark ML, the first tree fits the label and later trees fit twice the residual.
            scale, weight = (
                (2 * unit, learner.getStepSize()) if tree_idx else (unit, 1.0)
            )
            rng = np.random.default_rng([learner.getSeed() % 2**64, tree_idx + 1])
            sample_seeds = tuple(rng.integers(2**32, size=2).tolist())
            sample = {"share": learner.getSubsamplingRate(), "draw": sample_seeds}
            pairs = blocks.zip(residuals)
            nodes = _grow_tree(
                partial(_measure, pairs, sample, widths), learner, scale, rng
            )
            yield nodes
            if previous is not residuals:
                previous.unpersist()
            node_values = (weight * _compute_node_means(nodes) / unit).astype(
                np.float32
            )
            update_residuals = partial(
                _CORRECTED, routes=_build_routes(nodes), steps=node_values
            )
            previous, residuals = residuals, _cache_blocks(
                pairs.mapPartitions(update_residuals)
            )
            if (tree_idx + 1) % _CHECKPOINT_ROUNDS == 0:
                residuals.checkpoint()
    finally:
        previous.unpersist()
        residuals.unpersist()


def _measure(
    pairs: RDD, sample: dict, widths: list[int], routes: Routes, wanted: np.ndarray
) -> np.ndarray:
    """Aggregate sampled row counts and residual sums by feature and bin for the ``wanted`` nodes."""
    sum_blocks = partial(
        _LEVEL_TOTALS, routes=routes, wanted=wanted, widths=widths, **sample
    )
    shape = (2, len(widths), len(wanted), max(widths))

    partial_hists = pairs.mapPartitions(sum_blocks)
    totals = np.zeros(shape, np.int64)
    if pairs.getNumPartitions() > _MAX_COLLECTED:
        return partial_hists.treeAggregate(
            totals, histograms.add_part, np.add
        ).swapaxes(1, 2)
    for partial_hist in partial_hists.collect():
        histograms.add_part(totals, partial_hist)
    return totals.swapaxes(1, 2)


def _grow_tree(
    compute_histograms: Callable[[Routes, np.ndarray], np.ndarray],
    learner: GBTRegressor,
    scale: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow a tree level by level and return its nodes. ``scale`` converts sums to target units."""
    nodes = _make_leaves(0, 0, np.zeros(1), np.zeros(1))
    level = np.arange(1)
    totals = compute_histograms(_build_routes(nodes), level)
    nodes["rows"], nodes["total"] = totals[0, 0, 0].sum(), totals[1, 0, 0].sum() * scale
    for depth in range(1, learner.getMaxDepth() + 1):
        column, cut, gain, left_totals = _find_best_splits(totals, learner, scale, rng)
        splits = np.flatnonzero((gain > 0) & (gain >= learner.getMinInfoGain()))
        parents, totals = level[splits], totals[:, splits]
        left = len(nodes) + 2 * np.arange(len(splits))
        updates = {
            "column": column[splits],
            "cut": cut[splits],
            "gain": gain[splits],
            "left": left,
        }
        for name, values in updates.items():
            nodes[name][parents] = values
        counts, sums = np.stack(
            [left_totals[:, splits], totals[:, :, 0].sum(-1) - left_totals[:, splits]],
            -1,
        )
        nodes = np.concatenate(
            [nodes, _make_leaves(len(nodes), depth, counts, sums * scale)]
        )

        can_split = counts.max(axis=1) >= 2 * learner.getMinInstancesPerNode()
        if depth == learner.getMaxDepth() or not can_split.any():
            break
        left = left[can_split]
        smaller_side = counts[can_split].argmin(axis=1)
        smaller_totals = compute_histograms(_build_routes(nodes), left + smaller_side)
        level = np.concatenate([left + smaller_side, left + 1 - smaller_side])
        totals = np.concatenate(
            [smaller_totals, totals[:, can_split] - smaller_totals], axis=1
        )
    return nodes


def _find_best_splits(
    totals: np.ndarray, learner: GBTRegressor, scale: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return each node's best sampled feature, cut index, variance reduction and left-child totals."""
    _, num_nodes, num_features, num_bins = totals.shape
    subset_size = math.ceil(float(learner.getFeatureSubsetStrategy()) * num_features)
    sampled_features = np.sort(
        rng.random((num_nodes, num_features)).argsort(axis=1)[:, :subset_size], axis=1
    )
    node_idx = np.arange(num_nodes)
    left_totals = totals[:, node_idx[:, None], sampled_features].cumsum(axis=-1)
    (left_count, left_sum), (right_count, right_sum) = (
        left_totals,
        left_totals[..., -1:] - left_totals,
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left_sum / left_count - right_sum / right_count
        gains = mean_diff * mean_diff * left_count * right_count
    gains[np.minimum(left_count, right_count) < learner.getMinInstancesPerNode()] = 0
    subset_idx, cut = np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), num_bins)
    gain = (
        gains[node_idx, subset_idx, cut]
        * (scale / np.maximum(left_count[:, 0, -1], 1)) ** 2
    )
    return (
        sampled_features[node_idx, subset_idx],
        cut,
        gain,
        left_totals[:, node_idx, subset_idx, cut],
    )


def _make_leaves(
    first: int, depth: int, rows: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    nodes = np.zeros(rows.size, _NODE_DTYPE)
    nodes["cut"], nodes["left"], nodes["gain"] = (
        _NO_SPLIT,
        first + np.arange(rows.size),
        -1,
    )
    nodes["depth"], nodes["rows"], nodes["total"] = depth, rows.ravel(), totals.ravel()
    return nodes


def _build_routes(nodes: np.ndarray) -> Routes:
    return *(nodes[name].copy() for name in ("column", "cut", "left")), int(
        nodes["depth"][-1]
    )


def _compute_node_means(nodes: np.ndarray) -> np.ndarray:
    return nodes["total"] / np.maximum(nodes["rows"], 1)


def _to_spark_model(
    spark: SparkSession,
    trees: list[np.ndarray],
    cuts: list[np.ndarray],
    learner: GBTRegressor,
) -> GBTRegressionModel:
    """Save the trees in Spark ML's format and reload them, the only way to construct the model."""

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": learner.uid,
        }
        provenance = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        return json.dumps(
            identity | provenance | {"paramMap": params, "defaultParamMap": {}} | extra
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(cuts), numTrees=len(trees)
    )
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": learner.getMaxDepth()}
    )
    tree_rows = [
        (i, tree_metadata, learner.getStepSize() if i else 1.0)
        for i in range(len(trees))
    ]
    with scratch_scope():
        folder = scratch_folder(spark, "trees")
        write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
        tree_metadata_df = create_local_table(
            spark, tree_rows, "_1 int, _2 string, _3 double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        _build_node_records(spark, trees, cuts).write.parquet(f"{folder}/data")
        return GBTRegressionModel.read().session(spark).load(folder)


def _build_node_records(
    spark: SparkSession, trees: list[np.ndarray], cuts: list[np.ndarray]
) -> DataFrame:
    """Convert the nodes to Spark ML's storage schema. Node impurity is unused and set to NaN."""
    nodes = np.concatenate(trees)
    sizes = list(map(len, trees))
    is_split = nodes["cut"] != _NO_SPLIT
    splits = nodes[is_split]
    thresholds = np.zeros(len(nodes))
    offsets = np.cumsum([0, *map(len, cuts)])
    thresholds[is_split] = np.concatenate(cuts)[
        offsets[splits["column"]] + splits["cut"]
    ]
    columns = {
        name: nodes[name].copy() for name in ("column", "left", "rows", "total", "gain")
    } | {
        "tree": np.repeat(np.arange(len(trees), dtype=np.int32), sizes),
        "id": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
        "prediction": _compute_node_means(nodes),
        "is_split": is_split,
        "threshold": thresholds,
    }
    node_data_expr = """struct(
        id, prediction, double('NaN') AS impurity,
        array(double(`rows`), total, double('NaN')) AS impurityStats, `rows` AS rawCount, gain,
        if(is_split, `left`, -1) AS leftChild, if(is_split, `left` + 1, -1) AS rightChild,
        struct(
            if(is_split, `column`, -1) AS featureIndex,
            if(is_split, array(threshold), array()) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData"""
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "tree AS treeID", node_data_expr
    )
