"""Calibrate raw regression scores into probabilities for basket selection."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.arithmetic import clip
from basketcast.operators.baskets.ranking import clean_candidates
from basketcast.operators.features.names import LABEL
from basketcast.sources.workspace import materialize

_RANGES_PER_MERGE = 32
_NUM_SCORE_BINS = 4096


def calibrate_scores(scored_df: DataFrame) -> DataFrame:
    """Add ``calibrated`` to each candidate using isotonic regression of the known labels on ``p``.

    The fit is a step function. Each candidate gets the value of the nearest training ``p`` at or
    below its own, falling back to the lowest step. The value is null if no rows are labelled.
    """
    candidates_df = materialize(clean_candidates(scored_df, [LABEL]), "candidates")
    steps_df = fit_isotonic_steps(candidates_df.where(F.col(LABEL).isNotNull()))
    # Explode each step into the score bins it overlaps to give the range join an equi-join key.
    step_bins_df = steps_df.withColumn(
        "cell", F.explode(F.sequence(_score_bin("low"), _score_bin("high")))
    )
    p = F.col("p")
    join_condition = (
        (_score_bin("p") == F.col("cell")) & (F.col("low") <= p) & (p < F.col("high"))
    )
    calibrated_df = candidates_df.join(
        materialize(step_bins_df, "step-cells"), join_condition, "left"
    )
    return calibrated_df.select("order_id", "product_id", "p", "calibrated")


def fit_isotonic_steps(labelled_df: DataFrame) -> DataFrame:
    """Fit isotonic regression to the binary labels and return ``(low, high, calibrated)`` steps.

    Each step applies to ``low <= p < high``, and together they cover all real numbers. Range
    partitions of ``p`` are fitted in parallel, then merged hierarchically. The final task receives
    only steps: a range of n rows yields fewer than 3 n^(2/3), as their values are distinct fractions.
    """
    num_partitions = int(
        labelled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = labelled_df.groupBy("p").agg(
        F.sum(LABEL).alias("hits"), F.count("*").alias("rows")
    )
    while True:
        sorted_df = blocks_df.repartitionByRange(
            num_partitions, "p"
        ).sortWithinPartitions("p")
        blocks_df = materialize(_pool_adjacent_violators(sorted_df), "steps")
        if num_partitions == 1:
            return blocks_df.select(
                "low", "high", (F.col("hits") / F.col("rows")).alias("calibrated")
            )
        num_partitions = math.ceil(num_partitions / _RANGES_PER_MERGE)


def _pool_adjacent_violators(blocks_df: DataFrame) -> DataFrame:
    """Merge adjacent ``(p, hits, rows)`` in each sorted partition until rates strictly increase."""

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = np.empty(0)
        positives = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            p, positives, counts = map(np.append, (p, positives, counts), batch.columns)
            while len(
                starts := np.flatnonzero(np.diff(positives / counts, prepend=-1) > 0)
            ) < len(p):
                p, positives, counts = p[starts], *np.add.reduceat(
                    [positives, counts], starts, axis=1
                )
        if len(p):
            low = np.append(-np.inf, p[1:])
            high = np.append(p[1:], np.inf)
            yield pa.record_batch(
                {"p": p, "hits": positives, "rows": counts, "low": low, "high": high}
            )

    schema = "p double, hits long, rows long, low double, high double"
    return blocks_df.select("p", "hits", "rows").mapInArrow(pool_partition, schema)


def _score_bin(col_name: str) -> Column:
    return F.floor(clip(F.col(col_name)) * _NUM_SCORE_BINS)
