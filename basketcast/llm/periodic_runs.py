"""Detect and collapse periodic runs (consecutive repetitions of words) in text.

A *run* is a maximal periodic span of words: no adjacent word continues its smallest period. One
rotation of the period is a Lyndon word, the *Lyndon root*, and under one of two opposite word
orderings it is the longest Lyndon word at its position (Bannai et al., "The Runs Theorem", 2017).
Two candidates per position are therefore enough to find all runs. Each is extended in constant
time, to the right using the document's suffix tree and to the left using that of its reversal.

Documents are processed within their partition, without a shuffle, using memory proportional to the
longest document.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.arrays import to_list_array, lengths_to_offsets, slice_by_weight
from basketcast.llm.runtime import ship_package, unique_column_name, utf8_bytes
from basketcast.llm.suffix_trees import SuffixForest

_RUN_FIELDS = ("start", "length", "period")
_RUN_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
# Bytes of text per suffix forest: large enough to vectorize queries, small enough for CPU cache.
_FOREST_BYTES = 2**17


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run needs at least two periods")

    def shortest(self, period: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * period)


DEFAULT_THRESHOLDS = RunThresholds()


def with_periodic_runs(
    documents: DataFrame, thresholds: RunThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` columns computed from ``text``.

    Words are split on ASCII whitespace, zero-indexed and compared exactly. ``runs`` lists
    ``(start, length, period)`` in words, sorted by start and then period. Runs may overlap or nest.
    ``collapsed_text`` drops every word that falls in a run after its first period, and joins the
    rest with single spaces.

    Null or blank text has no runs and an empty collapsed text. Long text is processed in full,
    using a few hundred bytes of memory per word. Rows are processed independently, so duplicates
    are preserved. Other columns pass through unchanged, including nulls, but existing columns with
    the output names are overwritten. Empty input returns an empty DataFrame.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(_RUN_RESULT_SCHEMA)
    def detect_runs(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + 1
        return pa.concat_arrays(
            [
                _examine(texts[chunk].to_pylist(), thresholds)
                for chunk in slice_by_weight(sizes, _FOREST_BYTES)
            ]
        )

    # Mark the UDF non-deterministic so that a filter on its result does not evaluate it again.
    result_col = unique_column_name(documents, "found")
    return (
        documents.withColumn(
            result_col, detect_runs.asNondeterministic()(utf8_bytes("text"))
        )
        .withColumn("runs", F.col(result_col).runs)
        .withColumn("collapsed_text", F.col(result_col).collapsed.cast("string"))
        .drop(result_col)
    )


def summarize_runs(documents_with_runs: DataFrame) -> DataFrame:
    """Summarize each ``with_periodic_runs`` row as its run count, longest run and two digests.

    Ties for the longest run resolve to the first, and its four columns are null if there are no
    runs. ``exponent_milli`` is its number of periods in thousandths. The digests allow two passes
    over a corpus to be compared without storing the text.
    """
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    serialized_runs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    return documents_with_runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def find_runs(
    sequences: Sequence[Sequence[Hashable]],
    thresholds: RunThresholds = DEFAULT_THRESHOLDS,
) -> np.ndarray:
    """Return all runs in one or more sequences as sorted (sequence, start, length, period) rows."""
    forward_forest = SuffixForest(sequences)
    seq_idx, root, period = _lyndon_candidates(forward_forest, thresholds)
    right_extension = forward_forest.common_extension(root, root + period)

    # A run is reported at its first root, which extends left by less than one period. This bound
    # prunes most candidates, so most sequences never need a reversed suffix tree.
    is_viable = 2 * period - 1 + right_extension >= thresholds.shortest(period)
    seq_idx = seq_idx[is_viable]
    period = period[is_viable]
    right_extension = right_extension[is_viable]
    root = root[is_viable] - forward_forest.offsets[seq_idx]
    if not len(seq_idx):
        return np.empty((0, 4), np.int64)

    unique_seq_idx, tree_idx = np.unique(seq_idx, return_inverse=True)
    reverse_forest = SuffixForest(sequences[i][::-1] for i in unique_seq_idx)
    before_root = reverse_forest.offsets[tree_idx + 1] - 1 - root
    left_extension = reverse_forest.common_extension(before_root, before_root - period)
    length = left_extension + period + right_extension
    is_run = (left_extension < period) & (length >= thresholds.shortest(period))
    return np.unique(
        np.column_stack([seq_idx, root - left_extension, length, period])[is_run],
        axis=0,
    )


def _lyndon_candidates(
    forest: SuffixForest, thresholds: RunThresholds
) -> tuple[np.ndarray, ...]:
    """Return the sequence, position and length of the longest Lyndon words with room to repeat.

    Each such word ends where the next smaller suffix begins. Reversing the symbol order also
    reverses the suffix order, so one tree covers both orderings.
    """
    seq_idx = np.tile(
        np.repeat(np.arange(len(forest.offsets) - 1), np.diff(forest.offsets)), 2
    )
    root = np.tile(np.arange(len(forest.rank)), 2)
    period = (
        np.concatenate([_next_smaller(forest.rank), _next_smaller(-forest.rank)]) - root
    )
    in_bounds = (
        root + (thresholds.min_repeats - 1) * period < forest.offsets[seq_idx + 1] - 1
    )
    return seq_idx[in_bounds], root[in_bounds], period[in_bounds]


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller rank for each position, or ``len(ranks)`` if none."""
    values = [*ranks.tolist(), int(ranks.min()) - 1]
    next_indices = list(range(1, len(values)))
    for i in np.flatnonzero(ranks[1:] > ranks[:-1])[::-1].tolist():
        value, j = values[i], next_indices[i + 1]
        while values[j] > value:
            j = next_indices[j]
        next_indices[i] = j
    return np.array(next_indices)


def _examine(texts: Sequence[bytes], thresholds: RunThresholds) -> pa.StructArray:
    documents = [text.split() for text in texts]
    runs = find_runs(documents, thresholds)
    offsets = lengths_to_offsets(np.bincount(runs[:, 0], minlength=len(texts)))
    for doc_idx in np.unique(runs[:, 0]):
        doc_runs = runs[offsets[doc_idx] : offsets[doc_idx + 1], 1:]
        documents[doc_idx] = _collapse_runs(documents[doc_idx], *doc_runs.T)
    run_lists = to_list_array(
        pa.StructArray.from_arrays(runs.T[1:], _RUN_FIELDS), offsets
    )
    collapsed = pa.array(map(b" ".join, documents), pa.binary())
    return pa.StructArray.from_arrays([run_lists, collapsed], ["runs", "collapsed"])


def _collapse_runs(
    words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray
) -> list[bytes]:
    start_counts = np.bincount(start + period, minlength=len(words) + 1)
    end_counts = np.bincount(start + length, minlength=len(words) + 1)
    return list(compress(words, (np.cumsum(start_counts - end_counts) == 0).tolist()))
