"""Pairwise second moments of columns, computed per batch with matrix multiplication."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS_SCHEMA = (
    "a long, b long, rows long, moment_ab double, "
    "mean_a double, moment_aa double, min_a double, max_a double, "
    "mean_b double, moment_bb double, min_b double, max_b double"
)


def pair_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of ``width`` double columns into one row per column pair ``a < b``.

    A pair's statistics cover the rows where both columns are non-null; its moments are sums of
    products of deviations from the means. Matrix entry ``[i, j]`` describes column ``i`` over the
    rows where column ``j`` is non-null.
    """
    counts, sums, squares, products = np.zeros((4, width, width))
    mins = np.full((width, width), np.inf)
    maxs = np.full((width, width), -np.inf)
    shift = None
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        if shift is None:
            # Shift by an approximate mean to avoid cancellation on large values with low variance.
            shift = (np.nansum(values, axis=1) / not_null.sum(axis=1).clip(1))[:, None]
        shifted = np.where(not_null, values - shift, 0.0)
        mask = not_null.astype(float)
        counts += mask @ mask.T
        sums += shifted @ mask.T
        squares += np.square(shifted) @ mask.T
        products += shifted @ shifted.T

        is_complete = not_null.all(axis=1)
        subsets = [(is_complete, values)]
        subsets += [([j], values[:, not_null[j]]) for j in np.flatnonzero(~is_complete)]
        for paired_cols, subset in subsets:
            batch_min = np.fmin.reduce(subset, axis=1, initial=np.inf, keepdims=True)
            batch_max = np.fmax.reduce(subset, axis=1, initial=-np.inf, keepdims=True)
            mins[:, paired_cols] = np.minimum(mins[:, paired_cols], batch_min)
            maxs[:, paired_cols] = np.maximum(maxs[:, paired_cols], batch_max)

    means = sums / counts.clip(1)
    a, b = np.triu_indices(width, 1)
    columns = {
        "a": a,
        "b": b,
        "rows": counts[a, b].astype(np.int64),
        "moment_ab": (products - means * sums.T)[a, b],
    }
    for side, indices in (("a", (a, b)), ("b", (b, a))):
        columns[f"mean_{side}"] = (means + (0.0 if shift is None else shift))[indices]
        columns[f"moment_{side}{side}"] = (squares - means * sums).clip(0)[indices]
        columns[f"min_{side}"] = mins[indices]
        columns[f"max_{side}"] = maxs[indices]
    yield pa.record_batch(columns)
