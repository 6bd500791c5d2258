"""Exact quantiles of a column of any length, without sorting or shuffling its values.

Each target rank is bounded by a value range, initially that of the whole column. Each scan builds
a histogram of every range to find the bin containing the rank; that bin's minimum and maximum
become the next range. The search converges when the range holds a single value. Each scan narrows
all ranges about a thousandfold, and a heavily repeated value only speeds up convergence.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 2048


class _Range(NamedTuple):
    """An inclusive value range from ``low`` to ``high``, starting at rank ``first_rank``."""

    first_rank: int
    low: float
    high: float


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def compute_exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], bins: int = BINS
) -> list[float]:
    """Return the quantiles of the column's finite values, or an empty list if it has none.

    Uses linear interpolation, the default in NumPy and R. ``rows`` is scanned several times and
    should be materialized. Each scan collects fewer than ``bins + 4200`` rows to the driver for
    each of the two values adjacent to a quantile.
    """
    if bins < 1 or not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Shares must lie between 0 and 1, and there must be a bin")
    values = rows.select(finite_or_null(column).alias("value")).dropna()
    count, low, high = values.agg(F.count("*"), F.min("value"), F.max("value")).first()
    if count == 0:
        return []
    positions = [(count - 1) * probability for probability in probabilities]
    rank_pairs = [(math.floor(position), math.ceil(position)) for position in positions]
    value_by_rank = _find_values_at_ranks(
        values, {rank for pair in rank_pairs for rank in pair}, low, high, bins
    )
    return [
        float(
            np.quantile(
                [value_by_rank[lower_rank], value_by_rank[upper_rank]],
                position - lower_rank,
            )
        )
        for position, (lower_rank, upper_rank) in zip(positions, rank_pairs)
    ]


def _find_values_at_ranks(
    values: DataFrame, ranks: Iterable[int], low: float, high: float, bins: int
) -> dict[int, float]:
    """Return the value at each zero-based rank."""
    range_by_rank = dict.fromkeys(ranks, _Range(0, low, high))
    while pending_ranks := [
        rank for rank, bounds in range_by_rank.items() if bounds.low < bounds.high
    ]:
        subranges = _divide(
            values, sorted({range_by_rank[rank] for rank in pending_ranks}), bins
        )
        first_ranks = [subrange.first_rank for subrange in subranges]
        range_by_rank.update(
            (rank, subranges[bisect_right(first_ranks, rank) - 1])
            for rank in pending_ranks
        )
    return {rank: bounds.low for rank, bounds in range_by_rank.items()}


def _divide(values: DataFrame, ranges: Sequence[_Range], bins: int) -> list[_Range]:
    """Split sorted, disjoint ranges into bins and return the non-empty bins as subranges."""
    value = F.col("value")
    bin_keys = (
        F.when(
            value.between(bounds.low, bounds.high),
            F.struct(
                F.lit(range_index).alias("range"),
                _bin_index(value, bounds, bins).alias("bin"),
            ),
        )
        for range_index, bounds in enumerate(ranges)
    )
    histogram = (
        values.groupBy(F.coalesce(*bin_keys).alias("place"))
        .agg(F.count("*"), F.min(value), F.max(value))
        .dropna()
    )
    subranges = []
    next_ranks = [bounds.first_rank for bounds in ranges]
    for (range_index, _), count, low, high in sorted(histogram.collect()):
        subranges.append(_Range(next_ranks[range_index], low, high))
        next_ranks[range_index] += count
    return subranges


def _bin_index(value: Column, bounds: _Range, bins: int) -> Column:
    """Return a bin index that is non-decreasing in ``value`` and differs at the range's endpoints.

    Combines equal-width and log2 binning so that outliers cannot force all other values into one bin.
    """
    scale = 1.0 if math.isfinite(bounds.high - bounds.low) else 0.5
    normalized = (value * scale - bounds.low * scale) / (
        bounds.high * scale - bounds.low * scale
    )
    log_bin = F.signum(value) * F.zeroifnull(F.floor(F.log2(F.abs(value))) + 1076)
    return F.floor(normalized * bins) + log_bin.cast("long")
