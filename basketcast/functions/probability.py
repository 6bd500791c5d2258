"""Array functions over the purchase probabilities of an order's ranked candidates.

Candidate ``i`` is purchased independently with probability ``p_i``. Given ``S`` purchases in total,
``H`` of them in the top ``k``, the top-``k`` basket has an F1 score of ``2H / (k + S)``.

The division makes the expectation hard to compute, so it is approximated by a short exponential
sum, ``1/m = sum_q w_q * t_q**m``, which holds uniformly in ``m`` to any chosen precision (Beylkin
and Monzon, "Approximation by exponential sums revisited", 2010). Expectations of powers factorise
over independent candidates, so with ``f_i(t) = 1 - p_i + p_i * t``::

    E[H / (k + S)] = sum_q w_q * t_q**k * G(t_q) * R_k(t_q)
    G(t) = product of f_i(t) over all i        R_k(t) = sum of p_i * t / f_i(t) over i <= k

All basket sizes can therefore be evaluated in one pass over the list. Because ``G`` is a product
and ``R`` a cumulative sum, a long list can be split into chunks and processed by separate tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value, so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A relative error below double-precision machine epsilon.
FULL_PRECISION = 1e-16
# Baskets this close to the best F1 are tied. Prefer the smallest, then the one with None.
TIE_TOLERANCE = 1e-12

# Basket sizes are 32-bit integers. All chunks of a list use the quadrature nodes for this length.
_MAX_LIST_LENGTH = 2**31
# Lists are evaluated in batches of about this many candidates, so the arrays fit in the CPU cache.
_BATCH_CANDIDATES = 2048
# Tails of partial distributions are truncated here, 30 orders of magnitude below any reported value.
_TAIL_CUTOFF = 1e-130

_DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())


def reciprocal_quadrature(
    max_denominator: int, precision: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes ``t`` and weights ``w`` such that ``sum(w * t**m)`` approximates ``1/m``.

    The result holds for ``m`` in ``1..max_denominator`` with relative error ``precision``. It uses
    the trapezoidal rule to integrate ``exp(-m * u)`` over positive ``u``, after substituting
    ``u = exp(x - exp(-x)) / max_denominator``.
    """
    log_inv_error = math.log(40 / precision)
    step = math.pi**2 / (log_inv_error + 4)
    x = np.arange(
        -math.log(log_inv_error), math.log(log_inv_error * max_denominator) + step, step
    )
    u = np.exp(x - np.exp(-x)) / max_denominator
    return np.exp(-u), step * u * (1 + np.exp(-x))


def _compute_factors(p: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``G`` per node and ``R`` per candidate and node, along the last axis of ``p``."""
    terms = p[..., None] * nodes
    factors = terms + (1 - p)[..., None]
    terms /= factors
    return factors.prod(axis=-2), np.cumsum(terms, axis=-2, out=terms)


def _compute_expected_f1(
    sizes: np.ndarray,
    product: np.ndarray,
    running_sums: np.ndarray,
    p_none: np.ndarray,
    quadrature: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Compute expected F1 per list and basket size; the last axis is (with None, without None).

    Predicting None adds one to the basket size and counts as a hit if nothing is purchased.
    """
    nodes, weights = quadrature
    coefficients = (2 * weights * product)[..., None] * np.stack(
        [nodes, np.ones_like(nodes)], axis=-1
    )
    scores = (running_sums * np.exp(sizes[:, None] * np.log(nodes))) @ coefficients
    scores[..., 0] += 2 * p_none[..., None] / (sizes + 2)
    return scores


def _unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and zero-based offsets, including the end offset."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _batch_by_length(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(indices, length)`` for each batch of equal-length lists."""
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _BATCH_CANDIDATES // length)
        for start in range(0, len(indices), batch_size):
            yield indices[start : start + batch_size], length


def _iter_f1_curves(
    lists: pa.Array, none_probs: pa.Array, precision: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of list indices with one row of expected F1 scores per list."""
    values, offsets = _unpack_lists(lists)
    overrides = none_probs.to_numpy(zero_copy_only=False)
    for indices, length in _batch_by_length(offsets):
        p = values[offsets[indices, None] + np.arange(length)]
        p_none = np.where(
            np.isnan(overrides[indices]), (1 - p).prod(axis=1), overrides[indices]
        )
        quadrature = reciprocal_quadrature(2 * length + 1, precision)
        curves = _compute_expected_f1(
            np.arange(1, length + 1),
            *_compute_factors(p, quadrature[0]),
            p_none,
            quadrature,
        )
        yield indices, np.column_stack(
            [p_none, np.zeros(len(p)), curves.reshape(len(p), -1)]
        )


def f1_curve(p: Column, p_none: Column) -> Column:
    """Compute expected F1 for basket sizes ``k = 0..n`` of a full list, with and then without None.

    A null ``p_none`` defaults to the probability that no candidate is purchased.
    """

    @F.arrow_udf(_DOUBLE_ARRAY_TYPE)
    def f1_curve(lists: pa.Array, none_probs: pa.Array) -> pa.Array:
        output_offsets = 2 * (_unpack_lists(lists)[1] + np.arange(len(lists) + 1))
        result = np.empty(output_offsets[-1])
        for indices, curves in _iter_f1_curves(lists, none_probs, FULL_PRECISION):
            result[output_offsets[indices, None] + np.arange(curves.shape[1])] = curves
        return pa.ListArray.from_arrays(output_offsets, result)

    return f1_curve(p, p_none)


def best_basket(p: Column, p_none: Column, precision: float = FULL_PRECISION) -> Column:
    """Return ``k``, ``with_none`` and ``expected_f1`` at the first maximum of ``f1_curve``."""

    @F.arrow_udf("struct<k: int, with_none: boolean, expected_f1: double>")
    def best_basket(lists: pa.Array, none_probs: pa.Array) -> pa.Array:
        best_positions = np.empty(len(lists), np.int32)
        best_scores = np.empty(len(lists))
        for indices, curves in _iter_f1_curves(lists, none_probs, precision):
            is_tied = curves >= curves.max(axis=1, keepdims=True) - TIE_TOLERANCE
            best_positions[indices] = is_tied.argmax(axis=1)
            best_scores[indices] = curves[
                np.arange(len(indices)), best_positions[indices]
            ]
        return pa.StructArray.from_arrays(
            [best_positions // 2, best_positions % 2 == 0, best_scores],
            ["k", "with_none", "expected_f1"],
        )

    return best_basket(p, p_none)


def chunk_factors(p: Column, precision: float = FULL_PRECISION) -> Column:
    """Compute a chunk's partial aggregates: ``G`` and the final ``R`` per node, and ``G(0)``."""

    @F.arrow_udf(
        "struct<product: array<double>, running: array<double>, none_bought: double>"
    )
    def chunk_factors(chunks: pa.Array) -> pa.Array:
        nodes, _ = reciprocal_quadrature(2 * _MAX_LIST_LENGTH, precision)
        summaries = []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            product, running_sums = _compute_factors(chunk, nodes)
            summaries.append((product, running_sums[-1].copy(), (1 - chunk).prod()))
        return pa.StructArray.from_arrays(
            list(zip(*summaries)), ["product", "running", "none_bought"]
        )

    return chunk_factors(p)


def chunk_f1_curve(
    p: Column,
    p_none: Column,
    chunk_offset: Column,
    product: Column,
    prefix_sum: Column,
    precision: float = FULL_PRECISION,
) -> Column:
    """Compute the segment of ``f1_curve`` for baskets that end in this chunk.

    ``chunk_offset`` is the number of candidates ranked above the chunk. For each node, ``product``
    holds ``G`` for the full list and ``prefix_sum`` holds ``R`` for those higher-ranked candidates.
    The first chunk also includes ``k = 0``.
    """

    @F.arrow_udf(_DOUBLE_ARRAY_TYPE)
    def chunk_f1_curve(*columns: pa.Array) -> pa.Array:
        quadrature = reciprocal_quadrature(2 * _MAX_LIST_LENGTH, precision)
        curves = []
        for chunk, none_prob, offset, total_product, initial_sum in zip(
            *(column.to_numpy(zero_copy_only=False) for column in columns)
        ):
            sizes = offset + np.arange(1, len(chunk) + 1)
            running_sums = initial_sum + _compute_factors(chunk, quadrature[0])[1]
            scores = _compute_expected_f1(
                sizes, total_product, running_sums, np.asarray(none_prob), quadrature
            ).ravel()
            curves.append(
                scores if offset else np.concatenate([[none_prob, 0.0], scores])
            )
        return pa.array(curves, pa.list_(pa.float64()))

    return chunk_f1_curve(p, p_none, chunk_offset, product, prefix_sum)


def count_distribution(p: Column) -> Column:
    """Compute the Poisson binomial PMF of the number of candidates purchased, over ``0..n``.

    Only non-negative terms are added, so even the far tails keep their relative precision.
    """

    @F.arrow_udf(_DOUBLE_ARRAY_TYPE)
    def count_distribution(lists: pa.Array) -> pa.Array:
        values, offsets = _unpack_lists(lists)
        output_offsets = offsets + np.arange(len(offsets))
        result = np.empty(output_offsets[-1])
        for indices, length in _batch_by_length(offsets):
            pmf = np.zeros((length + 1, len(indices)))
            pmf[0] = 1
            for rank, probs in enumerate(
                values[offsets[indices] + np.arange(length)[:, None]], 1
            ):
                shifted_mass = pmf[:rank] * probs
                pmf[:rank] *= 1 - probs
                pmf[1 : rank + 1] += shifted_mass
            result[output_offsets[indices] + np.arange(length + 1)[:, None]] = pmf
        return pa.ListArray.from_arrays(output_offsets, result)

    return count_distribution(p)


def convolve_distributions(distributions: Column) -> Column:
    """Convolve the distributions of independent counts to get the distribution of their sum.

    Each input, like the result, is a struct of a minimum count (``lowest``) and the PMF starting at
    that count (``chances``). Negligible tails are truncated, so the array grows only with the
    square root of the list length.
    """

    @F.arrow_udf("struct<lowest: int, chances: array<double>>")
    def convolve_distributions(groups: pa.Array) -> pa.Array:
        min_counts, pmfs = [], []
        for group in groups:
            min_count, pmf = 0, np.ones(1)
            for dist in group:
                pmf = np.convolve(pmf, dist["chances"].values.to_numpy())
                first, last = np.flatnonzero(pmf >= _TAIL_CUTOFF)[[0, -1]]
                min_count = min_count + dist["lowest"].as_py() + first
                pmf = pmf[first : last + 1]
            min_counts.append(min_count)
            pmfs.append(pmf)
        fields = [
            pa.array(min_counts, pa.int32()),
            pa.array(pmfs, pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(fields, ["lowest", "chances"])

    return convolve_distributions(distributions)
