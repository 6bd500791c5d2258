"""Exact binomial tail probabilities and confidence intervals, accurate for trillions of trials.

A tail is summed outwards from its first term until the terms are negligible, which takes a few
standard deviations. The first term uses the saddle-point expansion from Loader, "Fast and Accurate
Computation of Binomial Probabilities" (2000), because differences of log factorials suffer
catastrophic cancellation at this scale.
"""

from __future__ import annotations

import math

import numpy as np

_BLOCK_SIZE = 2**16
_LOG_SQRT_2PI = math.log(math.tau) / 2


def binomial_pmf(successes: int, trials: int, rate: float) -> float:
    """Return ``P(X = successes)``. The rate must be strictly between 0 and 1."""
    failures = trials - successes
    if not successes or not failures:
        return math.exp(successes * math.log(rate) + failures * math.log1p(-rate))
    correction = (
        _stirling_error(trials) - _stirling_error(successes) - _stirling_error(failures)
    )
    deviance = _deviance(successes, trials * rate) + _deviance(
        failures, trials * (1 - rate)
    )
    return (
        math.exp(correction - deviance - _LOG_SQRT_2PI)
        * (trials / successes / failures) ** 0.5
    )


def binomial_upper_tail(successes: int, trials: int, rate: float) -> float:
    """Return the upper-tail probability ``P(X >= successes)``."""
    if successes > trials or (rate <= 0 < successes):
        return 0.0
    if successes <= 0 or rate >= 1:
        return 1.0
    odds = rate / (1 - rate)
    if successes > trials * rate:
        return binomial_pmf(successes, trials, rate) * _tail_over_first_term(
            successes, trials, odds
        )
    lower_tail_ratio = _tail_over_first_term(trials - successes + 1, trials, 1 / odds)
    return 1 - binomial_pmf(successes - 1, trials, rate) * lower_tail_ratio


def clopper_pearson_interval(
    successes: int, trials: int, confidence: float = 0.95
) -> tuple[float, float]:
    """Return the two-sided Clopper-Pearson confidence interval for the success rate."""
    tail_prob = (1 - confidence) / 2
    return _lower_confidence_bound(
        successes, trials, tail_prob
    ), 1 - _lower_confidence_bound(trials - successes, trials, tail_prob)


def _lower_confidence_bound(successes: int, trials: int, tail_prob: float) -> float:
    """Use bisection to find the rate at which ``P(X >= successes)`` equals ``tail_prob``."""
    low, high = 0.0, successes / trials
    while low < (middle := (low + high) / 2) < high:
        if binomial_upper_tail(successes, trials, middle) < tail_prob:
            low = middle
        else:
            high = middle
    return high


def _tail_over_first_term(successes: int, trials: int, odds: float) -> float:
    total = term = 1.0
    for start in range(successes, trials, _BLOCK_SIZE):
        counts = np.arange(start, min(start + _BLOCK_SIZE, trials))
        terms = term * np.cumprod((trials - counts) / (counts + 1) * odds)
        total = total + float(terms.sum())
        term = terms[-1]
        if term < 1e-22 * total:
            break
    return total


def _stirling_error(n: int) -> float:
    """Return ``log(n!)`` minus its Stirling approximation."""
    if n < 30:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - _LOG_SQRT_2PI
    return 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)


def _deviance(observed: int, expected: float) -> float:
    """Compute ``observed * log(observed / expected) + expected - observed``.

    A series expansion avoids cancellation when the two values are close.
    """
    rel_diff = (observed - expected) / (observed + expected)
    if abs(rel_diff) > 0.1:
        return observed * math.log(observed / expected) + expected - observed
    return (observed - expected) * rel_diff + 2 * observed * sum(
        rel_diff**k / k for k in range(3, 20, 2)
    )
