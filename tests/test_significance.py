"""Compare binomial tail probabilities with exact rational sums and large-sample approximations."""

import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from basketcast.functions import binomial
from basketcast.operators.model.metrics import compute_accuracy_significance
from basketcast.sources.tables import create_local_table


def exact_binomial_tail(successes, trials, rate):
    p = Fraction(rate)
    success_counts = range(successes, trials + 1)
    return float(
        sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in success_counts
        )
    )


def compute_significance(spark, *counts):
    confusion_df = create_local_table(
        spark, [counts], "tp long, fp long, fn long, tn long"
    )
    return compute_accuracy_significance(confusion_df).first()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 130), st.integers(1, 120), st.fractions(0, 1, max_denominator=200)
)
def test_upper_tail_matches_exact_sum(successes, trials, rate):
    actual = binomial.binomial_upper_tail(successes, trials, float(rate))
    assert actual == approx(
        exact_binomial_tail(successes, trials, rate), rel=1e-11, abs=0
    )


@pytest.mark.parametrize(
    ("successes", "trials"), [(1, 2), (1, 90), (7, 10), (29, 60), (99, 100)]
)
def test_clopper_pearson_interval_is_equal_tailed(successes, trials):
    lower, upper = binomial.clopper_pearson_interval(successes, trials, 0.9)
    assert exact_binomial_tail(successes, trials, lower) == approx(0.05, rel=1e-11)
    assert 1 - exact_binomial_tail(successes + 1, trials, upper) == approx(
        0.05, rel=1e-11
    )


def test_upper_tail_matches_large_sample_approximations():
    n = 10**12
    central_pmf = math.sqrt(2 / math.pi / n)
    assert binomial.binomial_upper_tail(n // 2, n, 0.5) == approx(
        (1 + central_pmf) / 2, rel=1e-9
    )
    assert binomial.binomial_upper_tail(3, n, 2 / n) == approx(
        1 - 5 * math.exp(-2), rel=1e-9
    )
    three_sigma_tail = NormalDist().cdf(-(1_500_000 - 0.5) / 500_000)
    assert binomial.binomial_upper_tail(n // 2 + 1_500_000, n, 0.5) == approx(
        three_sigma_tail, rel=1e-8
    )


def test_significance_report_matches_hand_computed_values(spark):
    # 8 of 10 predictions are correct, and 7 of 10 labels are positive.
    p_value = 45 * 0.7**8 * 0.3**2 + 10 * 0.7**9 * 0.3 + 0.7**10
    expected = (
        10,
        8,
        0.4439045,
        0.9747893,
        0.7,
        p_value,
        0.5,
        0.4795001,
        0.7,
        0.5,
        0.5,
        6 / 7,
    )
    assert tuple(compute_significance(spark, 5, 0, 2, 3)) == approx(expected)


def test_significance_report_handles_edge_cases(spark):
    assert compute_significance(spark, 0, 0, 0, 0) == (0, 0, *[None] * 10)
    all_correct = (4, 4, 0.025**0.25, 1, 1, 1, None, None, 1, 1, 1, None)
    assert tuple(compute_significance(spark, 4, 0, 0, 0)) == approx(all_correct)
    all_incorrect = (2, 0, 0, 1 - 0.025**0.5, 0.5, 1, 0, 1, 0.5, 0, 0.5, 0)
    assert tuple(compute_significance(spark, 0, 1, 1, 0)) == approx(all_incorrect)


def test_significance_report_is_numerically_stable_for_large_counts(spark):
    report = compute_significance(
        spark, *(percent * 10**10 for percent in (85, 3, 5, 7))
    )
    margin = NormalDist().inv_cdf(0.975) * math.sqrt(0.92 * 0.08 / 10**12)
    assert all(map(math.isfinite, report))
    assert report[2:4] == approx((0.92 - margin, 0.92 + margin), abs=1e-11)
    assert report.accuracy_p_value == report.mcnemar_p_value == 0
