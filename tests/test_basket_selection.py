"""Test basket selection against brute-force enumeration and direct convolution."""

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from basketcast.functions.probability import FULL_PRECISION, reciprocal_quadrature
from basketcast.operators.baskets import demand, ranking, selection
from basketcast.plans import baskets
from basketcast.sources.schemas import SCORES
from basketcast.sources.tables import create_local_table
from tests.support import collect_sorted_rows

KNOWN_BASKETS = [
    ([0.9], "1"),
    ([0.5], "1 None"),
    ([0.2], "None"),
    ([1 / 3], "None"),
    ([2 / 3], "1 None"),
    ([0.3, 0.2], "1 None"),
    ([0.4, 0.3], "1 2 None"),
    ([0.5, 0.5], "1 2"),
    ([0.1, 0.8, 0.9], "3 2"),
    ([0.0, 0.0], "None"),
    ([1.0, 1.04, 1.0], "1 2 3"),
    ([1.2, -0.1, None], "1"),
]


def make_scores_df(spark, score_lists):
    rows = [
        (order, n, score)
        for order, probs in enumerate(score_lists)
        for n, score in enumerate(probs, 1)
    ]
    return create_local_table(spark, rows, SCORES)


def make_short_score_lists(count=150):
    rng = random.Random(3)

    def sample_score():
        return rng.choice(
            [0.0, 1.0, 0.5, rng.random(), rng.random(), rng.random() ** 6]
        )

    return [[sample_score() for _ in range(rng.randint(1, 8))] for _ in range(count)]


def enumerate_outcomes(probs):
    for outcome in itertools.product([0, 1], repeat=len(probs)):
        yield outcome, math.prod(p if hit else 1 - p for p, hit in zip(probs, outcome))


def enumerated_f1(probs, k, with_none):
    basket = set(range(k)) | ({None} if with_none else set())
    expected_f1 = 0.0
    for outcome, prob in enumerate_outcomes(sorted(probs, reverse=True)):
        truth = {rank for rank, hit in enumerate(outcome) if hit} or {None}
        expected_f1 += prob * 2 * len(basket & truth) / (len(basket) + len(truth))
    return expected_f1


def poisson_binomial_pmf(probs):
    pmf = np.ones(1)
    for p in probs:
        pmf = np.convolve(pmf, [1 - p, p])
    return pmf


def convolved_f1(ranked, k):
    hit_pmf = poisson_binomial_pmf(ranked[:k])
    miss_pmf = poisson_binomial_pmf(ranked[k:])
    hits = np.flatnonzero(hit_pmf > 1e-30)
    misses = np.flatnonzero(miss_pmf > 1e-30)
    return (
        hit_pmf[hits]
        @ (2 * hits[:, None] / (k + hits[:, None] + misses))
        @ miss_pmf[misses]
    )


@given(
    st.integers(3, 20_001),
    st.floats(0, 1),
    st.sampled_from([FULL_PRECISION, 1e-6, 0.0025]),
)
def test_quadrature_approximates_reciprocal(max_denominator, exponent, precision):
    m = max(1, round(max_denominator**exponent))
    nodes, weights = reciprocal_quadrature(max_denominator, precision)
    assert m * (weights @ nodes**m) == approx(1, abs=precision + (m + 20) * 1e-16)


def test_known_baskets(spark, either_route):
    baskets_df = selection.optimal_baskets(
        make_scores_df(spark, [probs for probs, _ in KNOWN_BASKETS])
    )
    assert collect_sorted_rows(baskets_df) == [
        (order, text) for order, (_, text) in enumerate(KNOWN_BASKETS)
    ]


def test_f1_curve_matches_enumeration(spark, either_route):
    score_lists = make_short_score_lists()
    points = collect_sorted_rows(
        selection.expected_f1_curve(make_scores_df(spark, score_lists))
    )
    assert len(points) == sum(2 * (len(probs) + 1) for probs in score_lists)
    for order, k, with_none, f1 in points:
        assert f1 == approx(
            enumerated_f1(score_lists[order], k, with_none), rel=1e-13, abs=0
        )


@pytest.mark.parametrize("top", [None, 3])
def test_count_distribution_matches_enumeration(spark, either_route, top):
    score_lists = make_short_score_lists(40)
    top_scores = [sorted(probs, reverse=True)[:top] for probs in score_lists]
    points = collect_sorted_rows(
        demand.compute_reorder_count_distribution(
            make_scores_df(spark, score_lists), top
        )
    )
    assert [point[:2] for point in points] == [
        (order, hits)
        for order, probs in enumerate(top_scores)
        for hits in range(len(probs) + 1)
    ]
    for order, hits, probability in points:
        outcome_probs = [
            prob
            for outcome, prob in enumerate_outcomes(top_scores[order])
            if sum(outcome) == hits
        ]
        assert probability == approx(sum(outcome_probs), rel=1e-12, abs=0)


def test_p_none_is_used_when_supplied_and_derived_when_null(spark, either_route):
    rows = [
        (order, n, 0.3, p)
        for order, p in enumerate([0.0, 0.95, None])
        for n in (1, 2, 3)
    ]
    scores_df = create_local_table(
        spark, rows, "order_id long, product_id long, score double, p_none double"
    )
    expected = [(0, "1 2 3"), (1, "None"), (2, "1 2 3 None")]
    assert collect_sorted_rows(selection.optimal_baskets(scores_df)) == expected


def test_long_candidate_list_is_chunked_without_losing_precision(spark):
    ranked = np.sort(np.random.default_rng(0).random(25_000) ** 8)[::-1]
    scores_df = make_scores_df(spark, [ranked.tolist(), [0.9]])
    chunks_df = ranking.build_ranked_lists(scores_df).pieces
    assert collect_sorted_rows(chunks_df.selectExpr("size(items)")) == [
        (5_000,),
        (10_000,),
        (10_000,),
    ]

    curve = dict(
        selection.expected_f1_curve(scores_df)
        .where("order_id = 0 AND NOT with_none")
        .select("k", "expected_f1")
        .collect()
    )
    best_k = max(curve, key=curve.get)
    for k in (1, best_k, 10_001, 25_000):
        assert curve[k] == approx(convolved_f1(ranked, k), rel=1e-11)
    baskets_df = selection.describe_baskets(selection.choose_baskets(scores_df))
    sizes_df = baskets_df.select("order_id", "candidates", "k", "with_none")
    assert collect_sorted_rows(sizes_df) == [
        (0, 25_000, best_k, False),
        (1, 1, 1, False),
    ]

    distribution = collect_sorted_rows(
        demand.compute_reorder_count_distribution(scores_df).where("order_id = 0")
    )
    expected = poisson_binomial_pmf(ranked)
    expected[expected < 1e-100] = 0
    np.testing.assert_allclose(
        [prob for _, _, prob in distribution], expected, rtol=1e-10
    )


def test_baskets_are_invariant_to_row_order_partitioning_and_duplicates(spark):
    scores_df = make_scores_df(spark, make_short_score_lists())
    duplicated_df = scores_df.union(scores_df.sample(0.5, seed=1)).repartition(13)
    assert collect_sorted_rows(
        selection.optimal_baskets(duplicated_df)
    ) == collect_sorted_rows(selection.optimal_baskets(scores_df))


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_approx_baskets_are_within_f1_tolerance(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    f1_by_basket = {
        point[:3]: point[3]
        for point in collect_sorted_rows(baskets.expected_f1_curve(spark, data_dir))
    }
    optimal = {
        row.order_id: row for row in baskets.best_basket_size(spark, data_dir).collect()
    }
    approximate = baskets.approx_optimal_baskets(spark, data_dir).collect()
    assert sorted(row.order_id for row in approximate) == sorted(optimal)
    for row in approximate:
        assert (
            f1_by_basket[row.order_id, row.k, row.with_none]
            >= optimal[row.order_id].expected_f1 - 0.005
        )
        assert row.candidates == optimal[row.order_id].candidates
        assert len(row.products.split(" ")) == row.k + row.with_none
