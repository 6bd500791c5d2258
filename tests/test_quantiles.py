"""Compare histogram-refinement quantiles with NumPy and check exact stratified split sizes."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketcast.operators import quantiles
from basketcast.plans import modelling, modelling_sql
from tests.support import assert_same_table, run_sql

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1]

_rng = np.random.default_rng(0)
SAMPLES = {
    "normal": _rng.normal(size=50_001),
    "one-value-is-a-third": np.where(
        _rng.random(30_000) < 1 / 3, 0.1, _rng.normal(size=30_000)
    ),
    "all-magnitudes": _rng.choice([-1, 1], 5000) * 10 ** _rng.uniform(-320, 308, 5000),
    "neighbouring-doubles": 1 + _rng.integers(0, 9, 500) * 2.0**-52,
    "extremes": np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 1.7e308]),
    "single": np.array([4.0]),
}


def make_labelled_df(spark, labels):
    table = pa.table(
        {"order_id": np.arange(len(labels)), "y": pa.array(labels, pa.float64())}
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_match_numpy_within_three_refinement_scans(spark, name, monkeypatch):
    original_divide, scans = quantiles._divide, []
    monkeypatch.setattr(
        quantiles, "_divide", lambda *args: scans.append(1) or original_divide(*args)
    )
    actual = quantiles.compute_exact_quantiles(
        make_labelled_df(spark, SAMPLES[name]), "y", PROBABILITIES
    )
    assert actual == np.quantile(SAMPLES[name], PROBABILITIES).tolist()
    assert len(scans) <= 3


def test_quantiles_match_numpy_with_two_bins(spark):
    values = SAMPLES["normal"][:300]
    actual = quantiles.compute_exact_quantiles(
        make_labelled_df(spark, values), "y", PROBABILITIES, bins=2
    )
    assert actual == np.quantile(values, PROBABILITIES).tolist()


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop", "empty_shop"])
def test_stratified_split_matches_sql_strata_and_fit_fraction(spark, shop, request):
    data_dir = request.getfixturevalue(shop)
    split_df = modelling.split_orders_by_size(spark, data_dir)
    assert_same_table(
        split_df.drop("split_name"), run_sql(data_dir, modelling_sql.ORDER_SIZE_STRATA)
    )
    split_counts = Counter((row.stratum, row.split_name) for row in split_df.collect())
    for stratum in {stratum for stratum, _ in split_counts}:
        size = split_counts[stratum, "fit"] + split_counts[stratum, "holdout"]
        assert split_counts[stratum, "fit"] == math.ceil(3 * size / 5)
