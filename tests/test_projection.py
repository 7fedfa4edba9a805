"""Test long-run growth against the eigendecomposition of the projection matrix."""

import numpy as np
from pytest import approx

from herdstats.operators.projection import long_run_growth
from tests.brute_force import jacobian
from tests.support import make_dataframe

RATES_SCHEMA = "id int, r double, h2 double, o2 double, h3 double, o3 double"


def dominant_eigenpair(rates: np.ndarray) -> tuple[float, np.ndarray]:
    r, h2, o2, h3, o3 = rates
    adult_row = np.array([0, 1, 1 - h3]) * (1 - o3)
    eigenvalues, eigenvectors = np.linalg.eig(
        [r / 2 * adult_row, np.array([1, -h2, 0]) * (1 - o2), adult_row]
    )
    dominant_vector = eigenvectors[:, eigenvalues.real.argmax()].real
    return eigenvalues.real.max(), dominant_vector / dominant_vector.sum()


def test_growth_shares_and_elasticities(spark):
    cases = np.random.default_rng(0).uniform(0.001, [2, 0.98, 0.5, 0.98, 0.9], (200, 5))
    actual = long_run_growth(
        make_dataframe(
            spark, RATES_SCHEMA, [(i, *rates) for i, rates in enumerate(cases.tolist())]
        )
    )
    for i, *results in actual.collect():
        growth, shares = dominant_eigenpair(cases[i])
        elasticities = jacobian(
            lambda log_rates: np.log(dominant_eigenpair(np.exp(log_rates))[0]),
            np.log(cases[i]),
        )
        assert results == approx([growth, *shares, *elasticities], rel=1e-6, abs=1e-8)


def test_null_rate_propagates_to_all_outputs(spark):
    cases = [(i, *(None if j == i else 0.2 for j in range(5))) for i in range(5)]
    assert {
        tuple(row[1:])
        for row in long_run_growth(make_dataframe(spark, RATES_SCHEMA, cases)).collect()
    } == {(None,) * 9}
