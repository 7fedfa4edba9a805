"""Test standard errors of monthly rates against the delta method on the full covariance matrix."""

import numpy as np
import pytest
from pytest import approx

from herdstats.fitting.rate_model import RateModel
from herdstats.fitting.shards import Shard
from herdstats.models import MULTISTATE
from tests.made_up_shards import rate_row, run_search


@pytest.mark.parametrize("n_herds", [2, 40])
def test_monthly_standard_errors_match_full_covariance_delta_method(n_herds):
    model = RateModel(
        MULTISTATE, Shard(rate_row(MULTISTATE, "feSex_mreTime_dreSpace_wsi", n_herds))
    )
    search = run_search(model, held_sds=0.5)
    full_cov = search.covariance(np.arange(len(search.point)))
    monthly = model.monthly(search)
    np.testing.assert_allclose(
        search.covariance_with_all(model.herd_at), full_cov[model.herd_at], atol=1e-14
    )
    for cell in np.ndindex(2, 2, 3, 12):
        (herd, sex, year, month), s, h = cell, monthly["s"][cell], monthly["h"][cell]
        term_indices = [
            model.fixed_at[sex],
            model.herd_at[herd],
            model.period_at[model.calendar[year, month]],
        ]
        gradient = np.zeros(len(full_cov))
        logit_gradient = np.array([s * (1 - s), -s * h])
        gradient[term_indices], gradient[model.fixed_at[-1]] = (
            logit_gradient,
            logit_gradient * model.wsi[herd, year],
        )
        assert monthly["s_se"][cell] ** 2 == approx(
            gradient @ full_cov @ gradient, rel=1e-9
        )
