"""Compare monthly rates stored per year with those stored as one row per month."""

import numpy as np
import pytest

from herdstats.fitting.rate_model import RateModel
from herdstats.fitting.shards import Shard
from herdstats.models import MULTISTATE
from tests.made_up_shards import rate_row, run_search


@pytest.mark.parametrize(
    ("variant", "length"),
    [("feSex_cTime_dreSpace_wsi", 1), ("cSex_mreTime_dreSpace_nCov", 6)],
)
def test_months_without_effects_share_one_rate(variant, length):
    model = RateModel(
        MULTISTATE, Shard(rate_row(MULTISTATE, variant, 4, n_occasions=6))
    )
    search = run_search(model)
    by_year = model.monthly_by_year(search)
    by_month = model.monthly(search)
    for name in ("s", "s_se", "h", "h_se", "o", "o_se"):
        assert by_year[name].shape == (4, 2, 3, length) and by_year["n_months"] == 6
        np.testing.assert_allclose(
            *np.broadcast_arrays(by_year[name], by_month[name]), rtol=1e-12
        )
