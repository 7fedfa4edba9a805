"""Compare counts aggregated within each herd's partition with counts that require a shuffle."""

import pytest

from herdstats.operators.distribution import allow_subset_partitioning
from herdstats.plans.inputs import Inputs
from tests.support import assert_rows_equal
from tests.test_scoring_by_herd import find_hash_shuffles


@pytest.mark.parametrize(("limit", "n_shuffles"), [(10**6, 1), (1000, 4)])
def test_counts_are_partitioned_by_herd_even_with_large_herds(
    spark, typical, monkeypatch, limit, n_shuffles
):
    monkeypatch.setattr("herdstats.operators.exposure.MAX_GATHERED_MONTHS", limit)
    by_herd = Inputs(spark, typical).gather_tracks()
    baseline = Inputs(spark, typical)
    with allow_subset_partitioning(spark):
        for name in ("exposure", "spell_counts"):
            assert (
                len(
                    find_hash_shuffles(getattr(by_herd, name).groupBy("dau_id").count())
                )
                == n_shuffles
            )
            herds = baseline.herds.hint("merge")
            assert_rows_equal(
                *(
                    getattr(src, name).join(herds, ["study_id", "dau_id"])
                    for src in (by_herd, baseline)
                )
            )
