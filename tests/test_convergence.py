"""Test that a fit that hits the iteration limit is never reported as converged."""

import pandas as pd
import pytest

from herdstats.fitting import shards
from herdstats.plans import rate_fits


@pytest.mark.parametrize(
    "job",
    [
        rate_fits.fitted_annual_rates,
        rate_fits.fitted_composition_ratios,
        rate_fits.fit_known_fate_gaps,
        rate_fits.cross_validate_known_fate,
    ],
)
def test_job_without_convergence_report_raises_on_unconverged_fit(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(shards, "MAX_PASSES", 1)
    with pytest.raises(Exception, match="did not converge"):
        job(spark, awkward).collect()


@pytest.mark.parametrize("job", [rate_fits.fit_composition])
def test_job_with_convergence_report_flags_unconverged_fit(
    spark, awkward, monkeypatch, tmp_path, job
):
    monkeypatch.setattr(shards, "MAX_PASSES", 1)
    job(spark, awkward, str(tmp_path))
    assert not pd.read_parquet(tmp_path / "convergence").converged.any()
