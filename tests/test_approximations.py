"""Compare sketch-based and bootstrap estimates with exact values."""

import math

import numpy as np
import pytest

from herdstats.operators import surveys
from herdstats.plans.collars import approx_monitored_animals
from herdstats.plans.composition import bootstrap_composition_ratios
from herdstats.plans.inputs import Inputs
from herdstats.plans.survival import approx_survival_bands
from tests.support import assert_rows_equal, defined, rows, run_sql, table


@pytest.fixture(params=["typical", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_survival_bands_are_within_half_a_percentile(spark, folder):
    exact = (
        table(folder, "kf_monthly_survival").dropna().groupby(["sex", "yr", "mon"]).s
    )
    bands = approx_survival_bands(spark, folder).collect()
    assert len(bands) == exact.ngroups
    for sex, yr, mon, n_values, *quantiles in bands:
        values = np.sort(exact.get_group((sex, yr, mon)))
        assert n_values == len(values) and quantiles == sorted(quantiles)
        for level, quantile in zip((0.025, 0.5, 0.975), quantiles):
            ranks = [
                math.floor((level - 0.005) * n_values),
                math.ceil((level + 0.005) * n_values) + 1,
            ]
            lower, upper = values[np.clip(ranks, 1, n_values) - 1]
            assert lower - 1e-12 <= quantile <= upper + 1e-12


def test_monitored_animal_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        """SELECT unit_code, year(checked_on) AS yr, count(DISTINCT animal_id), max(checked_on) FROM collar_checks
        WHERE status = 1 AND animal_id IS NOT NULL AND unit_code IS NOT NULL AND checked_on IS NOT NULL
        GROUP BY CUBE (unit_code, yr)""",
    )
    for actual, expected in zip(
        rows(approx_monitored_animals(spark, folder)), rows(exact), strict=True
    ):
        assert actual == (
            *expected[:2],
            pytest.approx(expected[2], rel=0.05),
            expected[3],
        )


def test_bootstrap_preserves_exact_ratios(spark, folder):
    result = bootstrap_composition_ratios(spark, folder).toArrow()
    columns = ("dau_id", "yr", "n_surveys", "yf", "mf")
    assert_rows_equal(
        rows(result, *columns), rows(defined(folder, "composition_counts"), *columns)
    )
    for n_surveys, ratio, std_error in rows(result, "n_surveys", "yf", "yf_se"):
        assert (std_error is None) == (n_surveys == 1 or ratio is None)


@pytest.mark.parametrize("ratio, counted", [("yf", "young"), ("mf", "male")])
def test_bootstrap_standard_errors_match_ratio_estimator(
    spark, typical, ratio, counted
):
    result = (
        bootstrap_composition_ratios(spark, typical).toPandas().query("n_surveys >= 20")
    )
    joined = table(typical, "current_surveys").query("verdict == 'valid'").merge(result)
    herd_years = joined.assign(
        square=(joined[counted] - joined[ratio] * joined.female) ** 2
    ).groupby(["dau_id", "yr"])
    se_ratio = herd_years[f"{ratio}_se"].first() / (
        herd_years.square.sum() ** 0.5 / herd_years.female.sum()
    )
    assert (
        len(se_ratio) > 20
        and se_ratio.between(0.65, 1.35).all()
        and se_ratio.median() == pytest.approx(1, abs=0.08)
    )


def test_bootstrap_ignores_row_order(spark, tiny):
    inputs = Inputs(spark, tiny)
    reordered_dfs = inputs.usable_surveys.repartition(5), inputs.usable_surveys.orderBy(
        "male"
    )
    assert_rows_equal(
        *(surveys.bootstrap_ratios(df, inputs.herds) for df in reordered_dfs)
    )
