"""Tests against small examples with hand-calculated expected values."""

import math
from datetime import UTC, date, datetime
from itertools import count

import pytest

from herdstats.operators import exposure
from herdstats.plans import collars, composition, population, survival
from tests.support import assert_rows_equal, make_dataframe, rows, write_tables

NOW = datetime(2024, 1, 1, tzinfo=UTC)
CLASSES = [(age, sex) for age in (1, 2, 3) for sex in (1, 2)]
SIZES = {2020: (100, 100, 80, 60, 300, 140), 2021: (189, 189, 72, 64, 315, 135)}
RATES = {2: (0.7, 0.1, 0.2), 3: (0.8, 0.1, 0.1)}


def write_single_herd_tables(
    data_dir,
    family: str,
    variant: str,
    nodes: list[dict],
    statuses: list[list] = (),
    **extra_tables
) -> str:
    """Write input tables for one herd with a single model draw.

    Each list in `statuses` adds a collared doe with those monthly statuses, starting in January 2020.
    """
    check_ids = count()
    return write_tables(
        data_dir,
        herds=[(1, 1, None, 2020, *SIZES[2020])],
        game_units=[("U", 1)],
        model_runs=[
            (1, 1, family, variant, 2020, 2021 if family == "ipm" else 2020, None, NOW)
        ],
        model_draws=[{"run_id": 1, "draw": 1, **node} for node in nodes],
        collar_animals=[
            (animal_id, "U", None, 1) for animal_id in range(len(statuses))
        ],
        collar_checks=[
            (
                next(check_ids),
                animal_id,
                "U",
                date(2020 + i // 12, i % 12 + 1, 15),
                status,
                None,
                None,
                NOW,
            )
            for animal_id, history in enumerate(statuses)
            for i, status in enumerate(history)
        ],
        **extra_tables,
    )


def intercepts(*values: float) -> list[dict]:
    return [
        {"term": "mu", "outcome": outcome, "val": value}
        for outcome, value in enumerate(values, start=1)
    ]


def assert_close(actual_df, *expected: tuple) -> None:
    assert_rows_equal(actual_df, list(expected), abs=1e-6)


def test_known_fate_terms_are_additive_on_logit_scale(spark, tmp_path):
    effects = [
        {"term": "wsi_eff", "outcome": 1, "val": -0.4},
        {"term": "month_eff", "outcome": 1, "yr": 2020, "mon": 3, "val": 0.1},
        {"term": "dau_eff", "outcome": 1, "dau_id": 1, "val": -0.3},
    ]
    nodes = intercepts(1.5) + effects
    data_dir = write_single_herd_tables(
        tmp_path,
        "kf",
        "cSex_mreTime_dreSpace_wsi",
        nodes,
        winter_index=[(1, 2020, 0.5)],
    )
    assert_close(
        survival.kf_monthly_survival(spark, data_dir)
        .filter("mon = 3 AND sex = 1")
        .select("s"),
        (0.750260,),
    )


def test_death_after_observation_gap_is_marginalized_over_months(spark, tmp_path):
    statuses = [[1, 1, 1, 1], [1, 1, 0], [1, 1], [1], [1, None, 0]]
    data_dir = write_single_herd_tables(
        tmp_path, "kf", "cSex_cTime_cSpace_nCov", intercepts(math.log(9)), statuses
    )
    assert_close(
        survival.kf_loglik(spark, data_dir),
        (1, 1, 7, 2, -2.829388 + math.log(1 - 0.81)),
    )
    death_months_df = survival.death_month_probabilities(spark, data_dir).select(
        "animal_id", "mon", "probability"
    )
    assert_close(death_months_df, (4, 2, 0.1 / 0.19), (4, 3, 0.09 / 0.19))


def test_competing_risks(spark, tmp_path):
    data_dir = write_single_herd_tables(
        tmp_path, "ms", "cSex_cTime_cSpace_nCov", intercepts(3, 1), [[1, 1, 2]]
    )
    annual_df = survival.ms_annual_rates(spark, data_dir).filter("sex = 1")
    assert_close(
        annual_df.select("s_annual", "h_annual", "o_annual"),
        (0.130269, 0.635824, 0.233907),
    )
    assert_close(
        survival.ms_loglik(spark, data_dir),
        (1, 1, 2, 1, 0, 4 - 2 * math.log(math.exp(3) + math.e + 1)),
    )


def test_annual_rates_support_custom_month_count(spark):
    monthly_rows = [
        (1, 1, 0.8, 0.15, 0.05),
        (1, 2, 0.7, 0.1, 0.2),
        (2, 2, 0.7, 0.1, 0.2),
    ]
    monthly_df = make_dataframe(
        spark, "yr int, mon int, s double, h double, o double", monthly_rows
    )
    assert_close(
        exposure.annual_rates(monthly_df, ["yr"], months=2),
        (1, 2, 0.56, 0.23, 0.21),
        (2, 1, None, None, None),
    )


def test_model_year_supports_custom_start_month(spark, tmp_path):
    data_dir = write_single_herd_tables(
        tmp_path, "kf", "", [], [[1] * 17, [1] * 13 + [2]]
    )
    annual_df = collars.observed_annual_rates(spark, data_dir, year_start_month=6)
    assert_close(
        annual_df.select("yr", "n_months", "s_annual", "h_annual"),
        (2019, 4, None, None),
        (2020, 12, 0.5, 0.5),
    )
    calendar_df = collars.occasion_calendar(spark, data_dir, year_start_month=6).filter(
        "occ IN (5, 6)"
    )
    assert rows(calendar_df, "yr", "mon", "yr_index") == [(2019, 12, 1), (2020, 1, 2)]


def test_composition_shares_and_loglik(spark, tmp_path):
    survey = (1, 1, 1, 2020, 30, 50, 20, 100, None, NOW)
    data_dir = write_single_herd_tables(
        tmp_path,
        "comp",
        "cT_cD",
        intercepts(math.log(1.5), math.log(2.5)),
        herd_surveys=[survey],
    )
    assert_close(
        composition.composition_shares(spark, data_dir),
        (1, 1, 1, 2020, 0.3, 0.5, 0.2, 0.6, 0.4),
    )
    assert_close(
        composition.composition_loglik(spark, data_dir), (1, 1, 1, 100, -4.697546)
    )


@pytest.fixture(scope="module")
def two_years(tmp_path_factory) -> str:
    hunted_classes = CLASSES[2:]
    nodes = [{"term": "r_mu", "val": math.log(1.2)}]
    priors = [(1, "r", 3, 1, 1.2, 1)]
    for age, sex in hunted_classes:
        nodes += [
            {
                "term": "base",
                "outcome": k + 1,
                "age": age,
                "sex": sex,
                "val": RATES[age][k],
            }
            for k in range(3)
        ]
        priors += [
            (1, kind, age, sex, mean, 1) for kind, mean in zip("sho", RATES[age])
        ]
    for yr, sizes in SIZES.items():
        for (age, sex), size in zip(CLASSES, sizes):
            nodes.append(
                {
                    "term": "n",
                    "dau_id": 1,
                    "yr": yr,
                    "age": age,
                    "sex": sex,
                    "val": size,
                }
            )
    estimates = {"n": (1000, 0.0004), "yf": (1.1, 100), "mf": (0.5, 400)}
    estimates |= {"s": (0.85, 100), "h": (0.12, 400), "o": (0.08, 100)}
    return write_single_herd_tables(
        tmp_path_factory.mktemp("two_years"),
        "ipm",
        "cR_cjS_caS",
        nodes,
        rate_priors=priors,
        harvest_reports=[
            (harvest, "U", 2020, *age_sex, harvest, NOW)
            for age_sex, harvest in zip(hunted_classes, (10, 20, 30, 50))
        ],
        field_estimates=[
            (i, kind, 1, 2021, 3, 1, *estimates[kind])
            for i, kind in enumerate(estimates)
        ],
    )


def test_one_year_projection_applies_births_ageing_and_harvest(spark, two_years):
    second_year_df = (
        population.reconstruct_population(spark, two_years)
        .filter("yr = 2021")
        .select("age", "sex", "n")
    )
    assert_close(
        second_year_df,
        *((*age_sex, float(n)) for age_sex, n in zip(CLASSES, SIZES[2021])),
    )
    variances_df = population.advance_cohorts(spark, two_years).select("variance")
    assert_close(variances_df, (14.401,), (12.801,), (31.501,), (13.501,))


def test_population_totals_and_growth_rates(spark, two_years):
    totals_df = population.population_totals(spark, two_years).filter("yr = 2021")
    assert_close(totals_df.select("total", "yf", "mf"), (964.0, 0.976744, 0.514213))
    growth_df = population.growth_rates(spark, two_years).select(
        "yr", "growth", "log_growth"
    )
    assert_close(growth_df, (2020, 1.0, None), (2021, 1.235897, 0.211797))


def test_estimate_loglik_uses_truncation_bounds_per_kind(spark, two_years):
    expected = {
        "n": -5.090162,
        "yf": 0.883647,
        "mf": 2.036391,
        "s": 1.281659,
        "h": 2.019807,
        "o": 1.536400,
    }
    assert_close(
        population.estimate_loglik(spark, two_years).select("kind", "loglik"),
        *expected.items(),
    )
