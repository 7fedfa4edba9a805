"""Test priors, likelihoods, rankings and summaries against hand-calculated values, including nulls and infinities."""

import math
from statistics import NormalDist, mean, stdev, variance

import pytest

from herdstats.plans import collars, population, runs
from herdstats.sources import workspace
from tests.support import explain_plan, write_tables
from tests.test_worked_examples import (
    CLASSES,
    NOW,
    RATES,
    SIZES,
    assert_close,
    write_single_herd_tables,
)

HUNTED, TAKEN = CLASSES[2:], (10, 20, 30, 50)
# Node key fields: term, outcome, herd, year, month, age and sex.
SECOND_YEAR_DOES_NODE = ("n", None, 1, 2021, None, 3, 1)


def normal(
    value: float,
    mu: float,
    variance: float,
    lower: float = -math.inf,
    upper: float = math.inf,
) -> float:
    dist = NormalDist(mu, math.sqrt(variance))
    return -(
        (value - mu) ** 2 / variance + math.log(math.tau * variance)
    ) / 2 - math.log(dist.cdf(upper) - dist.cdf(lower))


@pytest.fixture(scope="module")
def drawn(tmp_path_factory) -> str:
    """Write input tables for four model runs: population (1), known-fate (2 and 3) and composition (4).

    In the population run, draw 1 matches the process model exactly. Draw 2 has more bucks and a juvenile survival
    effect, draw 3 has a NaN class size and a null rate, and draw 4 has negative doe counts and an out-of-range
    standard deviation.
    """
    baseline = {("r_mu",): math.log(1.2), ("sd_js",): 2.0}
    baseline |= {
        ("base", k + 1, None, None, None, age, sex): RATES[age][k]
        for age, sex in HUNTED
        for k in range(3)
    }
    baseline |= {
        ("n", None, 1, yr, None, *age_sex): n
        for yr in SIZES
        for age_sex, n in zip(CLASSES, SIZES[yr])
    }
    draws = {
        (1, 1): baseline,
        (1, 2): baseline
        | {("n", None, 1, 2021, None, 3, 2): 141, ("js_eff", None, 1): math.log(2)},
        (1, 3): baseline
        | {
            ("n", None, 1, 2020, None, 2, 1): math.nan,
            ("base", 3, None, None, None, 2, 2): None,
        },
        (1, 4): baseline
        | {
            ("n", None, 1, 2020, None, 3, 1): -1,
            SECOND_YEAR_DOES_NODE: -300,
            ("sd_js",): 101,
        },
        (2, 1): {("mu", 1): math.log(9), ("sd_dau", 1): 0.5},
        (2, 2): {("mu", 1): 0.0, ("sd_dau", 1): 0.5, ("dau_eff", 1, 1): math.log(3)},
        (2, 3): {("mu", 1): math.log(9)},
        (2, 4): {("mu", 1): math.log(9), ("sd_dau", 1): 0.0},
        (3, 1): {("mu", 1): math.log(3)},
        (3, 2): {("mu", 1): math.log(3)},
        (4, 1): {("mu", 1): 0.0, ("mu", 2): math.log(2)},
        (4, 2): {("mu", 1): math.log(3), ("mu", 2): math.log(2)},
    }
    models = [
        ("ipm", "cR_sjS_caS"),
        ("kf", "cSex_cTime_dreSpace_nCov"),
        ("kf", "cSex_cTime_cSpace_nCov"),
        ("comp", ""),
    ]
    check_dates = [NOW.date().replace(year=2020, month=month) for month in range(1, 6)]
    return write_tables(
        tmp_path_factory.mktemp("drawn"),
        herds=[(1, 1, None, 2020, *SIZES[2020])],
        game_units=[("U", 1)],
        collar_animals=[(1, "U", None, 1)],
        collar_checks=[
            (i, 1, "U", check_date, int(i < 4))
            for i, check_date in enumerate(check_dates)
        ],
        harvest_reports=[
            (harvest, "U", 2020, *age_sex, harvest)
            for age_sex, harvest in zip(HUNTED, TAKEN)
        ],
        rate_priors=[
            (1, "r", 3, 1, 1.0, 4),
            *((1, kind, *age_sex, 0.5, 9) for age_sex in HUNTED for kind in "sho"),
        ],
        model_runs=[
            (i + 1, 1, *model, 2020, 2020 + (i == 0), None, NOW)
            for i, model in enumerate(models)
        ],
        model_draws=[
            (*draw_key, *node_key, *[None] * (7 - len(node_key)), value)
            for draw_key in draws
            for node_key, value in draws[draw_key].items()
        ],
    )


RATE_PRIOR = normal(math.log(1.2), 0, 1 / 4, -1, 2) - math.log(100)
RATE_PRIOR += sum(
    normal(rate, 0.5, 1 / 9, 0, 1) for age, _ in HUNTED for rate in RATES[age]
)
INITIAL_LOGLIK = sum(normal(n, n, 20 * n, 0) for n in SIZES[2020])
PROCESS_LOGLIK = sum(normal(0, 0, var) for var in (14.401, 12.801, 31.501, 13.501, 189))
HARVEST_LOGLIK = sum(
    math.log(math.comb(n, k) * 0.1**k * 0.9 ** (n - k))
    for n, k in zip(SIZES[2020][2:], TAKEN)
)
KNOWN_FATE_PRIORS = [
    normal(math.log(9), 1.5, 1) + normal(0, 0, 0.25) - math.log(100),
    normal(0, 1.5, 1) + normal(math.log(3), 0, 0.25) - math.log(100),
]
# Log-likelihood of surviving three months and then dying, at monthly survival rates of 0.9 and 0.75.
KNOWN_FATE_LOGLIKS = [math.log(s**3 * (1 - s)) for s in (0.9, 0.75)]


def expected_summary(*values: float) -> tuple:
    """Return the count, mean, standard deviation and 2.5%, 50% and 97.5% quantiles of two values."""
    low, high = sorted(values)
    return (
        2,
        mean(values),
        stdev(values),
        *(low + q * (high - low) for q in (0.025, 0.5, 0.975)),
    )


def test_log_priors_default_missing_effects_to_zero_and_require_valid_sds(spark, drawn):
    draw1_prior, draw2_prior = KNOWN_FATE_PRIORS
    known_fate_df = (
        runs.rate_model_log_prior(spark, drawn).filter("run_id = 2").drop("run_id")
    )
    assert_close(
        known_fate_df,
        (1, 3, draw1_prior),
        (2, 3, draw2_prior),
        (3, 3, None),
        (4, 3, -math.inf),
    )
    draw1_prior, draw2_prior = (
        RATE_PRIOR + normal(effect, 0, 4) for effect in (0, math.log(2))
    )
    population_df = runs.population_log_prior(spark, drawn).drop("run_id")
    assert_close(
        population_df,
        (1, 15, draw1_prior),
        (2, 15, draw2_prior),
        (3, 15, None),
        (4, 15, -math.inf),
    )


def test_effect_scales_survival_before_rates_are_normalized(spark, drawn):
    rates_df = population.vital_rates(spark, drawn).filter(
        "yr = 2020 AND sex = 2 AND draw IN (2, 3)"
    )
    assert_close(
        rates_df.select("draw", "age", "s", "h", "o"),
        *((draw, 1, 0.0, 0.0, 0.0) for draw in (2, 3)),
        *((draw, 3, 0.8, 0.1, 0.1) for draw in (2, 3)),
        (2, 2, 14 / 17, 1 / 17, 2 / 17),
        (3, 2, None, None, None),
    )


def test_population_log_likelihoods(spark, drawn):
    def compute_loglik(job, *columns: str):
        return job(spark, drawn).filter("draw != 2").select("draw", *columns, "loglik")

    assert_close(
        compute_loglik(population.initial_loglik),
        (1, INITIAL_LOGLIK),
        (3, None),
        (4, -math.inf),
    )
    assert_close(
        compute_loglik(population.process_loglik, "chi2"),
        (1, 0.0, PROCESS_LOGLIK),
        (3, None, None),
        (4, None, -math.inf),
    )
    harvest_df = compute_loglik(population.harvest_loglik, "n_cells", "n_impossible")
    assert_close(
        harvest_df, (1, 4, 0, HARVEST_LOGLIK), (3, 4, 0, None), (4, 4, 1, -math.inf)
    )


def test_log_posterior_sums_components_with_expected_scan_counts(
    spark, drawn, monkeypatch
):
    query_plans = []

    def capture_plan(action):
        return lambda df, *args: query_plans.append(explain_plan(df)) or action(
            df, *args
        )

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(workspace, "write_table", capture_plan(workspace.write_table))
    posterior_df = runs.log_posterior(spark, drawn).filter(
        "run_id = 2 OR run_id = 1 AND draw != 2"
    )
    assert_close(
        posterior_df.select("run_id", "draw", "total"),
        (
            1,
            1,
            RATE_PRIOR
            + normal(0, 0, 4)
            + INITIAL_LOGLIK
            + PROCESS_LOGLIK
            + HARVEST_LOGLIK,
        ),
        *(
            (2, draw + 1, KNOWN_FATE_PRIORS[draw] + KNOWN_FATE_LOGLIKS[draw])
            for draw in (0, 1)
        ),
        *(
            (run_id, draw, total)
            for run_id in (1, 2)
            for draw, total in ((3, None), (4, -math.inf))
        ),
    )
    plan_text = "".join([*query_plans, explain_plan(posterior_df)])
    assert (
        plan_text.count("model_draws.parquet"),
        plan_text.count("collar_checks.parquet"),
    ) == (4, 1)


def test_compare_runs_uses_only_finite_draws(spark, drawn):
    deviances = [-2 * loglik for loglik in KNOWN_FATE_LOGLIKS]
    comparison_df = runs.compare_runs(spark, drawn).filter("model_family = 'kf'")
    assert_close(
        comparison_df.select("run_id", "n_draws", "best_draw", "dic", "place"),
        (2, 2, 1, mean(deviances) + variance(deviances) / 2, 2),
        (3, 2, 1, deviances[1], 1),
    )


def test_decline_risk_excludes_draws_with_missing_growth_rate(spark, drawn):
    # Population totals change from 780 to 964 (draw 1), 780 to 970 (draw 2) and 479 to 349 (draw 4).
    assert_close(
        runs.decline_risk(spark, drawn), (1, 1, 1, 3, 1, 1 / 3, 964.001 / 780.001, 1)
    )


def test_summary_quantiles_interpolate_between_finite_values(spark, drawn):
    stat_columns = ("n_draws", "mean", "sd", "q025", "q50", "q975")

    def compute_summary(job, condition: str):
        return job(spark, drawn).filter(condition).select(*stat_columns)

    single_draw_summary = (1, math.log(2), None, *[math.log(2)] * 3)
    node_summary_df = compute_summary(
        runs.summarize_draws, "term = 'js_eff' OR yr = 2020 AND age = 2 AND sex = 1"
    )
    assert_close(node_summary_df, single_draw_summary, (3, 80.0, 0.0, 80.0, 80.0, 80.0))
    assert_close(
        compute_summary(runs.summarize_annual_rates, "run_id = 3 AND sex = 2"),
        expected_summary(0.75**12, 0.75**12),
    )
    assert_close(
        compute_summary(runs.summarize_composition, "kind = 'yf'"),
        expected_summary(0.5, 1.5),
    )
    total_summary = (
        3,
        mean((780.0, 780, 479)),
        stdev((780, 780, 479)),
        479 + 0.05 * 301,
        780.0,
        780.0,
    )
    assert_close(
        compute_summary(runs.summarize_population, "kind = 'total' AND yr = 2020"),
        total_summary,
        total_summary,
    )


def test_histories_end_at_first_death_and_gaps_are_filled_as_alive(spark, tmp_path):
    data_dir = write_single_herd_tables(
        tmp_path, "kf", "", [], [[None, 1, 7, None, 2, 1, 3], [0]]
    )
    assert_close(
        collars.encounter_histories(spark, data_dir).select(
            "animal_id", "mon", "state", "alive"
        ),
        *(
            (0, 2, 1, 1),
            (0, 3, None, None),
            (0, 4, None, None),
            (0, 5, 2, 0),
            (1, 1, 3, 0),
        ),
    )
    assert_close(
        collars.risk_intervals(spark, data_dir).select(
            "mon", "to_state", "filled", "gap_months"
        ),
        *((3, 1, True, 0), (4, 1, True, 1), (5, 2, False, 2)),
    )
