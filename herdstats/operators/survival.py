"""Known-fate and multi-state survival under supplied parameter sets: rates and likelihoods."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expm1,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from herdstats.functions.calendar import MONTHS, year_of
from herdstats.functions.numeric import (
    sum_columns,
    count_log,
    log_probability,
    softmax,
    strict_sum,
)
from herdstats.functions.rates import (
    annual_rate_columns,
    survival_curve,
    transition_probabilities,
)
from herdstats.models import (
    FATES,
    KNOWN_FATE,
    MULTISTATE,
    SEX_SWITCH,
    SEXES,
    STATES,
    WINTER_SWITCH,
    RateFamily,
)
from herdstats.operators.draws import (
    DRAW,
    Node,
    ParameterSets,
    effect_if,
    is_switch_enabled,
)
from herdstats.operators.exposure import CELL, COUNTS, OUTCOME_STATES, with_winter
from herdstats.operators.histories import STRATUM, explode_months
from herdstats.operators.summaries import QUANTILES

YEAR = (*DRAW, "dau_id", "sex", "yr")

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _base_logit(outcome: int, sex: int) -> Column:
    """Return an outcome's logit without the month effect. Winter severity applies to survival only."""
    intercept = when(
        is_switch_enabled(SEX_SWITCH), col(f"mu_{outcome}_{sex}")
    ).otherwise(col(f"mu_{outcome}"))
    if outcome == 1:
        intercept += when(
            is_switch_enabled(WINTER_SWITCH), col("slope") * col("wsi")
        ).otherwise(0.0)
    return intercept + effect_if(MULTISTATE.herd_switch, f"herd_{outcome}")


def yearly_rates(
    parameter_sets: ParameterSets,
    winter_index: DataFrame,
    families: Sequence[RateFamily],
) -> DataFrame:
    """Compute the twelve monthly rates per draw, herd, sex and year as arrays ``s``, ``h`` and ``o``.

    Storing one row per year makes the joins twelve times smaller than with one row per month. A known-fate
    model is treated as a multi-state model without harvest.
    """
    outcomes = max((family.outcomes for family in families), key=len)
    shared_nodes = {"slope": Node("wsi_eff", 1)} | {
        f"mu_{k}": Node("mu", k) for k in outcomes
    }
    shared_nodes |= {
        f"mu_{k}_{sex}": Node("mu", k, sex=sex) for k in outcomes for sex in SEXES
    }
    month_nodes = {
        f"month_{k}_{mon}": Node("month_eff", k, mon)
        for k in outcomes
        for mon in MONTHS
    }
    herd_nodes = {f"herd_{k}": Node("dau_eff", k) for k in outcomes}

    draws = parameter_sets.per_draw([family.name for family in families], shared_nodes)
    herd_years = with_winter(
        parameter_sets.per_herd_year(draws, herd_nodes, month_nodes), winter_index
    )

    zero_effects = array_repeat(lit(0.0), len(MONTHS))

    def get_month_effects(outcome: int) -> Column:
        if outcome not in outcomes:
            return zero_effects
        effects = array(*(zeroifnull(f"month_{outcome}_{mon}") for mon in MONTHS))
        return when(is_switch_enabled(MULTISTATE.period_switch), effects).otherwise(
            zero_effects
        )

    def build_base_logits(sex: int) -> Column:
        harvest_logit = lit(-math.inf)
        if 2 in outcomes:
            harvest_logit = when(
                col("model_family") == MULTISTATE.name, _base_logit(2, sex)
            ).otherwise(harvest_logit)
        return struct(
            lit(sex).alias("sex"),
            _base_logit(1, sex).alias("level_1"),
            harvest_logit.alias("level_2"),
        )

    def build_rate_array(fate_index: int) -> Column:
        return zip_with(
            "months_1",
            "months_2",
            lambda a, b: softmax(col("level_1") + a, col("level_2") + b)[fate_index],
        )

    return (
        herd_years.withColumns(
            {"months_1": get_month_effects(1), "months_2": get_month_effects(2)}
        )
        .select("*", inline(array(*map(build_base_logits, SEXES))))
        .select(
            *YEAR,
            "model_family",
            *(build_rate_array(i).alias(fate) for i, fate in enumerate(FATES)),
        )
    )


def monthly_rates(rates_by_year: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``yearly_rates`` output to one row per month, selecting that month's element of each array column."""
    months = rates_by_year.withColumn("mon", explode(lit(list(MONTHS))))
    return months.select(
        *YEAR, "mon", *(get(name, col("mon") - 1).alias(name) for name in array_cols)
    )


def monthly_series(rates_by_year: DataFrame) -> DataFrame:
    """Concatenate the ``yearly_rates`` arrays in year order, returning one row per draw, herd and sex."""
    strata = rates_by_year.groupBy(*DRAW, "dau_id", "sex", "model_family")
    sorted_years = strata.agg(
        sort_array(collect_list(struct("yr", *FATES))).alias("years")
    )
    return sorted_years.withColumns(
        {fate: flatten(f"years.{fate}") for fate in FATES}
    ).drop("years")


def annual_rates(rates_by_year: DataFrame) -> DataFrame:
    """Compute annual survival and cause-specific mortality from ``yearly_rates``; null if any month lacks rates."""
    n_months = size(array_compact("s")).alias("n_months")
    return rates_by_year.select(*YEAR, "model_family", n_months, *annual_rate_columns())


def monthly_incidence(rates_by_year: DataFrame) -> DataFrame:
    """Compute the January cohort's survival to each month and its monthly harvest and other mortality incidence."""
    curves = rates_by_year.withColumn("alive", array(*survival_curve("s")[:-1]))
    alive = col("alive")
    return monthly_rates(curves, "alive", "h", "o").select(
        *YEAR,
        "mon",
        when(col("h").isNotNull(), alive).alias("alive_before"),
        (alive * col("h")).alias("h_incidence"),
        (alive * col("o")).alias("o_incidence"),
    )


def explode_transitions(rates: DataFrame) -> DataFrame:
    """Expand monthly rates ``s``, ``h`` and ``o`` into the four rows of their transition matrix."""
    matrix = transition_probabilities(*map(col, FATES))

    def build_matrix_row(from_state: int) -> Column:
        probabilities = (
            matrix.get((from_state, to_state), lit(0.0)).alias(f"to_{to_state}")
            for to_state in STATES
        )
        return struct(lit(from_state).alias("from_state"), *probabilities)

    return rates.select("*", inline(array(*map(build_matrix_row, STATES)))).drop(*FATES)


def mean_transitions(rates_by_year: DataFrame) -> DataFrame:
    """Compute the transition matrix per run and cell, averaged over the draws with non-null rates."""
    mean_rates = (
        monthly_rates(rates_by_year, *FATES)
        .groupBy("run_id", *CELL)
        .agg(
            count("s").cast("int").alias("n_draws"),
            *(avg(fate).alias(fate) for fate in FATES),
        )
        .filter(col("n_draws") > 0)
    )
    return explode_transitions(mean_rates).select(
        "run_id", *CELL, "from_state", "n_draws", "to_1", "to_2", "to_3", "to_4"
    )


def survival_bands(rates_by_year: DataFrame) -> DataFrame:
    """Compute the approximate median and 95% interval of monthly survival across all runs, draws and herds."""
    # Few groups with one sketch per month stay in hash aggregation; grouping by month would fall back to sorting.
    sketches = [
        struct(
            lit(mon).alias("mon"),
            count(get("s", mon - 1)).alias("n_values"),
            percentile_approx(
                get("s", mon - 1), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("band"),
        )
        for mon in MONTHS
    ]
    bands = rates_by_year.groupBy("sex", "yr").agg(array(*sketches).alias("months"))
    quantiles = [get("band", i).alias(name) for i, name in enumerate(QUANTILES)]
    monthly_bands = bands.select("sex", "yr", inline_outer("months")).filter(
        col("n_values") > 0
    )
    return monthly_bands.select("sex", "yr", "mon", "n_values", *quantiles)


def _join_spells_to_runs(spells: DataFrame, parameter_sets: ParameterSets) -> DataFrame:
    """Join each spell to its study's known-fate runs whose year range fully contains it."""
    within_run_years = (year_of("start") >= col("first_yr")) & (
        year_of("end") <= col("last_yr")
    )
    return spells.join(parameter_sets.runs_of([KNOWN_FATE.name]), "study_id").filter(
        within_run_years
    )


def _with_survival(months: DataFrame, rates_by_year: DataFrame) -> DataFrame:
    """Join a run's monthly rows to each of its draws, adding the draw's survival rate ``s`` for that month."""
    joined = rates_by_year.select(*YEAR, "s").join(
        months, ["run_id", "dau_id", "sex", "yr"]
    )
    return joined.withColumn("s", get("s", col("mon") - 1))


def known_fate_loglik(
    parameter_sets: ParameterSets, rates_by_year: DataFrame, spell_counts: DataFrame
) -> DataFrame:
    """Compute each known-fate draw's log-likelihood. Deaths after unobserved months are interval-censored."""
    # Aggregate survived months by cell. Deaths stay grouped by spell, as their term is a product over its months.
    death_bounds = [
        when(col("died"), col(bound)).alias(f"death_{bound}")
        for bound in ("start", "end")
    ]
    monthly_counts = (
        explode_months(_join_spells_to_runs(spell_counts, parameter_sets))
        .groupBy("run_id", *CELL, *death_bounds)
        .agg(
            F.sum("n_spells").alias("n_passing"),
            F.sum(when(col("month") == col("end"), col("n_spells")).otherwise(0)).alias(
                "n_ending"
            ),
        )
    )
    spell_groups = (
        _with_survival(monthly_counts, rates_by_year)
        .groupBy(*DRAW, "dau_id", "sex", "death_start", "death_end")
        .agg(
            F.sum("n_ending").alias("n_spells"),
            strict_sum(col("n_passing") * log_probability(col("s"))).alias(
                "log_survival"
            ),
        )
    )
    died = col("death_end").isNotNull()
    n_spells = col("n_spells")
    log_survival = col("log_survival")
    term = when(
        died, n_spells * log_probability(-expm1(log_survival / n_spells))
    ).otherwise(log_survival)
    logliks = spell_groups.groupBy(*DRAW).agg(
        F.sum(n_spells).alias("n_spells"),
        F.sum(when(died, n_spells).otherwise(0)).alias("n_deaths"),
        strict_sum(term).alias("loglik"),
    )
    return parameter_sets.for_every_draw(KNOWN_FATE.name, logliks)


def death_month_probabilities(
    parameter_sets: ParameterSets, rates_by_year: DataFrame, gap_deaths: DataFrame
) -> DataFrame:
    """Compute the probability that an interval-censored death occurred in each month, averaged over draws.

    Spells are deduplicated by herd, sex and month range, so each distinct spell is computed once.
    """
    spell_keys = ("dau_id", "sex", "start", "end")
    months = explode_months(
        _join_spells_to_runs(
            gap_deaths.select(*STRATUM, "start", "end").distinct(), parameter_sets
        )
    )
    spell_window = Window.partitionBy(*DRAW, *spell_keys).orderBy("month")
    unbounded_window = spell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alive_before = coalesce(
        product("s").over(spell_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(1.0),
    )
    has_all_rates = count("s").over(unbounded_window) == col("end") - col("start") + 1
    probability = when(
        has_all_rates,
        try_divide(
            alive_before * (1 - col("s")), 1 - product("s").over(unbounded_window)
        ),
    )
    mean_probabilities = (
        _with_survival(months, rates_by_year)
        .withColumn("probability", probability)
        .filter(col("probability").isNotNull())
        .groupBy("run_id", *spell_keys, "yr", "mon")
        .agg(
            count("*").cast("int").alias("n_draws"),
            avg("probability").alias("probability"),
        )
    )
    animals = gap_deaths.select("animal_id", *spell_keys)
    return mean_probabilities.join(animals, list(spell_keys)).select(
        "run_id", "animal_id", "yr", "mon", "n_draws", "probability"
    )


def multistate_loglik(
    parameter_sets: ParameterSets, rates_by_year: DataFrame, exposure_counts: DataFrame
) -> DataFrame:
    """Compute each multi-state draw's log-likelihood from exposure counts, using the rates for each cell's month."""
    term = sum_columns(
        count_log(col(outcome), get(fate, col("mon") - 1))
        for outcome, fate in zip(OUTCOME_STATES, FATES)
    )
    logliks = (
        rates_by_year.join(
            exposure_counts.select(*CELL, *COUNTS), ["dau_id", "sex", "yr"]
        )
        .withColumn("term", term)
        .groupBy(*DRAW)
        .agg(
            F.sum("at_risk").alias("n_intervals"),
            F.sum("harvested").alias("n_harvested"),
            F.sum("other").alias("n_other"),
            strict_sum("term").alias("loglik"),
        )
    )
    return parameter_sets.for_every_draw(MULTISTATE.name, logliks)
