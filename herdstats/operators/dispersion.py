"""Overdispersion diagnostics based on Pearson's chi-square of each herd's data under a run's draws.

Each data source produces *chi-square terms*: rows per draw and herd with an observation count (``n_obs``), the
degrees of freedom per observation (``freedom``) and the chi-square contribution (``chi2``).
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, try_divide, when, zeroifnull

from herdstats.functions.numeric import sum_columns, strict_sum
from herdstats.models import FATES, KNOWN_FATE
from herdstats.operators.draws import DRAW
from herdstats.operators.exposure import CELL, COUNTS
from herdstats.operators.population_scores import harvest_cells
from herdstats.operators.surveys import CLASS_COUNTS, SHARES


def _pearson_term(observed: Column, expected: Column) -> Column:
    """Return the Pearson chi-square term for one class, or 0 if its expected count is 0."""
    return when(expected == 0, 0.0).otherwise((observed - expected) ** 2 / expected)


def _select_chi2_terms(
    rows: DataFrame,
    source: Column,
    chi2: Column,
    dof: Column | int = 1,
    n_obs: Column | int = 1,
) -> DataFrame:
    columns = {"source": source, "freedom": lit(dof), "n_obs": lit(n_obs), "chi2": chi2}
    return rows.select(
        *DRAW, "dau_id", *(column.alias(name) for name, column in columns.items())
    )


def collar_chi2_terms(herd_years: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute chi-square terms for exposure cells from ``yearly_rates``.

    Known-fate models treat all deaths as other mortality.
    """
    at_risk, survived, harvested, other_deaths = map(col, COUNTS)
    is_known_fate = col("model_family") == KNOWN_FATE.name
    counts = (
        survived,
        harvested,
        when(is_known_fate, harvested + other_deaths).otherwise(other_deaths),
    )
    chi2 = sum_columns(
        _pearson_term(count, at_risk * get(fate, col("mon") - 1))
        for count, fate in zip(counts, FATES)
    )
    cells_with_rates = herd_years.join(
        cells.select(*CELL, *COUNTS), ["dau_id", "sex", "yr"]
    )
    return _select_chi2_terms(
        cells_with_rates, lit("collars"), chi2, when(is_known_fate, 1).otherwise(2)
    )


def survey_chi2_terms(shares: DataFrame, surveys: DataFrame) -> DataFrame:
    """Compute chi-square terms for surveys from ``class_shares``.

    Expanding the square allows surveys to be pre-aggregated per herd-year before they are joined to the draws.
    """
    survey_totals = surveys.groupBy("dau_id", "yr").agg(
        F.count("*").alias("n_surveys"),
        *(F.sum(name).alias(name) for name in (*CLASS_COUNTS, "classified")),
        *(
            F.sum(try_divide(col(name) ** 2, "classified")).alias(f"{name}_squares")
            for name in CLASS_COUNTS
        ),
    )

    def compute_class_chi2(name: str, share: Column) -> Column:
        expanded = (
            zeroifnull(f"{name}_squares") / share
            - 2 * col(name)
            + share * col("classified")
        )
        return when(share == 0, 0.0).otherwise(expanded)

    chi2 = sum_columns(
        compute_class_chi2(name, col(share))
        for name, share in zip(CLASS_COUNTS, SHARES)
    )
    return _select_chi2_terms(
        shares.join(survey_totals, ["dau_id", "yr"]),
        lit("surveys"),
        chi2,
        2,
        col("n_surveys"),
    )


def harvest_chi2_terms(herd_years: DataFrame) -> DataFrame:
    """Compute binomial chi-square terms for cells with a reported harvest."""
    harvested = col("taken")
    trials = col("trials")
    harvest_rate = col("h")
    chi2 = _pearson_term(harvested, trials * harvest_rate) + _pearson_term(
        trials - harvested, trials * (1 - harvest_rate)
    )
    return _select_chi2_terms(
        harvest_cells(herd_years).dropna(subset="taken"), lit("harvest"), chi2
    )


def estimate_chi2_terms(matched_estimates: DataFrame) -> DataFrame:
    """Compute chi-square terms for matched field estimates, treating each kind as a separate source."""
    return _select_chi2_terms(matched_estimates, col("kind"), col("z") ** 2)


def mean_dispersion(chi2_terms: Iterable[DataFrame], draws: DataFrame) -> DataFrame:
    """Average ``chi2`` over ``draws`` per run, herd and source. ``dispersion`` is that mean per degree of freedom."""
    n_draws = col("n_draws")
    return (
        reduce(DataFrame.union, chi2_terms)
        .join(draws.filter(n_draws > 0), list(DRAW))
        .groupBy("run_id", "dau_id", "source", "n_draws", "freedom")
        .agg(
            (F.sum("n_obs") / n_draws).cast("long").alias("n_obs"),
            (strict_sum("chi2") / n_draws).alias("chi2"),
        )
        .withColumn("dispersion", col("chi2") / (col("n_obs") * col("freedom")))
        .drop("freedom")
    )
