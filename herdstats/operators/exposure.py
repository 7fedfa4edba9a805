"""Exposure counts (animals at risk) and the empirical rates derived from them.

A *cell* is one combination of herd, sex, year and month. The survival likelihoods need only cell counts, so
downstream cost does not depend on the number of animals in a herd.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    product,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from herdstats.functions.calendar import (
    MONTHS,
    age_after,
    month_index,
    count_octobers_between,
)
from herdstats.functions.numeric import finite
from herdstats.functions.rates import annual_rate_columns
from herdstats.models import ALIVE, DEAD_OTHER, FATES, HARVESTED, SEXES
from herdstats.operators.distribution import join_splittable, spread
from herdstats.operators.histories import STRATUM, by_herd, risk_intervals, build_spells

CELL = ("dau_id", "sex", "yr", "mon")
OUTCOME_STATES = {"survived": ALIVE, "harvested": HARVESTED, "other": DEAD_OTHER}
COUNTS = ("at_risk", *OUTCOME_STATES)

# Maximum number of observed animal-months from one herd to process in a single task.
MAX_GATHERED_MONTHS = 100_000


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count risk intervals in total and by outcome."""
    outcomes = [
        count_if(col("to_state") == state).alias(name)
        for name, state in OUTCOME_STATES.items()
    ]
    return [count("*").alias("at_risk"), *outcomes]


def raw_rates() -> dict[str, Column]:
    return {
        fate: col(outcome) / col("at_risk")
        for fate, outcome in zip(FATES, OUTCOME_STATES)
    }


def exposure_counts(
    animal_tracks: DataFrame, deal: Callable[[DataFrame], DataFrame] = by_herd
) -> DataFrame:
    """Compute at-risk counts, outcome counts and raw monthly rates for each non-empty cell."""
    intervals = risk_intervals(deal(animal_tracks))
    cells = intervals.groupBy(*CELL, "study_id").agg(
        *outcome_counts(), count_if("filled").alias("n_filled")
    )
    return cells.withColumns(raw_rates())


def spell_counts(
    animal_tracks: DataFrame, deal: Callable[[DataFrame], DataFrame] = by_herd
) -> DataFrame:
    """Count spells by herd, sex, ``start``, ``end`` and whether the animal ``died``."""
    died = (col("end_state") != ALIVE).alias("died")
    return (
        build_spells(deal(animal_tracks))
        .groupBy(*STRATUM, "start", "end", died)
        .agg(count("*").alias("n_spells"))
    )


def count_partitioned_by_herd(
    count_fn: Callable, colocated: DataFrame, remaining: DataFrame | None
) -> DataFrame:
    """Return counts partitioned by herd. Count ``colocated`` tracks in place; count ``remaining`` ones, then shuffle."""
    counts = count_fn(colocated, lambda tracks: tracks)
    return (
        counts
        if remaining is None
        else counts.unionByName(spread(count_fn(remaining), "dau_id"))
    )


def count_known_outcomes(animal_tracks: DataFrame) -> DataFrame:
    """Count exposure for tracks that may have an ``open_death``: a death of any cause from ``start`` to ``end``.

    From ``start`` onward, the animal counts as at risk but has no outcome. The ``open_spells`` checksum
    distinguishes the affected cells.
    """
    spell = when(col("month") >= col("open_death.start"), col("open_death"))
    spell_hash = when(spell.isNotNull(), xxhash64(spell).cast("decimal(20, 0)"))
    intervals = risk_intervals(by_herd(animal_tracks)).withColumn(
        "to_state", when(spell.isNull(), col("to_state"))
    )
    return intervals.groupBy(*CELL, "study_id").agg(
        *outcome_counts(), F.sum(spell_hash).alias("open_spells")
    )


def count_unresolved_deaths(animal_tracks: DataFrame) -> DataFrame:
    """Count unresolved deaths by herd, sex and the ``start`` and ``end`` of ``open_death``."""
    deaths = animal_tracks.select(*STRATUM, "open_death.*").dropna(subset="start")
    return deaths.groupBy(*deaths.columns).agg(count("*").alias("n_deaths"))


def filter_to_season(cells: DataFrame, first_month: int, n_occasions: int) -> DataFrame:
    """Filter calendar cells to a season, setting ``mon`` to the occasion number and ``yr`` to the season's end year."""
    if first_month not in MONTHS or n_occasions not in MONTHS:
        raise ValueError(
            f"A season cannot have {n_occasions} occasions from month {first_month}"
        )
    occasion = pmod(col("mon") - first_month, lit(len(MONTHS))) + 1
    ends_next_year = col("mon") + n_occasions - occasion > len(MONTHS)
    renumbered = cells.withColumns(
        {"mon": occasion, "yr": col("yr") + ends_next_year.cast("int")}
    )
    return renumbered.filter(col("mon") <= n_occasions)


def annual_rates(
    monthly_rates: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    months: int = 12,
) -> DataFrame:
    """Compute annual rates per key from one row per ``mon`` with rates ``s``, ``h`` and ``o``.

    Rates are null unless all of the year's ``months`` have a row. ``extra_aggs`` are additional aggregates to include.
    """
    years = monthly_rates.groupBy(*keys).agg(
        count("s").cast("int").alias("n_months"),
        *extra_aggs,
        sort_array(collect_list(struct("mon", *FATES))).alias("by_month"),
    )
    complete_year = when(col("n_months") == months, col("by_month"))
    rate_arrays = years.withColumns({fate: complete_year[fate] for fate in FATES})
    return rate_arrays.select("*", *annual_rate_columns(months)).drop(
        "by_month", *FATES
    )


def observed_annual_rates(cells: DataFrame) -> DataFrame:
    """Compute annual survival and cause-specific mortality per herd, sex and year from raw monthly rates."""
    totals = [
        F.sum("at_risk").alias("at_risk"),
        F.sum(col("harvested") + col("other")).alias("deaths"),
    ]
    return annual_rates(cells, ["dau_id", "sex", "yr", "study_id"], totals)


def current_age(year_start_month: int = 1) -> Column:
    """Return the animal's age in a risk interval's month, or null if its age class or capture date is unknown."""
    month = col("month") + (year_start_month - 1)
    return age_after(
        "age_class", count_octobers_between(month_index("captured_on"), month)
    )


def exposure_by_age(animal_tracks: DataFrame, year_start_month: int = 1) -> DataFrame:
    """Count animals at risk and outcomes per cell and ``age``, for tracks whose years start in ``year_start_month``."""
    intervals = risk_intervals(by_herd(animal_tracks)).withColumn(
        "age", current_age(year_start_month)
    )
    return intervals.groupBy(*CELL, "study_id", "age").agg(*outcome_counts())


def age_class_survival(intervals: DataFrame) -> DataFrame:
    """Compute monthly rates by study, current age and sex (the population model's strata)."""
    stratum = ("study_id", "age", "sex")
    per_animal = (
        intervals.withColumn("age", current_age())
        .filter(col("age").isNotNull())
        .groupBy("animal_id", *stratum)
        .agg(*outcome_counts())
    )
    pooled = per_animal.groupBy(*stratum).agg(
        count("*").alias("n_animals"), *(F.sum(name).alias(name) for name in COUNTS)
    )
    return pooled.withColumns(raw_rates()).drop("survived")


def survival_curves(intervals: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival and Aalen-Johansen cumulative mortality by months since first observation."""
    curve_window = Window.partitionBy("study_id", "sex").orderBy("month_no")
    return (
        intervals.groupBy("study_id", "sex", "month_no")
        .agg(*outcome_counts())
        .withColumns(raw_rates())
        .withColumn("survival", product("s").over(curve_window))
        .withColumn("alive_before", lag("survival", 1, 1.0).over(curve_window))
        .withColumns(
            {
                "cum_harvest": F.sum(col("alive_before") * col("h")).over(curve_window),
                "cum_other": F.sum(col("alive_before") * col("o")).over(curve_window),
            }
        )
        .drop("survived", "alive_before", *FATES)
    )


def get_winter_severity(winter_index: DataFrame) -> DataFrame:
    """Return finite winter severity values by herd-year. ``study_id``, if present, is part of the herd key."""
    herd_keys = [
        name for name in ("study_id", "dau_id") if name in winter_index.columns
    ]
    return winter_index.select(*herd_keys, "yr", "wsi").filter(
        finite("wsi").isNotNull()
    )


def with_winter(rows: DataFrame, winter_index: DataFrame) -> DataFrame:
    """Left join ``wsi`` by herd and year. Missing values stay null and are never imputed."""
    severity = get_winter_severity(winter_index)
    return rows.join(severity, severity.drop("wsi").columns, "left")


def study_years(cells: DataFrame, herds: DataFrame) -> DataFrame:
    """Return one row per herd and year for each study in ``cells``, from the study's first year to its last."""
    years = cells.groupBy("study_id").agg(
        sequence(F.min("yr"), F.max("yr")).alias("years")
    )
    return join_splittable(herds, years, ["study_id"]).select(
        "study_id", "dau_id", explode("years").alias("yr")
    )


def stratum_grid(
    cells: DataFrame, herds: DataFrame, winter_index: DataFrame
) -> DataFrame:
    """Build each study's full grid of cells, including empty ones, with exposure and the winter covariate."""
    at_risk = coalesce("at_risk", lit(0))
    return (
        with_winter(study_years(cells, herds), winter_index)
        .withColumn("sex", explode(lit(list(SEXES))))
        .withColumn("mon", explode(lit(list(MONTHS))))
        .join(cells.select(*CELL, "at_risk"), list(CELL), "left")
        .select(
            *CELL,
            "study_id",
            at_risk.alias("at_risk"),
            "wsi",
            (col("wsi").isNull() & (at_risk > 0)).alias("blocks_fit"),
        )
    )


def missing_covariates(grid: DataFrame) -> DataFrame:
    """Return the herd-years in a stratum grid that lack a winter index, flagging those with animals at risk."""
    return (
        grid.filter(col("wsi").isNull())
        .groupBy("study_id", "dau_id", "yr")
        .agg(
            F.sum("at_risk").alias("at_risk"), bool_or("blocks_fit").alias("blocks_fit")
        )
    )
