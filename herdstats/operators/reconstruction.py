"""Rolling herds forward through their harvests. Sizes are expected values: never rounded, clipped or random."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline_outer,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from herdstats.functions.demography import (
    HARVESTS,
    SIZES,
    STEP_INPUTS,
    class_totals,
    project_trajectory,
)
from herdstats.functions.numeric import all_not_null, finite
from herdstats.models import CLASSES, INITIAL_SIZES
from herdstats.operators.distribution import join_splittable
from herdstats.operators.population import HERD, explode_classes, is_first_year

# The default scenarios: future harvests in percent of the last recorded one, and for how many years.
HARVEST_PERCENTAGES = (0, 50, 100, 150)
YEARS_AHEAD = 3


def _complete_steps() -> Column:
    """Aggregate: a herd's years that have every input of a step, in order."""
    return sort_array(
        collect_list(when(all_not_null(STEP_INPUTS), struct("yr", *STEP_INPUTS)))
    )


def project_from_priors(
    herds: DataFrame, yearly_harvest: DataFrame, prior_rates: DataFrame
) -> DataFrame:
    """Each herd's ``path`` from its initial sizes under its study's prior rates, and the ``steps`` it had.

    ``problem`` says why a path is null or ends before the herd's recorded harvests do.
    """
    rates = prior_rates.dropna()
    steps = (
        join_splittable(yearly_harvest, rates, ["study_id"])
        .groupBy("dau_id")
        .agg(_complete_steps().alias("steps"), F.max("yr").alias("last_harvest_yr"))
    )
    sizes = [
        col(initial).alias(name) for initial, name in zip(INITIAL_SIZES, SIZES.values())
    ]
    start = struct(col("first_yr").alias("yr"), *sizes)
    problem = (
        when(col("path").isNull(), "bad_size")
        .when(col("r").isNull(), "missing_prior")
        .when(
            col("reached_yr") <= greatest("first_yr", "last_harvest_yr"),
            "missing_harvest",
        )
    )
    return (
        join_splittable(herds, rates.select("study_id", "r"), ["study_id"], "left")
        .join(steps, "dau_id", "left")
        .withColumn(
            "path",
            when(
                all_not_null(map(finite, INITIAL_SIZES)),
                project_trajectory(start, col("steps")),
            ),
        )
        .withColumn("reached_yr", element_at("path", -1)["yr"])
        .select(
            "study_id",
            "dau_id",
            "path",
            "steps",
            "reached_yr",
            problem.alias("problem"),
        )
    )


def project_from_draws(years: DataFrame) -> DataFrame:
    """Each draw's ``path`` per herd, from its own first-year sizes under its own rates."""
    herd = Window.partitionBy(*HERD).orderBy("yr")
    start = when(
        is_first_year() & all_not_null(SIZES.values()), struct("yr", *SIZES.values())
    )
    return (
        years.withColumn("r", lead("r").over(herd))
        .groupBy(*HERD)
        .agg(F.max(start).alias("start"), _complete_steps().alias("steps"))
        .filter(col("start").isNotNull())
        .select(*HERD, project_trajectory(col("start"), col("steps")).alias("path"))
    )


def project_from_last_year(years: DataFrame, yearly_harvest: DataFrame) -> DataFrame:
    """Each herd's ``path`` from the last of its herd-years with a harvest to the year after, under its own rates."""
    last = F.max(struct("yr", *SIZES.values()))
    herds = (
        years.join(yearly_harvest, ["dau_id", "yr"])
        .groupBy("dau_id")
        .agg(last.alias("start"), _complete_steps().alias("steps"))
    )
    paths = herds.select(
        "dau_id", project_trajectory(col("start"), col("steps")).alias("path"), "steps"
    )
    return paths.withColumn("reached_yr", element_at("path", -1)["yr"])


def explode_path_years(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per year of each path, with the ``SIZES`` columns."""
    # An inner generator would add a filter on the path, and with it a second evaluation of the fold.
    return paths.select(*keys, inline_outer("path")).filter(col("yr").isNotNull())


def explode_path_classes(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per year and class of each path, flagged where the harvest drove the size below 0."""
    sizes = explode_classes(CLASSES, lambda age, sex: {"n": col(SIZES[age, sex])})
    return (
        explode_path_years(paths, keys)
        .select(*keys, "yr", sizes)
        .withColumn("negative", col("n") < 0)
    )


def harvest_scenarios(
    paths: DataFrame, percentages: Sequence[int], years_ahead: int
) -> DataFrame:
    """Continue paths that have their ``steps`` under percentages of the harvest that each herd's last step used."""
    latest = element_at("path", -1)
    last_step = col("last_step")
    future = col("future")
    share = col("harvest_pct") / 100

    def future_step(year: Column) -> Column:
        scaled = {name: last_step[name] * share for name in HARVESTS.values()}
        return struct(
            year.alias("yr"),
            *(scaled.get(name, last_step[name]).alias(name) for name in STEP_INPUTS)
        )

    def if_negative(year: Column) -> Column:
        return when(least(*(year[name] for name in SIZES.values())) < 0, year["yr"])

    reached = col("reached_yr")
    steps = transform(sequence(reached, reached + (years_ahead - 1)), future_step)
    used_last = F.filter("steps", lambda step: step["yr"] == reached - 1)
    projected = (
        paths.withColumn("last_step", explode(when(size("path") > 1, used_last)))
        .withColumn("harvest_pct", explode(lit(list(percentages))))
        .withColumn(
            "future", F.slice(project_trajectory(latest, steps), 2, years_ahead)
        )
        .withColumns(
            {"path": future, "collapse_yr": array_min(transform(future, if_negative))}
        )
    )
    totals = [total.alias(name) for name, total in class_totals().items()]
    collapsed = coalesce(col("yr") >= col("collapse_yr"), lit(False)).alias("collapsed")
    years = explode_path_years(projected, ["dau_id", "harvest_pct", "collapse_yr"])
    return years.select("dau_id", "harvest_pct", "yr", *totals, collapsed)
