"""Validate unit-level harvest reports and aggregate them into the population model's harvest tables.

Reports with the same ``report_id`` are resubmitted duplicates. Harvest for an unreported class is unknown, never 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from herdstats.functions.demography import HARVESTS
from herdstats.functions.numeric import sum_columns, all_not_null
from herdstats.models import ADULT, FEMALE, JUVENILE, MALE, SEXES

REPORT_COLUMNS = ("report_id", "unit_code", "yr", "age", "sex", "harvested")


def _validation_rules() -> dict[str, Column]:
    return {
        "no_year": col("yr").isNotNull(),
        "bad_age": col("age").isin(JUVENILE, ADULT),
        "bad_sex": col("sex").isin(*SEXES),
        "bad_count": col("harvested") >= 0,
    }


def filter_well_formed(reports: DataFrame) -> DataFrame:
    """Return deduplicated reports with a year, a hunted class and a non-negative count. Supports streaming."""
    valid_reports = reports.select(*REPORT_COLUMNS)
    for rule in _validation_rules().values():
        valid_reports = valid_reports.filter(rule)
    return valid_reports.dropDuplicates()


def accepted_reports(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Join well-formed reports to their unit's herd and study, dropping reports from units without a herd."""
    return filter_well_formed(reports).join(units, "unit_code")


def rejected_reports(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Return deduplicated rejected reports, each with the first applicable rejection reason."""
    reason = when(col("study_id").isNull(), "no_herd")
    for name, rule in _validation_rules().items():
        reason = reason.when(~rule.eqNullSafe(True), name)
    joined = reports.select(*REPORT_COLUMNS).distinct().join(units, "unit_code", "left")
    return joined.select(*REPORT_COLUMNS, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def harvest_totals(accepted: DataFrame) -> DataFrame:
    """Sum harvest by herd, year, age and sex."""
    return accepted.groupBy("dau_id", "yr", "age", "sex", "study_id").agg(
        F.sum("harvested").alias("harvested"), count("*").alias("n_reports")
    )


def _class_sums() -> list[Column]:
    return [
        F.sum(when((col("age") == age) & (col("sex") == sex), col("harvested"))).alias(
            name
        )
        for (age, sex), name in HARVESTS.items()
    ]


def yearly_harvest(accepted: DataFrame) -> DataFrame:
    """Pivot harvest totals to one row per herd and year, with one ``HARVESTS`` column per class."""
    return accepted.groupBy("study_id", "dau_id", "yr").agg(*_class_sums())


def unit_harvest(reports: DataFrame) -> DataFrame:
    """Compute report counts and class totals per game unit and year. Supports streaming."""
    return reports.groupBy("unit_code", "yr").agg(
        count("*").alias("n_reports"), *_class_sums()
    )


def harvest_progress(unit_totals: DataFrame, game_units: DataFrame) -> DataFrame:
    """Summarize each herd-year's harvest to date, number of missing units, and whether every class has a report."""
    years = unit_totals.groupBy("dau_id", "yr").agg(
        count("*").alias("n_reporting"),
        *(F.sum(name).alias(name) for name in ("n_reports", *HARVESTS.values()))
    )

    def sum_harvest(sex: int) -> Column:
        return sum_columns(
            coalesce(HARVESTS[age, sex], lit(0)) for age in (JUVENILE, ADULT)
        )

    return years.join(
        game_units.groupBy("dau_id").agg(count("*").alias("n_units")), "dau_id"
    ).select(
        "dau_id",
        "yr",
        sum_harvest(FEMALE).alias("females"),
        sum_harvest(MALE).alias("males"),
        "n_reports",
        (col("n_units") - col("n_reporting")).cast("int").alias("units_missing"),
        all_not_null(HARVESTS.values()).alias("complete"),
    )


def with_planned_harvest(
    observed: DataFrame, plans: DataFrame, herds: DataFrame, last_observed_yr: int
) -> DataFrame:
    """Union ``yearly_harvest`` through ``last_observed_yr`` with later valid plans, summed by herd, year and class."""
    plans = plans.select(
        "dau_id", col("yr").cast("int"), "age", "sex", col("harvested").cast("long")
    )
    for rule in _validation_rules().values():
        plans = plans.filter(rule)
    planned = yearly_harvest(plans.join(herds.select("dau_id", "study_id"), "dau_id"))
    return observed.filter(col("yr") <= last_observed_yr).unionByName(
        planned.filter(col("yr") > last_observed_yr)
    )
