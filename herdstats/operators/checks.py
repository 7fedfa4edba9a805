"""Transformations on individual collar checks: age classes, data quality audits and monitoring effort.

Checks with the same ``check_id`` are duplicate deliveries of the same row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    when,
    year,
)

from herdstats.functions.calendar import age_after, month_index, count_octobers_between
from herdstats.models import AGE_LABELS, ALIVE, DEATH_STATUSES, STATUSES
from herdstats.operators.distribution import broadcast_if_small
from herdstats.operators.histories import first_death, is_usable_check, is_missing_sex
from herdstats.sources.workspace import checkpointed

# HyperLogLog sketches with 2^14 registers have a relative standard error below 1%.
SKETCH_PRECISION = 14


def with_age_class(checks: DataFrame, animals: DataFrame) -> DataFrame:
    """Compute each registered animal's age class as of each check date."""
    octobers = count_octobers_between(
        month_index("captured_on"), month_index("checked_on")
    )
    age_label = get(lit(list(AGE_LABELS)), age_after("age_class", col("octobers")) - 1)
    return (
        checks.select("check_id", "animal_id", "checked_on")
        .distinct()
        .join(animals, "animal_id")
        .withColumn("octobers", octobers)
        .select(
            "check_id",
            "animal_id",
            "checked_on",
            "octobers",
            age_label.alias("age_class"),
        )
    )


def _select_animal_attributes(animals_with_herds: DataFrame) -> DataFrame:
    return animals_with_herds.select(
        "animal_id",
        "captured_on",
        is_missing_sex().alias("no_sex"),
        col("study_id").isNull().alias("no_herd"),
    )


def build_animal_facts(checks: DataFrame, animals_with_herds: DataFrame) -> DataFrame:
    """Build the attributes ``audit`` needs for each registered animal, including its first reported death."""
    deaths = checks.filter(col("status").isin(*DEATH_STATUSES))
    return _select_animal_attributes(animals_with_herds).join(
        deaths.groupBy("animal_id").agg(first_death().alias("death")),
        "animal_id",
        "left",
    )


def audit(checks: DataFrame, animal_facts: DataFrame) -> DataFrame:
    """Deduplicate checks and add an ``issues`` array of violated rules, which is empty for valid checks."""
    status = col("status")
    check_date = col("checked_on")
    rules = {
        "no_animal": col("no_sex").isNull(),
        "no_date": check_date.isNull(),
        "code": ~status.isin(*STATUSES),
        "no_sex": col("no_sex"),
        "no_herd": col("no_herd"),
        "before_capture": check_date < col("captured_on"),
        "after_death": (status == ALIVE) & (check_date > col("death.checked_on")),
        "cause_conflict": status.isin(*DEATH_STATUSES)
        & check_date.isNotNull()
        & (status != col("death.status")),
    }
    issues = array(
        *(
            when(is_violated, issue).otherwise("")
            for issue, is_violated in rules.items()
        )
    )
    enriched_checks = checks.dropDuplicates(["check_id"]).join(
        animal_facts, "animal_id", "left"
    )
    return enriched_checks.select(
        *checks.columns, array_remove(issues, "").alias("issues")
    )


def unusable_checks(checks: DataFrame, animals_with_herds: DataFrame) -> DataFrame:
    """Return the checks excluded from encounter histories, each with its first matching rejection reason.

    The small set of invalid animals is computed first to avoid a shuffle join of the checks with the full animal table.
    """
    animal_reason = (
        when(col("no_sex").isNull(), "no_animal")
        .when(col("no_sex"), "no_sex")
        .when(col("no_herd"), "no_herd")
    )
    checked_animals = (
        checks.select("animal_id")
        .distinct()
        .join(_select_animal_attributes(animals_with_herds), "animal_id", "left")
    )
    invalid_animals = checkpointed(
        checked_animals.select("animal_id", animal_reason.alias("fault")).dropna()
    )
    status = col("status")
    check_reason = (
        when(col("animal_id").isNull(), "no_animal")
        .when(col("checked_on").isNull(), "no_date")
        .when(status.isNull(), "not_heard")
        .when(~status.isin(*STATUSES), "code")
    )
    return (
        checks.join(broadcast_if_small(invalid_animals), "animal_id", "left")
        .select(
            "check_id", "animal_id", coalesce("fault", check_reason).alias("reason")
        )
        .filter(col("reason").isNotNull())
        .distinct()
    )


def count_monitored_animals(checks: DataFrame) -> DataFrame:
    """Estimate the distinct count of animals detected alive per unit and year, with subtotals.

    One HyperLogLog sketch is built per unit-year; subtotals are computed by merging those sketches.
    """
    alive_checks = checks.filter(col("status") == ALIVE).dropna(
        subset=["animal_id", "unit_code", "checked_on"]
    )
    sketches = alive_checks.groupBy("unit_code", year("checked_on").alias("yr")).agg(
        hll_sketch_agg("animal_id", SKETCH_PRECISION).alias("animals"),
        F.max("checked_on").alias("last_heard"),
    )
    return sketches.cube("unit_code", "yr").agg(
        hll_sketch_estimate(hll_union_agg("animals")).alias("n_animals"),
        F.max("last_heard").alias("last_heard"),
    )


def get_transmission_periods(animals: DataFrame, checks: DataFrame) -> DataFrame:
    """Return animals with a frequency and capture date, adding ``on_air_to``, the later of capture and last signal.

    Collars keep transmitting after the animal dies, so signals after death are included.
    """
    detections = checks.filter(col("status").isin(*STATUSES))
    last_signals = detections.groupBy("animal_id").agg(
        F.max("checked_on").alias("heard")
    )
    collared_animals = animals.dropna(subset=["frequency", "captured_on"]).join(
        last_signals, "animal_id", "left"
    )
    return collared_animals.withColumn(
        "on_air_to", greatest("captured_on", "heard")
    ).drop("heard")


def animal_status(checks: DataFrame) -> DataFrame:
    """Return each animal's first detection, last live detection and first reported death. Supports streaming."""
    check_date = col("checked_on")
    animals = (
        checks.filter(is_usable_check())
        .groupBy("animal_id")
        .agg(
            F.min(check_date).alias("first_seen"),
            F.max(when(col("status") == ALIVE, check_date)).alias("last_alive"),
            first_death().alias("death"),
        )
    )
    died_on = col("death.checked_on")
    return animals.withColumns(
        {
            "died_on": died_on,
            "death_status": col("death.status"),
            "heard_after_death": coalesce(col("last_alive") > died_on, lit(False)),
        }
    ).drop("death")


def count_monthly_checks(checks: DataFrame) -> DataFrame:
    """Count distinct dated checks per unit and month, broken down by status. Supports streaming."""
    status = col("status")
    return (
        checks.filter(col("checked_on").isNotNull())
        .select("check_id", "unit_code", "checked_on", "status")
        .dropDuplicates(["check_id"])
        .groupBy(
            "unit_code",
            year("checked_on").alias("yr"),
            month("checked_on").alias("mon"),
        )
        .agg(
            count("*").alias("n_checks"),
            count_if(status == ALIVE).alias("n_alive"),
            count_if(status.isin(*DEATH_STATUSES)).alias("n_dead"),
            count_if(status.isNull()).alias("n_unheard"),
            count_if(~status.isin(*STATUSES)).alias("n_invalid"),
        )
    )
