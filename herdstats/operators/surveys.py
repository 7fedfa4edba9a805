"""Classification surveys: latest revisions, validation, class totals and bootstrap standard errors."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from herdstats.functions.numeric import sum_columns, all_not_null
from herdstats.operators.distribution import get_task_count

CLASS_COUNTS = ("young", "female", "male")
SHARES = ("py", "paf", "pam")
RATIOS = ("yf", "mf")
VALID = "valid"
SURVEY_VALUES = ("dau_id", "yr", *CLASS_COUNTS, "classified")

# Poisson(1) CDF at 0, 1, 2, ..., truncated where a 32-bit hash can no longer distinguish it from 1.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def get_latest_revisions(surveys: DataFrame) -> DataFrame:
    """Return the latest revision of each survey, preserving null values. Supports streaming DataFrames."""
    latest_values = [max_by(name, "revision").alias(name) for name in SURVEY_VALUES]
    return surveys.groupBy("survey_id").agg(
        F.max("revision").alias("revision"), *latest_values
    )


def _validation_verdict(has_herd: Column) -> Column:
    total = sum_columns(col(name).cast("long") for name in CLASS_COUNTS)
    return (
        when(~has_herd, "no_herd")
        .when(col("yr").isNull(), "no_year")
        .when(~all_not_null(CLASS_COUNTS) | (least(*CLASS_COUNTS) < 0), "bad_count")
        .when(~total.eqNullSafe(col("classified")), "bad_total")
        .when(total == 0, "empty")
        .otherwise(VALID)
    )


def with_verdict(surveys: DataFrame, herds: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each survey's first failed validation rule, or ``valid`` if all pass."""
    joined = surveys.join(herds.select("dau_id", "study_id"), "dau_id", "left")
    return joined.select(
        *surveys.columns,
        _validation_verdict(col("study_id").isNotNull()).alias("verdict"),
    )


def filter_well_formed(surveys: DataFrame) -> DataFrame:
    """Filter to valid surveys without checking that the herd exists, which is cheaper after aggregation."""
    return surveys.filter(_validation_verdict(col("dau_id").isNotNull()) == VALID)


def doe_ratios(
    young: Column | str, female: Column | str, male: Column | str
) -> dict[str, Column]:
    """Return the fawn:doe and buck:doe ratios, which are null when the doe count is zero."""
    return {"yf": try_divide(young, female), "mf": try_divide(male, female)}


def composition_counts(surveys: DataFrame, herds: DataFrame) -> DataFrame:
    """Aggregate ``filter_well_formed`` output into class totals, raw shares and ratios per herd and year."""
    totals = surveys.groupBy("dau_id", "yr").agg(
        F.count("*").alias("n_surveys"),
        *(F.sum(name).alias(name) for name in CLASS_COUNTS),
    )
    shares = {
        share: col(name) / sum_columns(CLASS_COUNTS)
        for share, name in zip(SHARES, CLASS_COUNTS)
    }
    herd_totals = totals.join(herds, "dau_id").select(
        "dau_id", "yr", "study_id", "n_surveys", *CLASS_COUNTS
    )
    return herd_totals.withColumns(shares | doe_ratios(*CLASS_COUNTS))


def _poisson_weight(hash_value: Column) -> Column:
    thresholds = [int(probability * 2**32) - 2**31 for probability in _POISSON_CDF]
    weight = when(hash_value < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        weight = weight.when(hash_value < threshold, count)
    return weight.otherwise(len(thresholds)).cast("long")


def bootstrap_ratios(
    surveys: DataFrame, herds: DataFrame, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute raw ratios with Poisson bootstrap standard errors.

    Whole surveys are resampled because animals are observed in groups. Each survey gets a Poisson(1) weight
    per resample, derived from a hash of its id. A herd-year's surveys therefore need not share a partition,
    and the resamples are deterministic across reruns and task retries.
    """
    # Range partitioning co-locates a herd-year for map-side aggregation but can split one too large for a task.
    partitioned = surveys.select(
        "dau_id", "yr", "survey_id", *CLASS_COUNTS
    ).repartitionByRange(
        get_task_count(surveys.sparkSession), "dau_id", "yr", "survey_id"
    )
    weighted = (
        partitioned.withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn(
            "hashed", shiftright(xxhash64(lit(seed), "survey_id", "resample"), 32)
        )
        .withColumn("weight", _poisson_weight(col("hashed")))
    )
    standard_errors = (
        weighted.groupBy("dau_id", "yr", "resample")
        .agg(*(F.sum(col("weight") * col(name)).alias(name) for name in CLASS_COUNTS))
        .groupBy("dau_id", "yr")
        .agg(
            *(
                stddev_samp(ratio).alias(f"{name}_se")
                for name, ratio in doe_ratios(*CLASS_COUNTS).items()
            )
        )
    )
    se_cols = [
        when(col("n_surveys") > 1, col(f"{name}_se")).alias(f"{name}_se")
        for name in RATIOS
    ]
    point_estimates = composition_counts(surveys, herds)
    return point_estimates.join(standard_errors, ["dau_id", "yr"]).select(
        "dau_id", "yr", "n_surveys", *RATIOS, *se_cols
    )
