"""Prepare and validate the population model's non-harvest inputs: priors and field estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from herdstats.functions.demography import HARVESTS, RATES
from herdstats.functions.numeric import (
    sum_columns,
    all_not_null,
    finite,
    lookup,
    positive,
)
from herdstats.models import (
    ADULT,
    ESTIMATE_RANGES,
    FATES,
    FEMALE,
    INITIAL_SIZES,
    JUVENILE,
    SEXES,
)
from herdstats.operators.distribution import join_splittable

# Priors required for each study, as a mapping from (kind, age, sex) to column name.
REQUIRED_PRIORS = {("r", ADULT, FEMALE): "r"} | RATES

READINESS_COLUMNS = (
    "dau_id study_id first_yr last_yr missing_harvest bad_sizes missing_priors".split()
)


def _is_class_rate() -> Column:
    return (
        col("kind").isin(*FATES)
        & col("age").isin(JUVENILE, ADULT)
        & col("sex").isin(*SEXES)
    )


def _is_prior(kind: str, age: int, sex: int) -> Column:
    return (col("kind") == kind) & (col("age") == age) & (col("sex") == sex)


def prior_value(column: str, kind: str, age: int, sex: int) -> Column:
    """Return an aggregate that selects the mean or tau of one of a study's priors, if finite and positive."""
    return F.max(when(_is_prior(kind, age, sex), positive(column)))


def filter_usable_priors(priors: DataFrame) -> DataFrame:
    """Return the required priors that have a finite, positive mean and precision."""
    is_required = _is_class_rate() | _is_prior("r", ADULT, FEMALE)
    return priors.filter(
        is_required & all_not_null([positive("mean"), positive("tau")])
    )


def prior_rate_logits(priors: DataFrame) -> DataFrame:
    """Convert prior probabilities, which need not sum to 1, to shares and to logits relative to other mortality."""
    means = (
        priors.filter(_is_class_rate())
        .groupBy("study_id", "age", "sex")
        .agg(
            *(
                F.max(when(col("kind") == fate, positive("mean"))).alias(fate)
                for fate in FATES
            )
        )
        .filter(all_not_null(FATES))
    )
    total = sum_columns(FATES)
    logits = [log(col(fate) / col("o")).alias(f"{fate}_logit") for fate in ("s", "h")]
    shares = [(col(fate) / total).alias(fate) for fate in FATES]
    return means.select(
        "study_id", "age", "sex", total.alias("total"), *logits, *shares
    )


def prior_rates(priors: DataFrame) -> DataFrame:
    """Pivot prior means to one row per study, with recruitment ``r`` and the normalised ``RATES``."""
    mean_aggs = [
        prior_value("mean", *key).alias(name) for key, name in REQUIRED_PRIORS.items()
    ]
    means = priors.groupBy("study_id").agg(*mean_aggs)
    shares = {
        name: col(name) / sum_columns(RATES[fate, age, sex] for fate in FATES)
        for (_, age, sex), name in RATES.items()
    }
    return means.withColumns(shares)


def estimate_range() -> tuple[Column, Column]:
    """Return the lower and upper bounds for an estimate's kind, or nulls if the kind is unknown."""
    lower, upper = (
        {kind: bounds[idx] for kind, bounds in ESTIMATE_RANGES.items()}
        for idx in (0, 1)
    )
    return lookup("kind", lower), lookup("kind", upper)


def is_usable_estimate() -> Column:
    """Check that an estimate has a known kind, an in-range mean, a valid precision and, for rates, a hunted class."""
    has_valid_class = ~col("kind").isin(*FATES) | _is_class_rate()
    return (
        finite("mean").between(*estimate_range())
        & positive("tau").isNotNull()
        & has_valid_class
    )


def usable_estimates(estimates: DataFrame) -> DataFrame:
    """Return the usable estimates, with age and sex set to null for those that are not rates."""
    class_cols = {
        name: when(col("kind").isin(*FATES), col(name)) for name in ("age", "sex")
    }
    return estimates.filter(is_usable_estimate()).withColumns(class_cols)


def check_herd_readiness(
    herds: DataFrame, yearly_harvest: DataFrame, priors: DataFrame
) -> DataFrame:
    """Add each herd's ``last_yr`` of harvest, counts of missing or invalid inputs, and a ``ready`` flag for fitting."""
    n_classes = sum_columns(
        col(name).isNotNull().cast("int") for name in HARVESTS.values()
    )
    reported = yearly_harvest.groupBy("dau_id").agg(
        collect_list(struct("yr", n_classes.alias("n_classes"))).alias("reported")
    )
    n_reported = aggregate(
        "reported",
        lit(0),
        lambda acc, year: acc
        + when(year["yr"] >= col("first_yr"), year["n_classes"]).otherwise(0),
    )
    prior_counts = (
        filter_usable_priors(priors)
        .groupBy("study_id")
        .agg(count("*").alias("n_priors"))
    )
    n_years = col("last_yr").cast("long") - col("first_yr") + 1
    issue_counts = {
        "missing_harvest": n_years * len(HARVESTS) - zeroifnull(n_reported),
        "bad_sizes": sum_columns(
            positive(name).isNull().cast("int") for name in INITIAL_SIZES
        ),
        "missing_priors": (len(REQUIRED_PRIORS) - zeroifnull("n_priors")).cast("int"),
    }
    return (
        herds.join(reported, "dau_id", "left")
        .transform(join_splittable, prior_counts, ["study_id"], "left")
        .withColumn("last_yr", greatest("first_yr", array_max("reported.yr")))
        .withColumns(issue_counts)
        .withColumn("ready", sum_columns(issue_counts) == 0)
        .drop("reported", "n_priors")
    )


def find_excluded_herds(readiness: DataFrame) -> DataFrame:
    """Return the herds that are not ready to fit, with their counts of missing or invalid inputs."""
    return readiness.filter(~col("ready")).select(*READINESS_COLUMNS)


def build_input_report(readiness: DataFrame, estimates: DataFrame) -> DataFrame:
    """Report the ``check_herd_readiness`` results with the number of estimates that each herd's fit would use."""
    yearly_counts = (
        usable_estimates(estimates)
        .groupBy("dau_id", "yr")
        .count()
        .groupBy("dau_id")
        .agg(collect_list(struct("yr", "count")).alias("estimated"))
    )
    counts_in_range = F.filter(
        "estimated", lambda year: year["yr"].between(col("first_yr"), col("last_yr"))
    )
    n_estimates = aggregate(
        counts_in_range, lit(0).cast("long"), lambda acc, year: acc + year["count"]
    )
    return readiness.join(yearly_counts, "dau_id", "left").select(
        *READINESS_COLUMNS, zeroifnull(n_estimates).alias("n_estimates"), "ready"
    )
