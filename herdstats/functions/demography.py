"""Population model equations for a herd-year stored in one row or struct.

``Field`` arguments resolve a name to a column: pass ``F.col`` for a row or ``getField`` for a struct.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    struct,
    try_divide,
    when,
)

from herdstats.models import (
    ADULT,
    CLASSES,
    FATES,
    FAWN,
    FAWN_SHARE,
    FEMALE,
    EPSILON,
    HUNTED_CLASSES,
    JUVENILE,
    MALE,
    SEXES,
)

Field = Callable[[str], Column]

# Column names keyed by age and sex. Vital rates are also keyed by fate.
SIZES = {(age, sex): f"n_{age}_{sex}" for age, sex in CLASSES}
HARVESTS = {(age, sex): f"harvest_{age}_{sex}" for age, sex in HUNTED_CLASSES}
RATES = {
    (fate, age, sex): f"{fate}_{age}_{sex}"
    for age, sex in HUNTED_CLASSES
    for fate in FATES
}

# Inputs to one projection step: this year's harvest and other mortality, and next year's recruitment.
STEP_INPUTS = (
    *HARVESTS.values(),
    *(RATES["o", age, sex] for age, sex in HUNTED_CLASSES),
    "r",
)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator + EPSILON, denominator + EPSILON)


def class_totals(get_field: Field = col) -> dict[str, Column]:
    """Return the young, female, male and overall totals. Each is null if any of its inputs is null."""
    young = get_field(SIZES[FAWN, FEMALE]) + get_field(SIZES[FAWN, MALE])
    females, males = (
        get_field(SIZES[JUVENILE, sex]) + get_field(SIZES[ADULT, sex]) for sex in SEXES
    )
    return {
        "young": young,
        "females": females,
        "males": males,
        "total": young + females + males,
    }


def after_harvest(
    age: int, sex: int, get_size: Field = col, get_harvest: Field = col
) -> Column:
    """Return the size of the cohort that will be in class ``age`` next year, minus this year's harvest of that age."""
    cohort_size = get_size(SIZES[age - 1, sex])
    if age == ADULT:
        cohort_size = cohort_size + get_size(SIZES[ADULT, sex])
    return cohort_size - get_harvest(HARVESTS[age, sex])


def cohort_moments(
    remaining: Column, other_mortality: Column, abs_fn: Callable = F.abs
) -> tuple[Column, Column]:
    """Return the mean and variance of the survivor count, using the normal approximation to the binomial.

    Array inputs require a compatible ``abs_fn``.
    """
    survival = 1 - other_mortality
    return remaining * survival, abs_fn(
        remaining * other_mortality * survival + EPSILON
    )


def fawns_per_sex(adult_females: Column, recruitment: Column) -> Column:
    """Return the expected number of fawns of one sex born to this year's adult females. This is also the variance."""
    return FAWN_SHARE * recruitment * adult_females


def _project_next_year(state: Column, step: Column) -> Column:
    sizes = {}
    for age, sex in HUNTED_CLASSES:
        remaining = after_harvest(age, sex, state.getField, step.getField)
        sizes[age, sex], _ = cohort_moments(remaining, step[RATES["o", age, sex]])
    sizes[FAWN, FEMALE] = sizes[FAWN, MALE] = fawns_per_sex(
        sizes[ADULT, FEMALE], step["r"]
    )
    return struct(
        (state["yr"] + 1).alias("yr"),
        *(sizes[key].alias(name) for key, name in SIZES.items()),
    )


def project_trajectory(initial_state: Column, steps: Column) -> Column:
    """Project expected class sizes from a struct of ``yr`` and ``SIZES``, returning an array with one struct per year.

    ``steps`` holds structs of ``yr`` and ``STEP_INPUTS`` sorted by year. The trajectory ends at the first year
    without a step. Aggregating over the array within each row avoids one join per year.
    """

    def append_year(acc: Column, step: Column) -> Column:
        latest = element_at(acc, -1)
        return when(
            latest["yr"] == step["yr"],
            concat(acc, array(_project_next_year(latest, step))),
        ).otherwise(acc)

    return coalesce(
        aggregate(steps, array(initial_state), append_year), array(initial_state)
    )
