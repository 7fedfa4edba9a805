"""Asymptotic growth rate and stable stage distribution: the dominant eigenpair of a herd's female projection matrix.

With harvests at their expected values, an annual step maps fawns, juveniles and adults to ``J' = (F - h2 J)(1 - o2)``,
``A' = (J + A - h3 A)(1 - o3)`` and ``F' = r A' / 2``. Fawns are determined by the same year's adults, so one eigenvalue
is 0, and the other two solve ``(growth + h2 (1 - o2)) (growth - (1 - h3)(1 - o3)) = (1 - o2)(1 - o3) r / 2``. The
larger root, its eigenvector and its derivatives therefore have closed forms, so no iteration is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sqrt, try_divide

from herdstats.functions.demography import RATES
from herdstats.functions.numeric import sum_columns, finite, strict_sum
from herdstats.models import ADULT, FAWN_SHARE, FEMALE, JUVENILE
from herdstats.operators.population import HERD

FEMALE_RATES = {"r": "r"} | {
    f"{fate}{age}": RATES[fate, age, FEMALE]
    for age in (JUVENILE, ADULT)
    for fate in "ho"
}


def mean_female_rates(
    herd_years: DataFrame, group_keys: Sequence[str] = HERD
) -> DataFrame:
    """Average each herd's ``FEMALE_RATES`` across years. A rate is null if it is missing in any year."""
    mean_aggs = (
        (strict_sum(finite(column)) / count("*")).alias(name)
        for name, column in FEMALE_RATES.items()
    )
    return herd_years.groupBy(*group_keys).agg(*mean_aggs)


def long_run_growth(rates: DataFrame) -> DataFrame:
    """Replace the ``FEMALE_RATES`` with ``growth``, the three stable stage shares and an ``e_`` elasticity per rate.

    Elasticity is the relative change in growth per relative change in the rate. All outputs are null if any rate is.
    """
    r, h2, o2, h3, o3 = map(col, FEMALE_RATES)
    fecundity = FAWN_SHARE * r
    growth = col("growth")
    sqrt_disc = col("_root")
    juv_harvest = h2 * (1 - o2)
    adult_survival = (1 - h3) * (1 - o3)
    recruitment = fecundity * (1 - o2) * (1 - o3)
    # Scale the eigenvector to avoid division.
    eigvec = {
        "fawn": fecundity * (growth + juv_harvest),
        "juv": fecundity * (1 - o2),
        "adult": growth + juv_harvest,
    }
    # Partial derivatives of the characteristic equation with respect to each rate. Its derivative with respect to
    # growth is the square root of the discriminant.
    partials = {
        "r": FAWN_SHARE * (1 - o2) * (1 - o3),
        "h2": -(1 - o2) * (growth - adult_survival),
        "o2": h2 * (growth - adult_survival) - fecundity * (1 - o3),
        "h3": -(1 - o3) * (growth + juv_harvest),
        "o3": -(1 - h3) * (growth + juv_harvest) - fecundity * (1 - o2),
    }
    return (
        rates.withColumn(
            "_root", sqrt((adult_survival + juv_harvest) ** 2 + 4 * recruitment)
        )
        .withColumn("growth", (adult_survival - juv_harvest + sqrt_disc) / 2)
        .withColumns(
            {
                f"{name}_share": try_divide(size, sum_columns(eigvec.values()))
                for name, size in eigvec.items()
            }
        )
        .withColumns(
            {
                f"e_{name}": try_divide(col(name) * deriv, growth * sqrt_disc)
                for name, deriv in partials.items()
            }
        )
        .drop("_root", *FEMALE_RATES)
    )
