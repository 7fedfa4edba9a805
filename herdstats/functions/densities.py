"""Log densities of the models' distributions, including normalizing constants.

Spark has no log-gamma or error function, so both are approximated with series.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expm1,
    factorial,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    when,
)

from herdstats.functions.numeric import sum_columns, count_log

LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)

# Midpoint rule for the normal tail (Hunter and Regan 1972); this spacing reaches double precision.
TAIL_SPACING = 0.7
TAIL_NODES = tuple(((k + 0.5) * TAIL_SPACING) ** 2 for k in range(12))
TAIL_WEIGHTS = tuple(
    TAIL_SPACING / math.pi * math.exp(-node / 2) for node in TAIL_NODES
)
TAIL_POLE = 2 * math.pi / TAIL_SPACING

# Numerator and denominator coefficients, in ascending powers, of Hastings' normal quantile approximation
# (Abramowitz and Stegun 26.2.23).
QUANTILE_GUESS = ((2.515517, 0.802853, 0.010328), (1.0, 1.432788, 0.189269, 0.001308))

# Cap that replaces an infinite z-score; its square is still finite.
FAR_TAIL = 1e150


def log_factorial(count: Column) -> Column:
    """Return ``ln(count!)`` for an integer: exact up to 20, Stirling's series above that, and null if negative."""
    n = count.cast("double")
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (n * n)) / (n * n)) / n
    stirling = (n + 0.5) * log(n) - n + LOG_SQRT_2PI + series
    return when(n > 20, stirling).when(n >= 0, log(factorial(n.try_cast("int"))))


def binomial_log_density(
    successes: Column, trials: Column, probability: Column
) -> Column:
    """Return the binomial log density: -Infinity if successes exceed trials, and null if any argument is null."""
    failures = trials - successes
    log_coefficient = (
        log_factorial(trials) - log_factorial(successes) - log_factorial(failures)
    )
    log_density = (
        log_coefficient
        + count_log(successes, probability)
        + count_log(failures, 1 - probability)
    )
    return when((failures < 0) & probability.isNotNull(), -math.inf).otherwise(
        log_density
    )


def normal_log_density(
    sum_squares: Column, tau: Column, count: Column | int = 1
) -> Column:
    """Return the joint log density of ``count`` normal residuals, given their sum of squares and precision ``tau``."""
    return count * (0.5 * log(tau) - LOG_SQRT_2PI) - 0.5 * tau * sum_squares


def log_normal_tail(z: Column) -> Column:
    """Return ``ln P(Z > z)`` for a standard normal and z >= 0, even where the probability itself underflows."""
    z_squared = z * z
    series = z * sum_columns(
        weight / (z_squared + node) for weight, node in zip(TAIL_WEIGHTS, TAIL_NODES)
    )
    pole_correction = when(
        z < TAIL_POLE, exp(z_squared / 2) / (1 + exp(TAIL_POLE * z))
    ).otherwise(0.0)
    return log(series + pole_correction) - z_squared / 2


def with_log_mass(
    df: DataFrame, mean: Column, tau: Column, lower: Column, upper: Column
) -> DataFrame:
    """Add ``log_mass``: the log probability that a normal variable lies between two possibly infinite bounds.

    Subtract it from the normal log density to get the truncated log density. It is computed in three
    projections so that each tail series appears only once in the generated code.
    """
    z_lower = (lower - mean) * sqrt(tau)
    z_upper = (upper - mean) * sqrt(tau)
    # Reflect the interval so that most of it lies above the mean; both bounds then use upper tails.
    reflected_df = df.withColumns(
        {"_near": greatest(z_lower, -z_upper), "_far": greatest(z_upper, -z_lower)}
    )
    capped_df = reflected_df.withColumns(
        {
            f"{bound}_z": least(F.abs(bound), lit(FAR_TAIL))
            for bound in ("_near", "_far")
        }
    )
    tails_df = capped_df.withColumns(
        {name: log_normal_tail(col(name)) for name in ("_near_z", "_far_z")}
    )
    log_near_tail = col("_near_z")
    log_far_tail = col("_far_z")
    log_mass = when(
        col("_near") < 0, log1p(-exp(log_near_tail) - exp(log_far_tail))
    ).when(col("_near") >= 0, log_near_tail + log1p(-exp(log_far_tail - log_near_tail)))
    return tails_df.withColumn("log_mass", log_mass).drop(
        "_near", "_far", "_near_z", "_far_z"
    )


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add the standard normal quantile of a probability in (0, 1), accurate to about 13 digits.

    A rational approximation is refined with a Taylor expansion of the quantile function.
    """
    tail, root, estimate, step = map(col, ("_tail", "_root", "_guess", "_step"))
    numerator, denominator = (
        sum_columns(coef * root**power for power, coef in enumerate(coefs))
        for coefs in QUANTILE_GUESS
    )
    newton_step = expm1(log_normal_tail(estimate) - log(tail)) * exp(
        log(tail) + estimate * estimate / 2 + LOG_SQRT_2PI
    )
    abs_quantile = estimate + step * (
        1 + step * (estimate / 2 + step * (1 + 2 * estimate * estimate) / 6)
    )
    return (
        df.withColumn(output_col, probability)
        .withColumn("_tail", least(output_col, 1 - col(output_col)))
        .withColumn("_root", sqrt(-2 * log(tail)))
        .withColumn("_guess", F.abs(root - numerator / denominator))
        .withColumn("_step", newton_step)
        .withColumn(output_col, signum(col(output_col) - 0.5) * abs_quantile)
        .drop("_tail", "_root", "_guess", "_step")
    )
