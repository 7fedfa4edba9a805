"""Numeric column expressions with the null, zero and infinity handling that the models require."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    nanvl,
    transform,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def positive(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def array_sum(values: Column, func: Callable[[Column], Column] = as_column) -> Column:
    """Sum ``func`` over the array elements in order. Return 0 for an empty array and null if any term is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not apply subexpression elimination in lambdas."""
    return transform(array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap a ``withColumn`` value in a generator so Spark cannot inline it into lambdas that run per element."""
    return explode(array(value))


def all_not_null(columns: Iterable[Column | str]) -> Column:
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def strict_sum(value: Column | str) -> Column:
    """Return an aggregate sum that is null if any input is null, so a partial sum is never mistaken for the total."""
    return when(F.count(value) == F.count("*"), F.sum(value))


def log_probability(probability: Column) -> Column:
    """Return the natural log, with -Infinity for 0 where ``F.log`` returns null."""
    return when(probability == 0, -math.inf).otherwise(log(probability))


def log_add(first: Column, second: Column) -> Column:
    """Compute ``ln(exp(first) + exp(second))`` without overflow. Inputs must be non-null but may be -Infinity."""
    return greatest(first, second) + log1p(exp(-F.abs(nanvl(first - second, lit(0.0)))))


def log_sum_exp(values: Column) -> Column:
    """Reduce an array with ``log_add``. Return -Infinity for an empty array."""
    return aggregate(values, lit(-math.inf), log_add)


def count_log(count: Column, probability: Column) -> Column:
    """Return ``count * ln(probability)``. A zero count gives 0 unless the probability is null."""
    return when(count == 0, probability * 0.0).otherwise(
        count * log_probability(probability)
    )


def softmax(first: Column, second: Column) -> tuple[Column, Column, Column]:
    """Convert two logits, relative to a third outcome, to three probabilities. Finite for logits of any size."""
    return (
        1 / (1 + exp(-first) + exp(second - first)),
        1 / (1 + exp(-second) + exp(first - second)),
        1 / (1 + exp(first) + exp(second)),
    )


def lookup(key: Column | str, mapping: dict) -> Column:
    """Look up ``key`` in a small mapping using a CASE WHEN expression. Return null for missing keys."""
    key = as_column(key)
    (first_key, first_value), *other_items = mapping.items()
    case_expr = when(key == first_key, first_value)
    for other_key, other_value in other_items:
        case_expr = case_expr.when(key == other_key, other_value)
    return case_expr
