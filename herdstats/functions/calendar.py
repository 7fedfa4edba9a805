"""Column expressions for months, years and age classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    unix_seconds,
    when,
    year,
)

from herdstats.functions.numeric import as_column, lookup
from herdstats.models import ADULT, AGE_LABELS, AGES

MONTHS = tuple(range(1, 13))
SECONDS_PER_DAY = 86_400

# Animals move up an age class on the first of this month.
AGEING_MONTH = 10


def month_index(date: Column | str, year_start_month: int = 1) -> Column:
    """Return a date's sequential month index. Multiples of 12 mark the first month of a model year."""
    return year(date) * 12 + F.month(date) - year_start_month


def year_of(month: Column | str) -> Column:
    return floor(as_column(month) / 12).cast("int")


def year_and_month(month: Column | str) -> list[Column]:
    """Split a month index into ``yr`` and ``mon`` columns."""
    return [year_of(month).alias("yr"), (pmod(month, lit(12)) + 1).alias("mon")]


def span(start: Column | str, end: Column | str) -> Column:
    """Return the inclusive integer range, or null instead of a descending sequence if ``end`` precedes ``start``."""
    return when(as_column(start) <= as_column(end), sequence(start, end))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp, regardless of the session time zone."""
    return year(
        date_from_unix_date(
            floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
        )
    )


def count_octobers_between(capture_month: Column, month: Column) -> Column:
    """Count the ageing dates (1 October) between two calendar month indexes. Return 0 before capture."""
    offset = AGEING_MONTH - 1
    n_octobers = year_of(month - offset) - year_of(capture_month - offset)
    return when(n_octobers < 0, 0).otherwise(n_octobers)


def age_after(age_label: Column | str, n_octobers: Column) -> Column:
    """Return the age code after ``n_octobers``, given the age label at capture, or null for an unknown label."""
    age = lookup(age_label, dict(zip(AGE_LABELS, AGES))) + n_octobers
    return when(age > ADULT, ADULT).otherwise(age)
