"""Test column expressions against Python's math and csv modules."""

import csv
import io
import math
from datetime import date
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from herdstats.functions import densities, text
from tests.support import make_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, schema: str, values: list[tuple], expression) -> list:
    return [
        row[0]
        for row in make_dataframe(spark, schema, values).select(expression).collect()
    ]


def test_log_factorial(spark):
    counts = [*range(40), 1000, 2**31, 10**15]
    actual = evaluate(
        spark,
        "n bigint",
        [(n,) for n in [*counts, -1, None]],
        densities.log_factorial(col("n")),
    )
    assert actual == [
        *(approx(math.lgamma(n + 1), rel=1e-13) for n in counts),
        None,
        None,
    ]


def test_log_normal_tail_is_accurate_for_large_z_scores(spark):
    z_scores = [z / 8 for z in range(290)]
    actual = evaluate(
        spark,
        "z double",
        [(z,) for z in [*z_scores, 1000.0]],
        densities.log_normal_tail(col("z")),
    )
    assert actual[:-1] == approx(
        [math.log(math.erfc(z / math.sqrt(2)) / 2) for z in z_scores], rel=1e-13
    )
    assert actual[-1] == approx(
        -500_000 - math.log(1000 * math.sqrt(2 * math.pi)) - 1e-6, abs=1e-9
    )


def test_truncation_mass_with_mean_inside_and_outside_bounds(spark):
    cases = list(
        product(
            (-2.5, 0.0, 0.3, 1.0, 3.5),
            (1e-6, 1.0, 100.0),
            (0.0, -math.inf),
            (1.0, math.inf),
        )
    )
    df = make_dataframe(
        spark, "mean double, tau double, lower double, upper double", cases
    )
    for mean, tau, lower, upper, log_mass in densities.with_log_mass(
        df, *map(col, df.columns)
    ).collect():
        low, high = sorted(
            math.copysign(1, 0.5 - mean) * (end - mean) * math.sqrt(tau / 2)
            for end in (lower, upper)
        )
        assert log_mass == approx(
            math.log((math.erfc(low) - math.erfc(high)) / 2), abs=1e-11
        )


def test_binomial_log_density_edge_cases(spark):
    cases = [(30, 300, 0.1), (0, 5, 0), (5, 5, 1), (1, 5, 0), (6, 5, 0.5), (6, 5, None)]
    density = densities.binomial_log_density(*map(col, "knp"))
    expected = [-2.569666, 0, 0, -math.inf, -math.inf, None]
    assert evaluate(spark, "k bigint, n double, p double", cases, density) == approx(
        expected, abs=1e-6
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"NA é\\', max_size=6), min_size=2, max_size=6), min_size=20
    ),
    st.booleans(),
)
def test_csv_fields_parses_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    expected = [
        [None if field in ("", "NA") else field for field in fields]
        for fields in records
    ]
    assert (
        evaluate(spark, "line string", lines, text.csv_fields(col("line"))) == expected
    )


def test_csv_fields_parses_very_long_quoted_field(spark):
    field = 'x,"' * 200_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert evaluate(spark, "line string", [(line,)], text.csv_fields(col("line"))) == [
        ["1", field, "2"]
    ]


def test_sheet_date_parses_only_valid_dates_in_supported_formats(spark):
    valid = ["1/15/2017", "01/15/2017", "1-15-2017", "X1.15.2017", "1/15-2017"]
    invalid = [
        "2/29/2017",
        "13/1/2017",
        "1/15/17",
        "2017-01-15",
        " 1/15/2017",
        "1/15/2017\r",
        "x1.15.2017",
        None,
    ]
    actual = evaluate(
        spark, "h string", [(h,) for h in valid + invalid], text.sheet_date(col("h"))
    )
    assert actual == [date(2017, 1, 15)] * len(valid) + [None] * len(invalid)
