"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from herdstats.sources.tables import SCHEMAS
from herdstats.sql_definitions import build_sql_statement

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, given a DDL schema or input table name. Missing fields are null."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    pa_schema = pa.schema((name, _TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(pa_schema.names, row))
            for row in rows
        ],
        pa_schema,
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


@cache
def defined(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition against the input tables in ``folder``."""
    return run_sql(folder, build_sql_statement(name))


def table(folder: str, name: str) -> pd.DataFrame:
    """Load an input table or the result of a SQL definition into pandas for plain Python assertions."""
    return (
        pd.read_parquet(f"{folder}/{name}.parquet")
        if name in SCHEMAS
        else defined(folder, name).to_pandas()
    )


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def rows(result: DataFrame | pa.Table | Sequence[tuple], *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, sorted by non-float values and then by floats."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or ["*"]).toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )

    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(result, key=sort_key)


def assert_rows_equal(actual, expected, rel: float = 1e-9, abs: float = 1e-9) -> None:
    """Assert that two results have the same rows, in any order, with floats compared to a tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=abs)
        return left == right

    actual, expected = rows(actual), rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not all(map(values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} and {len(expected)} rows differ, as in {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert {len(row) for row in actual} == {len(row) for row in expected}
