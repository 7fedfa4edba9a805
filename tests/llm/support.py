"""Small test corpora and helpers. All text is synthetic."""

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, make_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Names that operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "score count key group label rank copy rate weight node root class_id host path rule verdict kept code block "
    "n_words perplexity shard hash spans first digest accepted"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text whose word frequencies follow a long-tailed distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.25)) % 5000}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "?!",
    "one",
    "Two WORDS",
    "Ünï\u00a0cödé ΣΑΣ İ 漢字 🙂 \x00 \x1f end",
    "line #1\n\n \nline #1\nline #1\r\n<b>|",
    "x" * 70 + " " + "x" * 71 + " " + "x" * 70,
    "a b c d e f g h i " * 3,
    "tie tie tie tie tie tie tie tie tie",
    "tie tie tie tie tie tie tie tie tie",
]
# Exceeds the chunk size.
VERY_LONG_TEXT = generate_text(0, 300_000)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        SCHEMAS["documents"],
        [(i, text, lang, source) for i, text in enumerate(texts)],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with unusual and very long texts, nulls in every column, a duplicate and colliding columns."""
    rows = [
        (i, text, "en", "web", 0)
        for i, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
    ]
    rows += [(100, generate_text(1, 60), None, None, None)] * 2 + [
        (None, generate_text(2, 60), "en", "web", 0),
        (),
    ]
    return with_colliding_columns(make_dataframe(spark, SCHEMAS["documents"], rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, "odd.name")}
    )


def assert_passed_through(
    result_df: DataFrame, input_df: DataFrame, added_columns: Iterable[str]
) -> None:
    """Assert that the result has the same rows and columns as the input, apart from ``added_columns``."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    expected, actual = (
        sorted(map(repr, df.drop(*added_columns).collect()))
        for df in (input_df, result_df)
    )
    assert actual == expected


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def write_corpus(folder, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
