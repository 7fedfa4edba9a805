"""Tests for Poisson resampling, checked against a reference implementation of the inverse CDF."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit, md5, when, xxhash64
from pytest import approx

from herdstats.llm import mixing
from herdstats.llm.mixing import mix_sources, repetition_rates
from herdstats.operators import distribution
from tests.llm.support import make_edge_case_documents, collect_by_id

WEIGHTS = {"hot": 2, "rare": 1, "single": 1, None: 1, "absent": 9}


@pytest.fixture(scope="module")
def docs(spark):
    row_id = col("id")
    source = (
        when(row_id < 1, "single")
        .when(row_id < 200, "rare")
        .when(row_id < 500, "unwanted")
    )
    source = source.when(row_id >= 1000, "hot").alias("source")
    return spark.range(5000).select(
        row_id.alias("doc_id"), lit("text").alias("text"), source
    )


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_copy_counts_match_poisson_quantile_of_row_hash(docs):
    rates = {"hot": 2000 / 4000, "rare": 1000 / 199, "single": 1000.0, None: 1000 / 500}
    hashed_rows = docs.select("doc_id", "source", xxhash64(lit(3), "doc_id")).collect()
    expected = {
        doc_id: poisson_quantile(rates[source], row_hash % 2**64 / 2**64)
        for doc_id, source, row_hash in hashed_rows
        if source in rates
    }
    mixed = mix_sources(docs, WEIGHTS, seed=3).collect()
    assert sorted((row.doc_id, row["copy"]) for row in mixed) == sorted(
        (doc_id, copy + 1)
        for doc_id, n_copies in expected.items()
        for copy in range(n_copies)
    )
    proportions = {
        source: n_rows / len(mixed)
        for source, n_rows in Counter(row.source for row in mixed).items()
    }
    assert proportions == approx(
        {"hot": 0.4, "rare": 0.2, "single": 0.2, None: 0.2}, abs=0.02
    )
    assert sum(row.source == "single" for row in mixed[:500]) == approx(100, abs=30)


def test_mixture_depends_on_seed_but_not_query_plan(docs, monkeypatch):
    baseline = mix_sources(docs, WEIGHTS).collect()
    assert mix_sources(docs, WEIGHTS, seed=1).collect() != baseline
    monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(mixing, "SALTED_SOURCES", 2)
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 64)
    assert mix_sources(docs.repartition(5), WEIGHTS).collect() == baseline


def test_repetition_rates_use_size_and_exponent(docs):
    size = when(col("source") == "hot", 4).when(col("source") == "single", 1000)
    rates = collect_by_id(
        repetition_rates(docs, exponent=0.5, epochs=2, size=size), "rate", key="source"
    )
    assert rates == approx(
        {"hot": 0.8 * 34 / 16, "single": 0.2 * 34, "rare": 0, "unwanted": 0, None: 0}
    )
    with pytest.raises(ValueError):
        repetition_rates(docs, {"hot": -1})


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(docs, epochs=20)
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    output_counts, input_counts = (
        Counter(
            df.withColumn("text", md5("text")).drop("copy", "shuffle_key").collect()
        )
        for df in (mixed, docs)
    )
    assert set(output_counts) == set(input_counts)
    assert all(output_counts[row] % input_counts[row] == 0 for row in input_counts)
    assert mix_sources(docs, {"absent": 1}).count() == 0


def test_copies_of_duplicate_rows_are_adjacent(spark):
    mixed = (
        mix_sources(make_edge_case_documents(spark), epochs=20)
        .select("doc_id", "copy")
        .collect()
    )
    positions = [i for i, row in enumerate(mixed) if row.doc_id == 100]
    assert positions and all(mixed[i] == mixed[i + 1] for i in positions[::2])
