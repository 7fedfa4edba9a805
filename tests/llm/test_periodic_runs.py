"""Tests for suffix arrays and periodic runs, checked against naive suffix sorting and brute-force period search."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdstats.llm import periodic_runs as operator
from herdstats.llm.periodic_runs import find_periodic_runs, maximal_runs
from herdstats.llm.suffix_arrays import build_lcp_array, compute_suffix_ranks
from tests.llm.brute_force import collapsed, periodic_runs, words_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import explain_plan

phrases = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=6), st.integers(1, 6)
)
repetitive_tokens = st.lists(phrases, max_size=8).map(
    lambda parts: [token for phrase, n in parts for token in phrase * n]
)


def all_runs(tokens: list[int]) -> list[tuple]:
    return list(map(tuple, maximal_runs(np.array([*tokens, 0])).T.tolist()))


@given(repetitive_tokens)
@settings(deadline=None)
def test_suffix_and_lcp_arrays(tokens):
    tokens = [*tokens, 0]
    suffix_array = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    ranks = compute_suffix_ranks(np.array(tokens))
    assert np.argsort(ranks).tolist() == suffix_array
    expected_lcp = [
        len(os.path.commonprefix([tokens[a:], tokens[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(
        np.array(tokens), np.array(suffix_array), ranks
    ).tolist() == [0, *expected_lcp, 0]


@given(repetitive_tokens, st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_every_run_is_found_once_with_its_smallest_period(tokens, n_repeats):
    assert all_runs(tokens * n_repeats) == periodic_runs(tokens * n_repeats, 2, 2)


def test_finds_fibonacci_word_runs_with_small_batch_size(monkeypatch):
    monkeypatch.setattr(operator, "_TESTED_AT_ONCE", 100)
    previous, word = [1], [1, 2]
    while len(word) < 900:
        previous, word = word, word + previous
    assert all_runs(word) == periodic_runs(word, 2, 2)


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (2, 2)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length, min_repeats):
    nested = ("la " * 7 + "é\n") * 5
    texts = [
        *EDGE_CASE_TEXTS,
        nested,
        nested,
        "a A " * 4 + "A " * 6,
        "x x x",
        "x x x",
        generate_text(1, 30) + f" {generate_text(2, 40)}" * 4,
    ]
    actual = collect_by_id(
        find_periodic_runs(
            documents(spark, texts).coalesce(1), min_length, min_repeats
        ),
        "runs",
        "collapsed",
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        runs = periodic_runs(words, min_length, min_repeats)
        assert actual[doc_id] == (runs, collapsed(words, runs))


def test_very_long_runs_and_periods(spark):
    phrase = " ".join(f"w{i}" for i in range(60_000))
    docs = documents(spark, ["so " + "on " * 500_000, f"{phrase} " * 4])
    actual = collect_by_id(find_periodic_runs(docs), "runs", "collapsed")
    assert actual == {
        0: ([(1, 500_000, 1)], "so on"),
        1: ([(0, 240_000, 60_000)], phrase),
    }


def test_edge_case_rows_pass_through_without_shuffle(spark):
    docs = make_edge_case_documents(spark).withColumnRenamed("score", "runs")
    result = find_periodic_runs(docs)
    assert_passed_through(result, docs, ["runs", "collapsed"])
    assert "Exchange" not in explain_plan(result)
    assert find_periodic_runs(documents(spark, [])).collect() == []
    assert collect_by_id(
        find_periodic_runs(documents(spark, [None])), "runs", "collapsed"
    ) == {0: ([], "")}
