"""Test suffix automaton decontamination against a brute-force window search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdstats.llm import decontamination, suffix_automaton
from herdstats.llm.decontamination import (
    find_contamination,
    index_benchmark,
    remove_contamination,
)
from tests.llm.support import (
    SCHEMAS,
    VERY_LONG_TEXT,
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
)
from tests.support import make_dataframe

WORDS = st.lists(st.integers(0, 2), max_size=14)


def find_occurrences(
    items: list[list], window_sizes: list[int], text: list
) -> set[tuple[int, int, int]]:
    return {
        (start, start + size, item_id)
        for item_id, (words, size) in enumerate(zip(items, window_sizes))
        for item_start in range(len(words) - size + 1)
        for start in range(len(text))
        if size and text[start : start + size] == words[item_start : item_start + size]
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(WORDS, max_size=4), WORDS, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_windows(items, text, window):
    window_sizes = [min(window, len(item)) for item in items]
    automaton = suffix_automaton.SuffixAutomaton(
        suffix_automaton.build(items, window_sizes)
    )
    substrings = {
        (),
        *(
            tuple(item[a:b])
            for item in items
            for b in range(len(item) + 1)
            for a in range(b)
        ),
    }
    expected_lengths = [
        max(b - a for a in range(b + 1) if tuple(text[a:b]) in substrings)
        for b in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths
    actual = {
        (start, end, item_id)
        for start, end, mark in automaton.windows(text)
        for item_id in automaton.items(mark)
    }
    assert actual == find_occurrences(items, window_sizes, text)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 60])
def test_hits_and_item_ids_are_independent_of_shard_count(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    vocabulary = ["a", "b", "c", "é", "7", "long"]
    items = [
        ["solo"],
        [],
        *(rng.choices(vocabulary, k=rng.randint(3, 9)) for _ in range(12)),
    ]
    texts = [
        rng.choices([*vocabulary * 9, "solo", "other"], k=rng.randint(0, 40))
        for _ in range(150)
    ]
    docs = documents(
        spark,
        (rng.choice([" ", ", ", "\n_"]).join(text).replace("a", "A") for text in texts),
    )
    index = index_benchmark(
        make_dataframe(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items))),
        window=4,
    )
    for row in find_contamination(docs, index).collect():
        text = texts[row.doc_id]
        expected = find_occurrences(items, [min(4, len(item)) for item in items], text)
        hit_positions = sorted(
            {pos for start, end, _ in expected for pos in range(start, end)}
        )
        assert (row.n_words, row.n_hit) == (len(text), len(hit_positions))
        assert row.item_ids == sorted({str(item_id) for *_, item_id in expected})
        span_text = " ".join(row.text[span.start : span.end] for span in row.spans)
        assert re.findall(r"[^\W_]+", span_text.lower()) == [
            text[pos] for pos in hit_positions
        ]
    assert find_contamination(remove_contamination(docs, index, 1.0), index).filter(
        "n_hit = 0"
    ).count() == len(texts)


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    items = [(1, "one two three four five six"), (2, "red green blue")]
    index = index_benchmark(
        make_dataframe(spark, SCHEMAS["benchmark"], items), coverage=0.6
    )
    expected = {
        "Ünï, keep this: Two-three four FIVE. And this too": "Ünï, keep this: . And this too",
        "only one two three of them": "only one two three of them",
        "a b c red one two three four green d e f": "a b c  d e f",
        "so one two three four five six": None,
    }
    cleaned = collect_by_id(
        remove_contamination(documents(spark, expected), index), "text"
    )
    assert cleaned == {
        doc_id: text for doc_id, text in enumerate(expected.values()) if text
    }


def test_handles_edge_case_rows_and_benchmark_items(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(VERY_LONG_TEXT.split()[-30:])
    benchmark_df = make_dataframe(
        spark,
        SCHEMAS["benchmark"],
        [(1, suffix), (1, suffix), (None, "two words"), (2, None), (3, "?")],
    )
    result_df = find_contamination(docs, index_benchmark(benchmark_df))
    assert_passed_through(result_df, docs, ["n_words", "n_hit", "item_ids", "spans"])
    assert collect_by_id(result_df.filter("n_hit > 0"), "n_hit", "item_ids") == {
        5: (2, [""]),
        12: (30, ["1"]),
    }
    assert_passed_through(
        remove_contamination(docs, index_benchmark(benchmark_df.limit(0))), docs, []
    )
