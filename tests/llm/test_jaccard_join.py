"""Test the n-gram Jaccard join against a brute-force pairwise comparison."""

import random

import pytest

from herdstats.llm import jaccard_join, shingles
from herdstats.llm.jaccard_join import similar_pairs, similarity_components
from herdstats.operators import distribution
from tests.llm.brute_force import jaccard_pairs, connected_components, ngram_set
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_dataframe, rows


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, vocabulary: int = 10**6
) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str]:
    """Build near-threshold clusters with and without their original, an edit chain, excerpts and exact duplicates."""
    rng = random.Random(0)
    texts = [generate_text(seed, 60) for seed in range(10)]
    texts += [
        generate_text(20, 100),
        *(
            apply_random_edits(generate_text(20, 100), rng.randrange(4), rng)
            for _ in range(40)
        ),
    ]
    texts += [
        apply_random_edits(generate_text(21, 90), rng.randint(1, 3), rng, vocabulary=2)
        for _ in range(120)
    ]
    texts.append(generate_text(22, 70))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [generate_text(23, word_count) for word_count in range(5, 300, 9)]
    texts += [*texts[::17], generate_text(0, 60).upper().replace(" ", "\n")]
    rng.shuffle(texts)
    return texts


def expected_components(
    texts: dict[int, str | None], percent: int, size: int
) -> dict[int, tuple[int, int]]:
    ngram_sets = {doc_id: ngram_set(text, size) for doc_id, text in texts.items()}
    component_ids = connected_components(ngram_sets, jaccard_pairs(ngram_sets, percent))
    return {
        doc_id: (len(ngram_sets[doc_id]), component_ids[doc_id])
        for doc_id in ngram_sets
    }


@pytest.mark.parametrize(
    "percent, size, tight", [(85, 4, False), (85, 4, True), (60, 2, False)]
)
def test_components_match_brute_force(spark, monkeypatch, percent, size, tight):
    if tight:
        # Force many tiles, coarse bitmaps that prune little, several candidate rounds, hot n-grams and no broadcast.
        for name, value in {
            "SLICE_WORDS": 30,
            "BITS_PER_NGRAM": 0.1,
            "FIRST_PARTNERS": 1,
        }.items():
            monkeypatch.setattr(jaccard_join, name, value)
        monkeypatch.setattr(shingles, "HOT_SAMPLE_ONE_IN", 2)
        monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_corpus()
    actual = collect_by_id(
        similarity_components(documents(spark, texts), percent / 100, size),
        "n_shingles",
        "component_id",
    )
    assert actual == expected_components(dict(enumerate(texts)), percent, size)


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_WORDS", 200)
    texts = make_near_duplicate_corpus()
    pairs_df, members_df = similar_pairs(documents(spark, texts), 0.85, 4)
    assert collect_by_id(members_df, "representative") == {
        doc_id: texts.index(text) for doc_id, text in enumerate(texts)
    }
    assert rows(pairs_df) == rows(
        jaccard_pairs({texts.index(text): ngram_set(text, 4) for text in texts}, 85)
    )


def test_handles_threshold_ties_edge_case_rows_and_long_texts(spark):
    words = [f"u{i}" for i in range(24)]
    boundary_texts = [" ".join(words[:20]), " ".join(words[:23]), " ".join(words[4:])]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                "two words",
                "É",
                "é",
                VERY_LONG_TEXT,
                VERY_LONG_TEXT[9000:],
                *boundary_texts,
            ]
        )
    )
    input_rows = [*texts.items(), (4, "one"), (4, "a lesser text"), (None, "one"), ()]
    result_df = similarity_components(
        with_colliding_columns(make_dataframe(spark, SCHEMAS["documents"], input_rows)),
        0.85,
        4,
    )
    assert result_df.count() == len(texts)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == expected_components(texts, 85, 4)
