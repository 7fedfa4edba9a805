"""Tests for quality rule counts against hand-computed values, and for perplexity bands on text with known defects."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from herdstats.llm.quality_rules import (
    apply_quality_rules,
    with_rule_counts,
    fit_perplexity_bands,
    evaluate_corpus_quality,
)
from tests.llm.support import (
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, explain_plan

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_sentences(seed: int, n_words: int, n_successors: int) -> str:
    """Generate text from a Markov chain over a 100-word vocabulary with `n_successors` successors per word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(n_words):
        word_ids.append((7 * word_ids[-1] + rng.randrange(n_successors)) % 100)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def fitted(spark):
    def make_corpus(seeds: range):
        strict, loose = (
            [generate_sentences(seed, 300, n_successors) for seed in seeds]
            for n_successors in (6, 40)
        )
        return documents(spark, strict, "strict").union(
            documents(spark, loose, "loose")
        )

    return fit_perplexity_bands(
        make_corpus(range(60, 90)), reference=make_corpus(range(60))
    )


def test_rule_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "é🙂\u00a0x <a>|": (2, 8, 3, 0, 0),
        "a\n\n \n\na\nA\na": (4, 4, 0, 2, 0),
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 y 1 2 3 4 5 6 7": (25, 25, 0, 0, 16),
        "1 2 3 4 5 6 7 8": (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
    }
    assert collect_by_id(with_rule_counts(documents(spark, expected)), *COUNTS) == dict(
        enumerate(expected.values())
    )


def test_base_rules_reject_text_just_past_thresholds(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return "a " * n_repeated + " ".join(map(str, range(n_unique)))

    docs = documents(
        spark, [make_text(0, 19), make_text(0, 20), make_text(9, 21), make_text(9, 20)]
    )
    assert collect_by_id(with_rule_counts(docs), "base_failed") == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_perplexity_bands_are_fitted_per_language(spark, fitted):
    texts = [
        generate_sentences(100, 300, 6),
        generate_sentences(100, 300, 40),
        generate_sentences(100, 10, 6),
    ]
    strict, loose, unknown = (
        apply_quality_rules(documents(spark, texts, lang), fitted)
        .orderBy("doc_id")
        .collect()
        for lang in ("strict", "loose", "unknown")
    )
    assert [row.kept for row in strict] == [True, False, False] and strict[
        1
    ].perplexity > strict[1].max_perplexity
    assert strict[0].perplexity == pytest.approx(6, rel=0.2)
    assert loose[1].kept and loose[1].min_perplexity > strict[0].max_perplexity
    assert [(row.kept, row.max_perplexity) for row in unknown] == [
        (True, None),
        (True, None),
        (False, None),
    ]


def test_markup_is_flagged_without_being_rejected(spark, fitted):
    texts = [
        " ".join(f"w{i}|" if i < n_symbols else f"w{i}" for i in range(100))
        for n_symbols in (30, 31)
    ]
    result = apply_quality_rules(documents(spark, texts, "unknown"), fitted)
    assert collect_by_id(result, "base_failed", "kept", "is_markup") == {
        0: (False, True, False),
        1: (False, True, True),
    }


def test_rejects_low_perplexity_text(spark):
    listing = " | ".join(f"item{i}" for i in random.Random(0).choices(range(16), k=300))
    docs = documents(
        spark, [listing, *(generate_sentences(seed, 300, 40) for seed in range(30))]
    )
    listing_row, *other_rows = (
        apply_quality_rules(docs, fit_perplexity_bands(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        not listing_row.base_failed
        and not listing_row.kept
        and listing_row.perplexity < listing_row.min_perplexity
    )
    assert all(row.kept for row in other_rows)


def test_rejects_out_of_vocabulary_words_mixed_with_common_words(spark):
    listing = " | ".join(f"item{i} of{i} kind{i}" for i in range(300))
    # Synthetic gibberish: keep the most frequent words in place and corrupt the rest.
    corrupted = " ".join(
        word if len(word) < 3 else f"{word}x{i}"
        for i, word in enumerate(generate_text(0, 1200).split())
    )
    clean_texts = [
        " ".join(word[:3] for word in generate_text(seed, 1200).split())
        for seed in range(30)
    ]
    docs = documents(spark, [listing, corrupted, *clean_texts])
    rows = (
        apply_quality_rules(docs, fit_perplexity_bands(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        not row.base_failed and not row.kept and row.perplexity > row.max_perplexity
        for row in rows[:2]
    )
    assert all(row.kept for row in rows[2:])


def generate_phrases(seed: int, n_words: int = 300) -> list[str]:
    """Generate tokens from a Markov chain over 5,000 equally likely words with four successors per word."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(5000)]
    for _ in range(n_words - 1):
        word_ids.append((37 * word_ids[-1] + 611 * rng.randrange(4)) % 5000)
    return [f"w{word_id}" for word_id in word_ids]


def test_rejects_only_shuffled_texts_with_large_vocabulary_and_duplicates(spark):
    clean = [generate_phrases(seed) for seed in range(400)]
    # Synthetic texts with their word order shuffled. One of them appears several times.
    shuffled = [
        random.Random(seed).sample(generate_phrases(seed), 300)
        for seed in (*range(400, 410), 400, 400)
    ]
    duplicates = [
        clean[0],
        clean[0],
        *(
            [word for i, word in enumerate(clean[1]) if i % 99 != gap]
            for gap in range(99)
        ),
    ]
    docs = documents(spark, map(" ".join, [*shuffled, *clean, *duplicates]))
    rows = (
        apply_quality_rules(docs, fit_perplexity_bands(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        not row.kept and row.perplexity > row.max_perplexity
        for row in rows[: len(shuffled)]
    )
    assert all(row.kept for row in rows[len(shuffled) :])


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_perplexities_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(
        "herdstats.operators.distribution.MAX_BROADCAST_ROWS", broadcast_rows
    )
    monkeypatch.setattr("herdstats.llm.ngrams.BLOCK_BYTES", 500)
    training = [
        *(generate_text(seed, 50) for seed in range(6)),
        generate_text(0, 50).upper(),
        generate_text(1, 40),
        "a b " * 9,
        "",
    ]

    def extract_windows(text: str) -> list[tuple]:
        words = [None] * 4 + text.lower().split() + [None]
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def count_continuations(ngrams: set[tuple]) -> list[Counter]:
        return [
            ngrams := Counter(ngram[-size:] for ngram in ngrams) for size in (3, 2, 1)
        ][::-1]

    training_windows = {window for text in training for window in extract_windows(text)}
    vocab_size = len(count_continuations(training_windows)[0])
    discounts = defaultdict(float)
    for size, counts in enumerate(count_continuations(training_windows), 1):
        n = Counter(counts.values())
        for count in (1, 2, 3):
            estimate = (
                n[count]
                and count
                - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            )
            discounts[size, count] = estimate if 0 < estimate < count else count / 2

    def compute_perplexity(text: str) -> float:
        doc_windows, bits = extract_windows(text), 0
        other_windows = (
            training_windows - set(doc_windows)
            if text in training
            else training_windows
        )
        for i, window in enumerate(doc_windows):
            probability = 1 / (vocab_size + 1)
            for size, counts in enumerate(
                count_continuations(other_windows | set(doc_windows[:i])), 1
            ):
                if successor_counts := [
                    count
                    for ngram, count in counts.items()
                    if ngram[:-1] == window[-size:-1]
                ]:
                    count, backoff_mass = counts[window[-size:]], sum(
                        discounts[size, min(c, 3)] for c in successor_counts
                    )
                    probability = (
                        count
                        - discounts[size, min(count, 3)]
                        + backoff_mass * probability
                    ) / sum(successor_counts)
            bits -= math.log2(probability)
        return 2 ** (bits / len(doc_windows))

    texts = [*training, generate_text(9, 50), "unseen words unseen words"]
    reference = documents(spark, training).union(
        documents(spark, [generate_text(9, 50), generate_text(0, 30)], "de")
    )
    actual = collect_by_id(
        apply_quality_rules(documents(spark, texts), fit_perplexity_bands(reference)),
        "perplexity",
    )
    assert actual == pytest.approx(dict(enumerate(map(compute_perplexity, texts))))


def test_quality_rules_handle_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = apply_quality_rules(docs, fit_perplexity_bands(docs))
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    assert_passed_through(
        result, docs, [*COUNTS, "base_failed", *perplexity_cols, "kept", "is_markup"]
    )
    kept_by_id = collect_by_id(result, "kept")
    assert None not in kept_by_id.values() and (
        kept_by_id[0],
        kept_by_id[1],
        kept_by_id[100],
    ) == (False, False, True)


def test_evaluate_corpus_quality_retains_only_result_checkpoint(spark, monkeypatch):
    texts = [generate_text(seed, 30) for seed in range(1100)]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 1001 AS lang")
    expected = (
        apply_quality_rules(docs, fit_perplexity_bands(docs)).drop("text").toArrow()
    )
    monkeypatch.setattr("herdstats.operators.distribution.MAX_BROADCAST_ROWS", 0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "herdstats")
    existing_paths = set(checkpoint_dir.iterdir())
    result = evaluate_corpus_quality(docs)
    assert len(
        set(checkpoint_dir.iterdir()) - existing_paths
    ) == 1 and "Python" not in explain_plan(result)
    assert_rows_equal(result, expected)
