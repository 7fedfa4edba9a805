"""Test Kneser-Ney, prediction by partial matching (PPM) and the unigram baseline against textbook definitions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from herdstats.llm import ngrams, unigrams
from herdstats.llm.kneser_ney import (
    ALPHABET,
    HashArrays,
    count_character_ngrams,
    train_kneser_ney,
)
from herdstats.llm.partial_matching import (
    score_partial_matching,
    train_partial_matching,
)
from herdstats.llm.unigrams import score_unigrams
from herdstats.operators import distribution
from tests.llm.support import (
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
)

TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(8)),
    "Abracadabra",
    "",
    None,
    "né né",
]
SCORING_TEXTS = [*TRAINING_TEXTS, generate_text(99, 30), "zebra cadabra w1", "?"]
END_SYMBOL = -1


@pytest.fixture(params=["broadcast", "joined"])
def either_plan(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(ngrams, "BLOCK_BYTES", 500)


def padded_ngrams(symbols: list[int], order: int) -> list[tuple]:
    padded = [END_SYMBOL] * (order - 1) + symbols + [END_SYMBOL]
    return [tuple(padded[start : start + order]) for start in range(len(symbols) + 1)]


def continuation_counts(texts: list[list[int]], order: int) -> dict[tuple, Counter]:
    """Count the symbols after each context. A shorter context counts a symbol only when it is new to the longer one."""
    context_counts = defaultdict(Counter)
    for *context, symbol in (
        ngram for text in texts for ngram in padded_ngrams(text, order)
    ):
        for start in range(order):
            context_counts[tuple(context[start:])][symbol] += 1
            if context_counts[tuple(context[start:])][symbol] > 1:
                break
    return dict(context_counts)


def kneser_ney(context_counts: dict[tuple, Counter], order: int, alphabet_size: int):
    discounts = {}
    for size in range(order):
        n = Counter(
            count
            for context in context_counts
            if len(context) == size
            for count in context_counts[context].values()
        )
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1]
                else 0
            )
            discounts[size, k] = estimate if 0 < estimate < k else k / 2

    def probability(context: tuple, symbol: int) -> float:
        lower_order_prob = (
            probability(context[1:], symbol) if context else 1 / alphabet_size
        )
        if context not in context_counts:
            return lower_order_prob
        symbol_discounts = {
            s: discounts[len(context), min(count, 3)]
            for s, count in context_counts[context].items()
        }
        return (
            context_counts[context][symbol]
            - symbol_discounts.get(symbol, 0)
            + sum(symbol_discounts.values()) * lower_order_prob
        ) / context_counts[context].total()

    return probability


def ppm_probability(
    context_counts: dict[tuple, Counter], context: tuple, symbol: int
) -> float:
    probability, excluded = 1.0, set()
    for counts in filter(
        None, (context_counts.get(context[start:]) for start in range(len(context) + 1))
    ):
        total = sum(count for s, count in counts.items() if s not in excluded) + len(
            counts
        )
        if symbol in counts:
            return probability * counts[symbol] / total
        probability *= len(counts) / total
        excluded |= set(counts)
    return probability / (257 - len(excluded))


def test_kneser_ney_code_lengths_match_reference_for_each_model(spark, either_plan):
    def to_symbols(text: str | None) -> list[int]:
        return list(map(ord, (text or "").lower()))

    model = train_kneser_ney(
        count_character_ngrams(documents(spark, TRAINING_TEXTS), 3, col("doc_id") % 2),
        3,
    )
    actual = collect_by_id(
        model.with_code_lengths(documents(spark, SCORING_TEXTS), "code", compared=2),
        "code.bits",
    )
    for group in (0, 1):
        probability = kneser_ney(
            continuation_counts(list(map(to_symbols, TRAINING_TEXTS[group::2])), 3),
            3,
            ALPHABET,
        )
        expected = [
            -sum(
                math.log2(probability(ngram[:-1], ngram[-1]))
                for ngram in padded_ngrams(to_symbols(text), 3)
            )
            for text in SCORING_TEXTS
        ]
        assert [
            actual[doc_id][group] for doc_id in range(len(SCORING_TEXTS))
        ] == approx(expected, rel=1e-6)


def test_ppm_scores_match_reference(spark, either_plan):
    def to_symbols(text: str | None) -> list[int]:
        return list((text or "").encode().lower())

    context_counts = continuation_counts(list(map(to_symbols, TRAINING_TEXTS)), 5)
    expected = [
        sum(
            math.log10(ppm_probability(context_counts, ngram[:-1], ngram[-1]))
            for ngram in padded_ngrams(to_symbols(text), 5)
        )
        for text in SCORING_TEXTS
    ]
    scored_df = score_partial_matching(
        documents(spark, SCORING_TEXTS),
        train_partial_matching(documents(spark, TRAINING_TEXTS)),
    )
    assert collect_by_id(scored_df, "score") == approx(dict(enumerate(expected)))


def test_ppm_and_kneser_ney_probabilities_sum_to_one(spark):
    docs = documents(spark, TRAINING_TEXTS)
    model = train_partial_matching(docs, 2)
    byte_model = model.load(model.packing, model.entries.toArrow())
    char_model = HashArrays(
        train_kneser_ney(count_character_ngrams(docs, 3, lit(0)), 3).entries.toArrow()
    )
    for context in (b" w", b"ra", b"zw", b"zz"):
        symbols = np.array(
            [
                [context[0] + 1, context[1] + 1, next_symbol]
                for next_symbol in range(257)
            ]
        ).ravel()
        keys = model.packing.keys(symbols, np.array([0, len(symbols)]))[2::3]
        assert next(byte_model.probabilities(keys, [0])).sum() == approx(1, rel=1e-6)
        trigrams = np.array(
            np.broadcast_arrays(np.arange(ALPHABET), context[1] + 1, context[0] + 1),
            np.uint32,
        )
        assert next(char_model.probabilities(trigrams, [0])).sum() == approx(
            1, rel=1e-6
        )


def test_ppm_scores_edge_case_rows_and_is_uniform_when_untrained(spark, either_plan):
    docs = make_edge_case_documents(spark)
    scored_df = score_partial_matching(docs, train_partial_matching(docs))
    assert_passed_through(scored_df, docs, ["score", "bits_per_byte"])
    scores = collect_by_id(scored_df, "score")
    assert scores[0] == scores[1] and all(
        -math.inf < score < 0 for score in scores.values()
    )
    untrained_df = score_partial_matching(docs, train_partial_matching(docs.limit(0)))
    assert list(collect_by_id(untrained_df, "bits_per_byte").values()) == approx(
        [math.log2(257)] * len(scores)
    )


@pytest.mark.parametrize("frequent", [1, 2, 100])
def test_unigram_baseline_matches_hand_computed_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(unigrams, "FREQUENT_TOKENS", frequent)
    scored_df = score_unigrams(
        documents(spark, ["A b b new", None]), documents(spark, ["a a A", "b"])
    )
    # Six training tokens of three types: "a" three times, "b" once and the end-of-text token twice.
    assert collect_by_id(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == {
        0: (5, 4, 6, approx(math.log10(0.4 * 0.2 * 0.2 * 0.1 * 0.3))),
        1: (1, 1, 6, approx(math.log10(0.3))),
    }


def test_unigram_baseline_preserves_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    added_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    assert_passed_through(score_unigrams(docs, docs), docs.drop("text"), added_columns)
