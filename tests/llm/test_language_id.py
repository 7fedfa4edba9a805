"""Test language identification and rejection on synthetic languages."""

import random

import numpy as np
import pytest

from herdstats.llm.kneser_ney import ALPHABET
from herdstats.llm.language_id import (
    INVERSE_TEMPERATURES,
    identify_languages,
    train_language_id,
)
from tests.llm.support import (
    SCHEMAS,
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
)
from tests.llm.test_language_models import (
    padded_ngrams,
    continuation_counts,
    kneser_ney,
)
from tests.support import make_dataframe

SYLLABLES = {"aa": "ka ki to no mi", "bb": "ak ik ot on im", "cc": "漢 字 語 文 中"}


def generate_language_text(syllables: str, seed: int, word_count: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_language_text(syllables, seed), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    return train_language_id(
        make_dataframe(
            spark, SCHEMAS["documents"], [*rows, (0, "unlabelled"), (0, "123", "dd")]
        )
    )


def test_identifies_unseen_texts_with_high_confidence(spark, identifier):
    docs = documents(
        spark,
        [
            generate_language_text(syllables, 99).upper()
            for syllables in SYLLABLES.values()
        ],
        lang="wrong",
    )
    predictions = collect_by_id(
        identify_languages(docs, identifier), "lang_pred", "accepted", "score"
    )
    assert identifier.languages == list(SYLLABLES)
    assert predictions == {
        doc_id: (lang, True, pytest.approx(1, abs=0.05))
        for doc_id, lang in enumerate(SYLLABLES)
    }


def test_scores_full_text_and_rejects_unknown_or_mixed_languages(spark, identifier):
    mixed_text = f"{generate_language_text(SYLLABLES['aa'], 1, 2000)} {generate_language_text(SYLLABLES['bb'], 1, 3000)}"
    docs = documents(
        spark,
        [mixed_text, generate_language_text("zu ре λο", 1), None, "", "12 + 3 🙂"],
    )
    predictions = collect_by_id(
        identify_languages(docs, identifier), "lang_pred", "accepted", "score"
    )
    assert predictions[0][:2] == ("bb", False)
    assert predictions[1][0] in SYLLABLES and not predictions[1][1]
    assert predictions[2] == predictions[3] == predictions[4] == ("und", False, 0)


def test_ties_are_broken_alphabetically(spark):
    tied_identifier = train_language_id(
        documents(spark, ["same text"], "zz").union(
            documents(spark, ["same text"], "yy")
        )
    )
    predictions = collect_by_id(
        identify_languages(documents(spark, ["same"]), tied_identifier),
        "lang_pred",
        "score",
    )
    assert predictions == {0: ("yy", pytest.approx(0.5))}


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs = make_edge_case_documents(spark)
    added_columns = ["lang_pred", "cross_entropy", "score", "accepted"]
    assert_passed_through(
        identify_languages(docs, train_language_id(docs)), docs, added_columns
    )
    untrained_df = identify_languages(docs, train_language_id(docs.limit(0)))
    assert set(collect_by_id(untrained_df, "lang_pred", "score").values()) == {
        ("und", 0)
    }


def test_distinguishes_1001_languages_with_distinct_scripts(spark):
    # Synthetic scripts of five characters each, at evenly spaced code points from the CJK ideographs upwards.
    scripts = {
        f"l{i:04}": " ".join(chr(0x20000 + 128 * i + offset) for offset in range(5))
        + " a"
        for i in range(999)
    }
    scripts |= {
        "zh": "一 丁 七 万 丈",
        "ko": " ".join(chr(ord(char) + 12 * 2039) for char in "一丁七万丈"),
    }
    rows = [
        (doc_id, generate_language_text(script, 0, 8), lang)
        for doc_id, (lang, script) in enumerate(scripts.items())
    ]
    identifier = train_language_id(make_dataframe(spark, SCHEMAS["documents"], rows))
    test_languages = ["zh", "ko", "l0000", "l0512", "l0998"]
    result_df = identify_languages(
        documents(
            spark, [generate_language_text(scripts[lang], 9) for lang in test_languages]
        ),
        identifier,
    )
    assert len(identifier.languages) == 1001 and collect_by_id(
        result_df, "lang_pred"
    ) == dict(enumerate(test_languages))


def test_confidence_and_rejection_are_calibrated_on_held_out_texts(spark):
    dialects = {"aa": "ka ki to no mi", "ab": "ka ki to no mu"}
    rows = [
        (seed, generate_language_text(dialects[lang], f"{lang}{seed}", 3), lang)
        for lang in dialects
        for seed in range(25)
    ]
    labelled_df = make_dataframe(spark, SCHEMAS["documents"], rows)
    fold_by_text = dict(
        labelled_df.selectExpr("text", "pmod(xxhash64(text), 2)").collect()
    )

    def train_scorer(train_rows: list[tuple]):
        language_counts = (
            continuation_counts(
                [list(map(ord, row[1])) for row in train_rows if row[2] == lang], 4
            )
            for lang in dialects
        )
        models = [kneser_ney(counts, 4, ALPHABET) for counts in language_counts]
        return lambda text: -np.log2(
            [
                [
                    p(ngram[:-1], ngram[-1])
                    for ngram in padded_ngrams([*map(ord, text)], 4)
                ]
                for p in models
            ]
        ).sum(1)

    def compute_confidences(
        bits: np.ndarray, text: str, inverse_temperature: float
    ) -> np.ndarray:
        odds = np.exp(
            -inverse_temperature * (bits - bits.min()) / (len(text) + 1) ** 0.5
        )
        return odds / odds.sum()

    fold_scorers = [
        train_scorer([row for row in rows if fold_by_text[row[1]] != fold])
        for fold in (0, 1)
    ]
    held_out = [
        (fold_scorers[fold_by_text[text]](text), text, list(dialects).index(lang))
        for _, text, lang in rows
    ]
    best_inverse_temperature = max(
        INVERSE_TEMPERATURES,
        key=lambda beta: sum(
            np.log(compute_confidences(b, text, beta)[label])
            for b, text, label in held_out
        ),
    )
    entropy_thresholds = [
        np.quantile(
            [
                b[label] / (len(text) + 1)
                for b, text, label in held_out
                if label == target
            ],
            0.7,
        )
        for target in (0, 1)
    ]

    texts = [
        generate_language_text(dialects[lang], seed, 3)
        for lang in dialects
        for seed in range(15)
    ]
    final_scorer = train_scorer(rows)
    identifier = train_language_id(labelled_df, acceptance=0.7)
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), identifier, 0.6),
        "score",
        "accepted",
    )
    assert (
        identifier.sharpness == best_inverse_temperature
        and identifier.limits == pytest.approx(entropy_thresholds, abs=1e-3)
    )
    for doc_id, (text, bits) in enumerate(zip(texts, map(final_scorer, texts))):
        score = compute_confidences(bits, text, best_inverse_temperature).max()
        is_within_threshold = (
            bits.min() / (len(text) + 1) <= entropy_thresholds[bits.argmin()]
        )
        assert predictions[doc_id] == (
            pytest.approx(score),
            score >= 0.6 and is_within_threshold,
        )
    assert {accepted for _, accepted in predictions.values()} == {True, False}
