"""Test the factorisation machine and FTRL against reference implementations, and both classifiers on synthetic text."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from pytest import approx

from herdstats.llm import training
from herdstats.llm.quality_classifier import (
    BYTE_KINDS,
    OTHER_SLOTS,
    QualityModel,
    margins,
    score_quality,
    train_quality,
)
from herdstats.llm.text import LOWER_ALPHANUMERIC, WHITE_SPACE, Chunk
from herdstats.llm.toxicity import (
    PAIR_SLOTS,
    WORD_SLOTS,
    Ftrl,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import make_dataframe

LABELS = "doc_id bigint, label int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 4))
    values = rng.normal(size=9)
    expected = [
        sum(parameters[i, 0] * values[i] for i in indices)
        + sum(
            parameters[i, 1:] @ parameters[j, 1:] * values[i] * values[j]
            for i, j in combinations(indices, 2)
        )
        for indices in (range(1), range(1, 9))
    ]
    assert margins(parameters * values[:, None], np.array([0, 1, 9]))[0] == approx(
        expected
    )


def test_quality_scores_match_pairwise_reference(spark):
    num_slots = 64
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), VERY_LONG_TEXT]
    model = QualityModel(
        np.random.default_rng(0).normal(0, 0.2, (num_slots + OTHER_SLOTS, 4)),
        ["source"],
    )
    docs = documents(spark, texts)
    source_hash = docs.select(xxhash64(lit(0), "source")).first()[0]

    def reference_score(text: bytes) -> float:
        words = text.split()
        word_count = max(len(words), 1)
        trigrams = list(zip(words, words[1:], words[2:]))
        slot_by_word = {
            word: int(Chunk.of([word]).words(WHITE_SPACE).hashes[0]) % num_slots
            for word in set(words)
        }
        x = {
            slot: (count / word_count) ** 0.5
            for slot, count in Counter(map(slot_by_word.get, words)).items()
        }
        size_features = [
            1,
            not words,
            math.log1p(len(words)) / 5 - 1,
            math.log1p(sum(map(len, words)) / word_count) - 2,
        ]
        length_features = [
            sum(len(word) == 1 for word in words),
            sum(len(word) > 20 for word in words),
        ]
        repetition_features = [
            len(x) - word_count / 2,
            len(trigrams) - len(set(trigrams)),
            sum(a == b for a, b, _ in trigrams),
        ]
        byte_features = [
            2 * (sum(map(text.count, kind.encode())) / (len(text) + 1)) ** 0.5
            for kind in BYTE_KINDS
        ]
        statistics = [
            *size_features,
            *(value / word_count for value in length_features + repetition_features),
            *byte_features,
        ]
        x |= dict(enumerate(statistics, num_slots))
        x[
            num_slots + len(statistics) + source_hash % (OTHER_SLOTS - len(statistics))
        ] = 1
        rows = [model.parameters[slot] * value for slot, value in x.items()]
        return training.logistic(
            sum(row[0] for row in rows)
            + sum(a[1:] @ b[1:] for a, b in combinations(rows, 2))
        )

    expected = {
        doc_id: reference_score((text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(score_quality(docs, model), "score") == approx(
        expected, abs=1e-6
    )


def test_factorisation_machine_learns_word_metadata_interaction(spark):
    # The label is positive when word and source agree, which no linear model can express.
    docs = documents(spark, ["left", "right"] * 400).withColumn(
        "source", col("doc_id") % 4 < 2
    )
    labels = {doc_id: int(doc_id % 4 in (0, 3)) for doc_id in range(800)}
    model = train_quality(
        docs,
        make_dataframe(spark, LABELS, list(labels.items())[:600]),
        ["source"],
        hash_bits=8,
    )
    scores = collect_by_id(score_quality(docs, model), "score")
    assert all((scores[doc_id] > 0.5) == labels[doc_id] for doc_id in range(600, 800))


def test_ftrl_matches_per_coordinate_reference():
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.8, l2=0.1)
    rng = np.random.default_rng(0)
    examples = [
        (rng.permutation(6)[:3].tolist(), rng.random(3).tolist()) for _ in range(60)
    ]
    labels = [float(0 in features) for features, _ in examples]
    z, n = [0.0] * 7, [0.0] * 7
    for (features, values), label in zip(examples, labels):
        x = dict(zip(features, values)) | {6: 1.0}
        w = {
            i: (
                0
                if abs(z[i]) <= 0.8
                else (math.copysign(0.8, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            )
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            z[i] += (
                error * x[i]
                - (math.sqrt(n[i] + (error * x[i]) ** 2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += (error * x[i]) ** 2
    state = np.zeros((2, 7))
    ftrl.learn(
        state, pa.table([*zip(*examples), labels], ["features", "values", "label"]), 0
    )
    np.testing.assert_allclose(state, [z, n])


def test_toxicity_model_learns_words_and_word_order(spark, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_SHARD", 200)
    phrases = ["GRUMPKIN!", "you {} turnip", "turnip {} you", "turnip", "you"]
    texts = [
        f"{generate_text(i, 40)} {phrases[i % 5].format(f'x{i}')} {generate_text(-i - 999, 40)}"
        for i in range(800)
    ]
    docs = documents(
        spark, [*texts, VERY_LONG_TEXT, f"{VERY_LONG_TEXT} grumpkin, you old turnip"]
    )
    model = train_toxicity(
        docs,
        make_dataframe(
            spark, LABELS, [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(600)]
        ),
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert all((scores[doc_id] > 0.5) == (doc_id % 5 < 2) for doc_id in range(600, 800))
    assert scores[801] > scores[800] < 0.5
    assert len(model.weights) < 100 and model.weights.all()


def test_learns_rare_toxic_word_among_many_frequent_neutral_features(spark):
    neutral_text = " ".join(map(str, range(260_000)))
    # "grumpkin" is a made-up insult.
    docs = documents(spark, [*[neutral_text] * 6, *["turnip", "grumpkin"] * 2])
    model = train_toxicity(
        docs,
        make_dataframe(spark, LABELS, [(doc_id, doc_id % 2) for doc_id in range(10)]),
    )
    scores = collect_by_id(score_toxicity(docs.filter("doc_id >= 6"), model), "score")
    assert scores[7] > 0.5 > scores[6]


def test_toxicity_score_increases_with_toxic_word_frequency(spark):
    # A made-up insult.
    model = ToxicityModel(np.array([word_slot("oaf")]), np.array([2.0]), -3.0)
    insult_and_word_counts = [
        (0, 400),
        (1, 400),
        (4, 400),
        (40, 4_360),
        (1, 1_720),
        (100, 175_960),
    ]
    docs = documents(
        spark,
        [
            "oaf " * n_insults + "so " * (n_words - n_insults)
            for n_insults, n_words in insult_and_word_counts
        ],
    )
    expected = dict(enumerate(training.logistic(np.array([-3, -1, 1, 1, -2, -2]))))
    assert collect_by_id(score_toxicity(docs, model), "score") == approx(expected)


def split(text: str):
    return Chunk.of([text.encode()]).words(LOWER_ALPHANUMERIC)


def word_slot(word: str) -> int:
    return int(split(word).hashes[0]) % WORD_SLOTS


def test_toxicity_scores_match_reference(spark):
    def compute_frequencies(text: str) -> dict[int, float]:
        words = re.findall("[a-z0-9]+", text.lower())
        slots = [*map(word_slot, words)]
        slots += [
            int(stem) % WORD_SLOTS
            for word in words
            for size in (5, 7)
            for stem in split(word).stems(size)[0]
        ]
        for gap in (1, 2, 3):
            pairs = (
                split(" ".join([a, *"x" * (gap - 1), b])).windows((0, gap))[0]
                for a, b in zip(words, words[gap:])
            )
            slots += [WORD_SLOTS + int(pair[0]) % PAIR_SLOTS for pair in pairs]
        return {
            slot: count * 440 / (len(words) + 40)
            for slot, count in Counter(slots).items()
        }

    # Synthetic toxic and non-toxic phrases.
    suffixes = ["Grumpkins!", "you old turnip", "kindly", "turnip, you"]
    texts = [f"{generate_text(i, 5 + i % 9)} {suffixes[i % 4]}" for i in range(40)]
    docs = documents(spark, texts)
    labels = make_dataframe(spark, LABELS, [(i, int(i % 4 < 2)) for i in range(30)])
    sample = training.sample_labelled_docs(docs, labels, 100).orderBy("rank").collect()
    examples = [(compute_frequencies(row.text), row.label) for row in sample]
    clean_counts, toxic_counts = (
        Counter(slot for slots, label in examples if label == target for slot in slots)
        for target in (0, 1)
    )
    toxic_prior = (sum(row.label for row in sample) + 1) / 32
    z = Counter()
    n = Counter()

    def scale_features(frequencies: dict[int, float]) -> dict:
        repeated_slots = (
            slot for slot in frequencies if toxic_counts[slot] + clean_counts[slot] > 1
        )
        ratios = {
            slot: (toxic_counts[slot] / toxic_prior + 2)
            / (clean_counts[slot] / (1 - toxic_prior) + 2)
            for slot in repeated_slots
        }
        scales = {
            slot: (math.log(ratio) / 3) ** 2 * (1 if slot < WORD_SLOTS else 0.4)
            for slot, ratio in ratios.items()
        }
        return {
            slot: scale * frequencies[slot] ** 0.5 for slot, scale in scales.items()
        } | {"intercept": 1}

    def compute_weight(slot, epochs: int) -> float:
        return -math.copysign(max(abs(z[slot]) - 0.1 * epochs, 0), z[slot]) / (
            (1 + n[slot] ** 0.5) / 3 + 0.001 * epochs
        )

    def reference_score(x: dict, epochs: int) -> float:
        return 1 / (
            1 + math.exp(-sum(compute_weight(slot, epochs) * x[slot] for slot in x))
        )

    for epoch in (1, 2):
        for frequencies, label in (
            examples[i] for i in np.random.default_rng(epoch - 1).permutation(30)
        ):
            error = reference_score(x := scale_features(frequencies), epoch) - label
            for slot, gradient in ((slot, error * x[slot]) for slot in x):
                z[slot] += gradient - (
                    math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot])
                ) / 3 * compute_weight(slot, epoch)
                n[slot] += gradient**2
    expected = {
        doc_id: reference_score(scale_features(compute_frequencies(text)), 2)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(
        score_toxicity(docs, train_toxicity(docs, labels, epochs=2)), "score"
    ) == approx(expected, abs=1e-5)


def test_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs = documents(spark, map(str, range(50)))
    invalid_labels = [(0, None), (1, 7), (2, 0), (2, 1), (None, 1), (99, 1)]
    labels = make_dataframe(
        spark,
        LABELS,
        [*invalid_labels, (3, 1), (3, None), *((doc_id, 1) for doc_id in range(3, 50))],
    )
    full_sample = (
        training.sample_labelled_docs(docs.union(docs), labels, 100)
        .orderBy("rank")
        .collect()
    )
    assert sorted(int(row.text) for row in full_sample) == list(range(3, 50))
    assert (
        training.sample_labelled_docs(docs.repartition(3), labels, 10)
        .orderBy("rank")
        .collect()
        == full_sample[:10]
    )


@pytest.mark.parametrize(
    "train, score", [(train_quality, score_quality), (train_toxicity, score_toxicity)]
)
def test_handles_edge_case_rows_and_empty_labels(spark, train, score):
    docs = make_edge_case_documents(spark)
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("label"))
    scored_df = score(docs, train(docs, labels))
    assert_passed_through(scored_df, docs, ["score"])
    scores = collect_by_id(scored_df, "score")
    assert (
        scores[0] == scores[1]
        and scores[10] == scores[11]
        and all(0 <= value <= 1 for value in scores.values())
    )
    untrained_scores = collect_by_id(score(docs, train(docs, labels.limit(0))), "score")
    assert list(untrained_scores.values()) == approx([0.5] * len(scores), abs=0.05)
