"""Tests for near-duplicate classes, checked against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from herdstats.llm import near_duplicates, shingles
from herdstats.llm.near_duplicates import (
    drop_near_duplicates,
    duplicate_classes,
    weighted_samples,
)
from herdstats.operators import distribution
from herdstats.operators.components import connected_components
from tests.llm.support import (
    SCHEMAS,
    VERY_LONG_TEXT,
    assert_passed_through,
    make_edge_case_documents,
    collect_by_id,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_dataframe


def least_reachable(n_nodes: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return dict(enumerate(roots))


def pairwise_similarities(texts: list[str]) -> dict[tuple[int, int], float]:
    term_freqs = {
        text: Counter(zip(*(text.split()[i:] for i in range(5)))) for text in texts
    }
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(term_freqs)) / (1 + freq)))
        for shingle, freq in doc_freqs.items()
    }
    vectors = [
        Counter(
            {key: (1 + math.log(tf)) * idf[key] for key, tf in term_freqs[text].items()}
        )
        for text in texts
    ]
    return {
        (a, b): (vectors[a] & vectors[b]).total() / (vectors[a] | vectors[b]).total()
        for a, b in combinations(range(len(texts)), 2)
    }


@pytest.fixture(scope="module")
def family() -> list[str]:
    """Generate near-duplicates by repeatedly copying and lightly editing texts that share a boilerplate passage."""
    rng = random.Random(0)
    boilerplate = generate_text(500, 25)
    texts = [
        f"{generate_text(seed, 110)} {boilerplate} {generate_text(seed, 12)}"
        for seed in range(8)
    ]
    for copy in range(130):
        words = rng.choice(texts[2:]).split()
        for edit in range(rng.choice((0, 1, 1, 2, 3, 4))):
            words[rng.randrange(len(words))] = f"edit{copy}x{edit}"
        texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    weights_a, weights_b = np.random.default_rng(0).uniform(0.2, 9, (2, 40))
    features = np.concatenate([np.arange(40), np.arange(10, 50), np.arange(40)])
    samples = weighted_samples(
        features,
        np.concatenate([weights_a, weights_b, 2 * weights_a]),
        np.arange(0, 121, 40),
        3000,
    )
    overlap = np.minimum(weights_a[10:], weights_b[:30]).sum()
    collision_rates = (samples[1:] == samples[0]).mean(axis=1)
    assert collision_rates == pytest.approx(
        [overlap / (weights_a.sum() + weights_b.sum() - overlap), 0.5], abs=0.03
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_duplicate_classes_match_brute_force(spark, monkeypatch, family, cramped):
    if cramped:
        monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 700)
        monkeypatch.setattr(shingles, "BUCKETS_PER_TASK", 40)
        monkeypatch.setattr(shingles, "HOT_SAMPLE_ONE_IN", 2)
    scores = pairwise_similarities(family)
    assert (
        sum(0.75 < score < 0.8 for score in scores.values())
        > 20
        < sum(0.8 < score < 0.85 for score in scores.values())
    )
    expected = least_reachable(
        len(family), [pair for pair, score in scores.items() if score >= 0.8]
    )
    assert (
        collect_by_id(duplicate_classes(documents(spark, family)), "class_id")
        == expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (66, 67),
        (67, 66),
    ]
    actual = collect_by_id(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges)),
        "root",
        key="node",
    )
    assert actual == {
        node: root for node, root in least_reachable(100, edges).items() if node != root
    }


def test_deduplication_handles_edge_case_rows(spark):
    extra_rows = [
        (20, ""),
        (21, None),
        (22, "two, words"),
        (23, "!?"),
        (-24, f"{VERY_LONG_TEXT} more"),
        (25, "one two"),
    ]
    docs = make_edge_case_documents(spark).union(
        with_colliding_columns(make_dataframe(spark, SCHEMAS["documents"], extra_rows))
    )
    classes = duplicate_classes(docs)
    assert_passed_through(classes, docs, ["class_id"])
    assert collect_by_id(classes.filter("NOT class_id <=> doc_id"), "class_id") == {
        11: 10,
        12: -24,
        20: 1,
        22: 5,
    }
    retained_ids = Counter(
        row.doc_id for row in drop_near_duplicates(docs).select("doc_id").collect()
    )
    assert retained_ids == Counter([*range(11), 100, None, None, 21, 23, -24, 25])
