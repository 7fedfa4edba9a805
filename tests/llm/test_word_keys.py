"""Tests for word n-gram keys and key lookups, checked against pure Python equivalents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from herdstats.llm.word_keys import (
    N_TAGS,
    Repeats,
    SortedKeys,
    ngram_keys,
    iter_texts_by_group,
)


def test_each_distinct_window_has_unique_key_and_consistent_tag():
    # Synthetic texts built from a few edge-case tokens, with mixed case and varied whitespace separators.
    rng = random.Random(0)
    vocab = ["a", "A", ".", "\0", "a\0", "é", "É", "Yearling", "yearlings", "x" * 70]
    separators = [" ", "\t", "\r\n", "\v\f "]
    texts = [
        "".join(rng.choice(separators) + rng.choice(vocab) for _ in range(size % 30))
        for size in range(200)
    ]
    texts = [
        None,
        "",
        " ",
        *texts,
        *map(str.strip, texts),
        *(" ".join(text.split()) + "\n" for text in texts),
    ]
    groups, seen = [rng.choice([-1, 0, 1]) for _ in texts], set()
    for rows, tokenized in iter_texts_by_group(
        pa.array(["left out", *texts])[1:], pa.array(groups)
    ):
        padded = [
            [None] * 4 + (texts[row] or "").encode().lower().split() + [None]
            for row in rows
        ]
        windows = [
            (tokenized.group, *words[i : i + 5])
            for words in padded
            for i in range(len(words) - 4)
        ]
        keys, positions_by_tag = tokenized.keys(5)[-1], [
            tokenized.places_after(range(tag, tag + 1)) for tag in range(N_TAGS)
        ]
        assert sorted(np.concatenate(positions_by_tag)) == list(range(len(windows)))
        for tag, positions in enumerate(positions_by_tag):
            assert (
                ngram_keys(
                    np.full(len(positions), tokenized.group),
                    tokenized.words_up_to(positions, 5),
                ).tolist()
                == keys[positions].tolist()
            )
            seen |= {(windows[i], keys[i], tag) for i in positions}
    assert (
        len(seen)
        == len({window for window, _, _ in seen})
        == len({key for _, key, _ in seen})
        > 1000
    )


@pytest.mark.parametrize("shift", [0, 54])
def test_duplicate_detection_is_exact_when_keys_differ_only_in_low_bits(shift):
    for size in (0, 1, 1000):
        keys = np.random.default_rng(0).integers(-500, 500, size) << shift
        repeats, key_counts = Repeats.of(keys), Counter(keys.tolist())
        assert sorted(repeats.at) == [
            i for i, key in enumerate(keys) if key_counts[key] > 1
        ]
        assert repeats.totals(np.ones(size, bool)).tolist() == [
            key_counts.pop(key, 0) for key in keys
        ]


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_sorted_keys_lookup_matches_dict_lookup(kind):
    limits = np.iinfo(kind)
    probes = np.unique(
        np.append(
            np.random.default_rng(0).integers(limits.min, limits.max, 9000),
            range(-9, 9),
        )
    )
    probes = np.array([limits.min, *probes, limits.max], kind)
    for keys in (probes, probes[1:-1:2], probes[:0]):
        index_by_key = {key: i for i, key in enumerate(keys)}
        assert SortedKeys(keys).positions(probes).tolist() == [
            index_by_key.get(probe, len(keys)) for probe in probes
        ]
