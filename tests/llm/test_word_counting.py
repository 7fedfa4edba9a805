"""Tests that counting and scoring word n-grams in slices gives the same results with much less shuffle storage."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from herdstats.llm import word_counting
from herdstats.llm.compressed_packs import CompressedTable, build_lookup_requests
from herdstats.llm.frames import staged
from herdstats.llm.packs import PACK_SCHEMA, as_records
from herdstats.llm.quality_rules import evaluate_corpus_quality
from herdstats.llm.text import Words
from herdstats.llm.word_counting import ENTRY_LAYOUT, count_word_ngrams
from herdstats.llm.word_keys import argsort_keys
from herdstats.sources import workspace
from tests.llm.support import documents
from tests.support import assert_rows_equal


def generate_rare_word_text(seed: int, n_words: int) -> str:
    """Generate synthetic text from a vocabulary large enough that trigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(f"wd{int(20 * 1000 ** rng.random())}" for _ in range(n_words))


def test_quality_evaluation_shuffle_bytes_per_step_stay_below_input_size(
    spark, monkeypatch
):
    texts = [generate_rare_word_text(seed, 1000) for seed in range(400)]
    docs = staged(documents(spark, [*texts, texts[0], "", None]))
    unsliced_result = evaluate_corpus_quality(docs).toArrow()

    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(d.getPath()) for d in block_manager.localDirs()]
    write_table = workspace.write_table
    shuffle_bytes = []

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def write_and_measure_shuffle(*args):
        existing_files = list_shuffle_files()
        table = write_table(*args)
        shuffle_bytes.append(
            sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        )
        return table

    monkeypatch.setattr(workspace, "write_table", write_and_measure_shuffle)
    monkeypatch.setattr(word_counting, "SLICE_BYTES", 100_000)
    monkeypatch.setattr("herdstats.operators.distribution.MAX_BROADCAST_ROWS", 0)
    # Disable shuffle file cleanup so the files can be measured after each step finishes.
    spark.conf.set(
        cleanup_key := "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "false",
    )
    try:
        sliced_result = evaluate_corpus_quality(docs)
    finally:
        spark.conf.unset(cleanup_key)
    assert 0 < max(shuffle_bytes) < sum(map(len, texts))
    assert_rows_equal(sliced_result, unsliced_result)


@pytest.mark.parametrize(
    ("order", "repeated_only"), [(1, True), (2, False), (3, True), (4, False)]
)
def test_sliced_counts_with_hot_keys_match_brute_force(
    spark, monkeypatch, order, repeated_only
):
    # Synthetic skew: one phrase follows hundreds of different words, so its windows are spread across many tasks.
    texts = [
        f"{generate_rare_word_text(seed, 3)} one of the herd {generate_rare_word_text(-seed, seed % 3)}"
        for seed in range(300)
    ]
    texts += [texts[0], "one", ""]
    monkeypatch.setattr(word_counting, "SLICE_BYTES", 5000)
    monkeypatch.setattr(word_counting, "PASSAGES_PER_TRIAL", 2)
    docs = documents(spark, texts).select("text", lit(0).alias("group"))
    entries, histogram = count_word_ngrams(docs, order, staged, repeated_only)
    assert len(word_counting._find_hot_keys(docs, order)) >= order

    padded = [[None] * (order + 1) + text.split() + [None] for text in texts]
    ngrams = {
        tuple(words[i : i + order + 2])
        for words in padded
        for i in range(len(words) - order - 1)
    }
    counts, context_stats, expected_histogram, min_count = (
        [],
        [],
        Counter(),
        2 if repeated_only else 1,
    )
    for size in range(order, 0, -1):
        ngrams, counts_by_context = Counter(ngram[-size:] for ngram in ngrams), {}
        for ngram, count in ngrams.items():
            counts_by_context.setdefault(ngram[:-1], []).append(count)
            expected_histogram[size, min(count, 5)] += 1
        counts += ngrams.values()
        context_stats += [
            (sum(n), n.count(1), n.count(2), sum(count > 2 for count in n))
            for n in counts_by_context.values()
        ]

    actual = [tuple(entry.values()) for entry in entries.toArrow().to_pylist()]
    assert sorted(entry[1] for entry in actual if entry[1]) == sorted(
        count for count in counts if count >= min_count
    )
    # The contexts "of" and "the" are hot keys, so they are not pruned even though their totals are 1.
    context_stats = [stats for stats in context_stats if stats[0] >= min_count] + [
        (1, 1, 0, 0)
    ] * 2 * (repeated_only and order > 1)
    assert sorted(entry[2:] for entry in actual if entry[2]) == sorted(context_stats)
    assert {
        (size, count): n_ngrams for _, size, count, n_ngrams in histogram.collect()
    } == expected_histogram


@pytest.mark.parametrize("n_slices", [9, 40])
def test_words_are_hashed_at_most_once_per_window_regardless_of_slice_count(
    spark, monkeypatch, n_slices
):
    docs = documents(
        spark, [generate_rare_word_text(seed, 499) for seed in range(10)]
    ).select("text", lit(0).alias("group"))
    counter = word_counting._NgramCounter(
        3, 5, word_counting._find_hot_keys(staged(docs), 3), 1024, True
    )
    batches = docs.toArrow().to_batches()
    compute_hashes = Words.hashes.func
    hash_counts = []

    def count_and_hash(words: Words) -> np.ndarray:
        hash_counts.append(len(words.starts))
        return compute_hashes(words)

    monkeypatch.setattr(Words, "hashes", property(count_and_hash))
    # Stub out gc.freeze because the slices are read in the test process, not in a Spark worker.
    monkeypatch.setattr("gc.freeze", lambda: None)
    packs = [
        pack
        for slice_id in range(n_slices)
        for pack in counter.read(slice_id, n_slices, iter(batches))
    ]
    assert sum(sum(pack["n_records"].to_pylist()) for pack in packs) == 5000
    assert 0 < sum(hash_counts) <= 5 * 5000


def test_unpack_handles_packs_with_mixed_integer_widths():
    counts = [[0, 0], [1, 255], [256, 1 << 40], [-1, 2**63 - 1], []]
    batches = [
        as_records(ENTRY_LAYOUT.kind, len(values), count=values, more=values[::-1])
        for values in counts
    ]
    packs = pa.concat_tables(
        ENTRY_LAYOUT.pack(batch, np.arange(len(batch))) for batch in batches
    )
    assert ENTRY_LAYOUT.unpack(packs).tolist() == np.concatenate(batches).tolist()
    assert len(ENTRY_LAYOUT.unpack(packs[:0])) == 0


@pytest.mark.parametrize("n_copies", [1, 3])
def test_lookup_returns_records_once_per_requester_with_shared_key_prefixes(
    spark, n_copies
):
    keys = np.array([-(2**63), -5, 7, 10, 1 << 40, 2**63 - 1])
    packs = ENTRY_LAYOUT.pack(
        as_records(
            ENTRY_LAYOUT.kind, len(keys), key=keys, count=np.arange(len(keys)) << 33
        ),
        keys % 3,
    )
    table = CompressedTable(
        staged(spark.createDataFrame(packs, PACK_SCHEMA)), ENTRY_LAYOUT, 3
    )
    requests = [
        row
        for requester in range(4)
        for row in build_lookup_requests(
            keys[requester:], requester, 3, n_copies
        ).to_pylist()
    ]
    responses = table.look_up(
        spark.createDataFrame(requests, PACK_SCHEMA), n_copies
    ).toArrow()
    for requester in range(4):
        actual = ENTRY_LAYOUT.unpack(
            responses.filter(responses["bucket"].to_numpy() == requester)
        )
        expected = [
            (key, i << 33) for i, key in enumerate(keys.tolist()) if i >= requester
        ]
        assert (
            sorted(
                actual[np.isin(actual["key"], keys[requester:])][
                    ["key", "count"]
                ].tolist()
            )
            == expected
        )


def test_argsort_is_stable_when_keys_differ_only_in_low_bits():
    keys = np.random.default_rng(0).integers(-20, 20, 1000)
    for input_keys in (keys, keys << 58, keys[:1], keys[:0]):
        assert (
            argsort_keys(input_keys).tolist()
            == np.argsort(input_keys, kind="stable").tolist()
        )
