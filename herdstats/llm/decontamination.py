"""Detect and remove benchmark contamination in training texts using a suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so matching ignores
case, spacing and punctuation.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from herdstats.llm import suffix_automaton
from herdstats.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, runs, sums
from herdstats.llm.frames import (
    arrow_struct_column,
    temp_column_name,
    with_arrow_columns,
)
from herdstats.llm.mapped import Arrays, MappedShards, build_shards
from herdstats.llm.text import LOWER_ALPHANUMERIC, Chunk, Words, iter_chunks

# Bytes of benchmark text that one task builds into an automaton. Texts are streamed through every automaton.
SHARD_BYTES = 2 << 20

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _index_items(window: int, coverage: float, table: pa.Table) -> Arrays:
    items = []
    for chunk in iter_chunks(table["text"]):
        words = chunk.words(LOWER_ALPHANUMERIC)
        items += np.split(words.hashes, words.offsets[1:-1])
    windows = [min(window, math.ceil(coverage * len(item))) for item in items]

    # Two lossy hash tables prefilter matches: the shortest window containing each word, and the bigrams present.
    size = 1 << (16 * sum(map(len, items))).bit_length()
    min_window = np.full(size, np.iinfo(np.uint8).max, np.uint8)
    has_bigram = np.zeros(size, np.uint8)
    for item, length in zip(items, windows):
        slots = _hash_slots(item, min_window)
        min_window[slots] = np.minimum(min_window[slots].astype(int), length)
        has_bigram[_hash_slots(_bigram_hashes(item), has_bigram)] = True

    ids = table["item_id"].cast(pa.binary()).to_pylist()
    return suffix_automaton.build([item.tolist() for item in items], windows) | {
        "shortest": min_window,
        "paired": has_bigram,
        "ids": np.frombuffer(b"".join(ids), np.uint8),
        "id_offsets": sizes_to_offsets([len(item_id) for item_id in ids]),
    }


def index_benchmark(
    items: DataFrame, window: int = 10, coverage: float = 1.0
) -> MappedShards:
    """Build a sharded index of benchmark items from the columns ``item_id`` and ``text``.

    A match must be at least ``window`` words long or cover the fraction ``coverage`` of an item's words, so by
    default shorter items must match in full. Items without words match nothing, and null IDs become empty strings.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("The window must be positive and the coverage in (0, 1]")
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    sharded = items.withColumn(
        "shard", pmod(xxhash64("item_id", "text"), lit(n_shards))
    )
    return build_shards(sharded, n_shards, partial(_index_items, window, coverage))


def _candidate_spans(shard: Arrays, words: Words) -> Iterator[tuple[int, int]]:
    """Split texts at bigrams that occur in no item, and return the spans long enough to contain a window."""
    is_boundary = np.ones(len(words.hashes) + 1, bool)
    is_boundary[1:-1] = (
        shard["paired"][_hash_slots(_bigram_hashes(words.hashes), shard["paired"])] == 0
    )
    is_boundary[words.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    sizes = np.diff(bounds)
    eligible = np.flatnonzero(
        np.repeat(sizes, sizes)
        >= shard["shortest"][_hash_slots(words.hashes, shard["shortest"])]
    )
    end_indexes = np.unique(np.searchsorted(bounds, eligible, "right"))
    return zip(bounds[end_indexes - 1].tolist(), bounds[end_indexes].tolist())


def _match_windows(
    shards: dict[int, Arrays], words: Words
) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Return a mask of the words inside matching windows, and the matched item IDs for each text."""
    is_match = np.zeros(len(words.hashes), bool)
    item_ids = defaultdict(set)
    for shard in shards.values():
        automaton = suffix_automaton.SuffixAutomaton(shard)
        marks_by_row = defaultdict(set)
        for start, stop in _candidate_spans(shard, words):
            for match_start, match_end, mark in automaton.windows(
                words.hashes[start:stop].tolist()
            ):
                is_match[start + match_start : start + match_end] = True
                marks_by_row[words.owners[start]].add(mark)
        ids, offsets = shard["ids"], shard["id_offsets"]
        for row, marks in marks_by_row.items():
            items = set().union(*map(automaton.items, marks))
            item_ids[row].update(
                ids[offsets[item] : offsets[item + 1]].tobytes().decode()
                for item in items
            )
    return is_match, item_ids


def _split_on_matches(
    chunk: Chunk, words: Words, is_match: np.ndarray
) -> dict[int, list[bytes]]:
    """Split each contaminated text into alternating clean and contaminated segments. The first and last are clean."""
    starts, sizes = runs(is_match, words.owners)
    starts, sizes = starts[is_match[starts]], sizes[is_match[starts]]
    bounds_by_row = defaultdict(list)
    for row, start, end in zip(
        words.owners[starts].tolist(),
        words.starts[starts],
        words.ends[starts + sizes - 1],
    ):
        bounds_by_row[row] += [start, end]
    return {
        row: [
            chunk.data[a:b]
            for a, b in zip(
                [chunk.offsets[row], *bounds], [*bounds, chunk.offsets[row + 1] - 1]
            )
        ]
        for row, bounds in bounds_by_row.items()
    }


def _contaminated_spans(segments: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum(
        [len(segment.decode(errors="replace")) for segment in segments]
    ).tolist()
    return list(zip(ends[0::2], ends[1::2]))


def _find_contamination_batch(index: MappedShards, texts: pa.Array) -> Iterator[dict]:
    shards = index.open()
    for chunk in iter_chunks(texts):
        words = chunk.words(LOWER_ALPHANUMERIC)
        is_match, item_ids = _match_windows(shards, words)
        segments = _split_on_matches(chunk, words, is_match)
        yield {
            "n_words": words.counts,
            "n_hit": sums(is_match, words.offsets),
            "item_ids": [sorted(item_ids.get(row, ())) for row in range(len(chunk))],
            "spans": [
                _contaminated_spans(segments[row]) if row in segments else []
                for row in range(len(chunk))
            ],
        }


def find_contamination(docs: DataFrame, index: MappedShards) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words within matches), the sorted ``item_ids`` matched, and the matches' ``spans``.

    Spans are zero-based character ranges ``[start, end)``; adjacent matches are merged. Null or empty texts have
    no words and no matches. Each row is scanned independently and in full, without a shuffle, so duplicate rows are
    preserved and empty input gives empty output. Result columns replace input columns of the same name.
    """
    return with_arrow_columns(
        docs,
        _CONTAMINATION_SCHEMA,
        partial(_find_contamination_batch, index),
        col("text"),
    )


def _remove_contamination_batch(index: MappedShards, texts: pa.Array) -> Iterator[dict]:
    shards = index.open()
    for chunk in iter_chunks(texts):
        rows = np.arange(len(chunk))
        cleaned = [None] * len(chunk)
        n_removed = np.zeros(len(chunk))
        words = chunk.words(LOWER_ALPHANUMERIC)
        word_counts = words.counts
        # Removing a span makes the surrounding words adjacent, which may create a new match, so rescan the remainder.
        while segments := _split_on_matches(
            chunk, words, is_match := _match_windows(shards, words)[0]
        ):
            n_removed[rows] += sums(is_match, words.offsets)
            rows = rows[list(segments)]
            chunk = Chunk.of([b"".join(parts[0::2]) for parts in segments.values()])
            words = chunk.words(LOWER_ALPHANUMERIC)
            for row, text in zip(rows, chunk.texts()):
                cleaned[row] = text
        yield {"cleaned": cleaned, "share": n_removed / np.maximum(word_counts, 1)}


def remove_contamination(
    docs: DataFrame, index: MappedShards, max_fraction: float = 0.5
) -> DataFrame:
    """Remove all matches from ``text``, and drop documents that lose more than ``max_fraction`` of their words.

    The result contains no matches. Rows without a match, including null and empty texts, are unchanged.
    """
    temp_col = temp_column_name()
    result = col(temp_col)
    return (
        docs.withColumn(
            temp_col,
            arrow_struct_column(
                "cleaned binary, share double",
                partial(_remove_contamination_batch, index),
                col("text"),
            ),
        )
        .filter(result.share <= max_fraction)
        .withColumn("text", coalesce(result.cleaned.cast("string"), "text"))
        .drop(temp_col)
    )
