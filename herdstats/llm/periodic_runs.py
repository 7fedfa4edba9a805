"""Detect and collapse periodic runs (tandem repeats) in text, such as those left by looping generators and scrapers.

A *square* is a phrase that occurs twice in a row. It is *branching* if the next word differs from the phrase's first
word. Its halves then start two suffixes in different children of the LCP interval whose depth is the phrase length, so
it can be found with the inverse suffix array by scanning only the smaller child (Stoye and Gusfield, 2002). All other
squares are rotations of a branching square, and together they form a run. No suffix tree is built, and a text of
n words takes O(n log n) checks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from herdstats.llm.arrays import sizes_to_offsets, runs, spans, sums, to_list_array
from herdstats.llm.frames import with_arrow_columns
from herdstats.llm.suffix_arrays import (
    compute_match_lengths,
    build_lcp_array,
    find_previous_smaller,
    compute_suffix_ranks,
)
from herdstats.llm.text import WHITE_SPACE, Words, iter_chunks

_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Approximate number of suffixes checked per batch.
_TESTED_AT_ONCE = 1 << 19


def _branching_squares(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each branching square once, in arrays with two rows: end positions and periods."""
    ranks = compute_suffix_ranks(tokens)
    suffixes = np.empty_like(ranks)
    suffixes[ranks] = np.arange(len(ranks))
    lcp = build_lcp_array(tokens, suffixes, ranks)

    # Each child of an LCP interval spans [split, end), and its preceding siblings span [start, split).
    splits = np.flatnonzero(lcp)
    depths, last = lcp[splits], len(lcp) - 1
    starts = find_previous_smaller(lcp, splits, depths)
    ends = last - find_previous_smaller(lcp[::-1], last - splits, depths + 1)
    sides = np.array([[starts, splits], [splits, ends]])
    (small_start, small_end), (large_start, large_end) = np.where(
        splits - starts <= ends - splits, sides, sides[::-1]
    )
    sizes = small_end - small_start

    for batch in np.split(
        np.arange(len(splits)),
        runs(sizes_to_offsets(sizes)[:-1] // _TESTED_AT_ONCE)[0][1:],
    ):
        positions = suffixes[spans(small_start[batch], sizes[batch])]
        split_idx = np.repeat(batch, sizes[batch])
        periods = depths[split_idx]
        for candidates in (positions + periods, positions - periods):
            rank = ranks.take(candidates, mode="clip")
            is_square = (
                (candidates >= 0)
                & (rank >= large_start[split_idx])
                & (rank < large_end[split_idx])
            )
            yield np.array(
                [
                    np.maximum(positions, candidates)[is_square] + periods[is_square],
                    periods[is_square],
                ]
            )


def maximal_runs(tokens: np.ndarray) -> np.ndarray:
    """Return all runs of at least two periods as an array with three rows: starts, lengths and smallest periods.

    Runs are sorted by start, then period. The last token must be unique.
    """
    squares = np.hstack(list(_branching_squares(tokens)))
    ends, periods = squares[:, np.lexsort(squares[::-1])]
    all_runs = [np.zeros((3, 0), np.int64)]
    # At each end position, extend the shortest square left into a run, then drop the squares ending there that fit in it.
    while len(ends):
        shortest_idx, sizes = runs(ends)
        end = ends[shortest_idx]
        period = periods[shortest_idx]
        length = 2 * period + compute_match_lengths(
            tokens, end - 2 * period - 1, end - period - 1, -1
        )
        all_runs.append(np.array([end - length, length, period]))
        exceeds_run = 2 * periods > np.repeat(length, sizes)
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    all_runs = np.hstack(all_runs)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def _word_strings(words: Words) -> pa.Array:
    offsets = np.append(0, np.column_stack((words.starts, words.ends)))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    gaps_and_words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def _token_ids(words: Words, word_strings: pa.Array) -> np.ndarray:
    """Encode words as token IDs with a sentinel after each text. Disjoint ID ranges prevent matches across texts."""
    codes = word_strings.dictionary_encode().indices.to_numpy()
    base_ids = np.arange(len(words.counts)) * (len(codes) + 1)
    return np.insert(base_ids[words.owners] + codes + 1, words.offsets[1:], base_ids)


def _find_runs(min_length: int, min_repeats: float, texts: pa.Array) -> Iterator[dict]:
    for chunk in iter_chunks(texts):
        words = chunk.words(WHITE_SPACE)
        word_strings = _word_strings(words)
        all_runs = maximal_runs(_token_ids(words, word_strings))
        starts, lengths, periods = all_runs[
            :, all_runs[1] >= np.maximum(min_length, min_repeats * all_runs[2])
        ]
        token_offsets = words.offsets + np.arange(len(words.offsets))
        doc_idx = np.searchsorted(token_offsets, starts, "right") - 1

        n_starts, n_ends = (
            np.bincount(starts - doc_idx + offset, minlength=len(word_strings) + 1)
            for offset in (periods, lengths)
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        retained_words = to_list_array(
            word_strings.filter(keep_mask),
            sizes_to_offsets(sums(keep_mask, words.offsets)),
        )
        run_structs = pa.StructArray.from_arrays(
            [starts - token_offsets[doc_idx], lengths, periods],
            ["start", "length", "period"],
        )
        yield {
            "runs": to_list_array(run_structs, np.searchsorted(starts, token_offsets)),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(" ", pa.large_string())
            ).cast(pa.string()),
        }


def find_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: float = 4
) -> DataFrame:
    """Add ``runs``, sorted by start and then period, and ``collapsed``, the text with those runs collapsed.

    A run is a maximal repeating sequence of words, and ``period`` is its smallest period. Words are split on whitespace
    and compared exactly. A run is reported, with a zero-based ``start``, if its ``length`` is at least ``min_length``
    words and ``min_repeats`` periods. Runs may overlap and nest. Collapsing removes the words after the first period of
    each reported run and joins the remaining words with single spaces.

    Null or blank text has no runs and collapses to an empty string. There is no limit on text or period length. Rows
    are processed independently without a shuffle, so IDs, duplicate rows and empty input need no special handling.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    if min_repeats < 2:
        raise ValueError("A run must repeat its period at least twice")
    return with_arrow_columns(
        docs, _SCHEMA, partial(_find_runs, min_length, min_repeats), col("text")
    )
