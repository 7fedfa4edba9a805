"""Vectorised enhanced suffix arrays over integer tokens (Abouelhoda et al., 2004)."""

import numpy as np

from herdstats.llm.arrays import runs

# Number of token pairs compared per step.
_COMPARISON_BATCH_SIZE = 1 << 20


def compute_suffix_ranks(tokens: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling over tied suffixes. The last token must be unique."""
    ranks = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        (old_starts, old_sizes), (starts, sizes) = runs(ranks[tied]), runs(keys[order])
        ranks[tied] += np.repeat(starts, sizes) - np.repeat(old_starts, old_sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[tied] * len(tokens) + ranks[tied + prefix_length]
        prefix_length *= 2
    return ranks


def compute_match_lengths(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length in tokens for each pair of positions, scanning forwards (1) or backwards (-1).

    The last token must be unique.
    """
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = direction * (lengths[active, None] + np.arange(width))
        left_tokens, right_tokens = (
            tokens.take(side[active, None] + offsets, mode="wrap")
            for side in (left, right)
        )
        mismatches = left_tokens != right_tokens
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
    return lengths


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor by rank, plus a trailing 0.

    Only irreducible values are computed directly. Every other value is one less than the value at the previous text
    position (Kärkkäinen et al., 2009).
    """
    predecessors = suffix_array[ranks - 1]
    irreducible = np.flatnonzero(np.roll(tokens, 1) != tokens[predecessors - 1])
    match_ends = np.arange(len(tokens))
    match_ends[irreducible] += compute_match_lengths(
        tokens, irreducible, predecessors[irreducible], 1
    )
    return np.append(
        (np.maximum.accumulate(match_ends) - np.arange(len(tokens)))[suffix_array], 0
    )


def find_previous_smaller(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each position, find the nearest earlier one with a value below its threshold. Such a position must exist.

    Each query ascends a tree of block minima until a block contains a smaller value, then descends into that block.
    """
    ends = positions.copy()
    active = np.arange(len(positions))
    minima = values
    path = []

    def skip_block(
        queries: np.ndarray, level: int, level_minima: np.ndarray
    ) -> np.ndarray:
        can_skip = level_minima[(ends[queries] >> level) - 1] >= thresholds[queries]
        ends[queries[can_skip]] -= 1 << level
        return can_skip

    while len(active):
        should_ascend = (ends[active] >> len(path)) % 2 == 0
        should_ascend[~should_ascend] = skip_block(
            active[~should_ascend], len(path), minima
        )
        active = active[should_ascend]
        path.append((active, len(path), minima))
        minima = np.minimum(minima[:-1:2], minima[1::2])
    for step in reversed(path):
        skip_block(*step)
    return ends - 1
