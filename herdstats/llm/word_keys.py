"""Compute, sort and look up 64-bit hash keys for the word n-grams in small batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from herdstats.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, runs, mix64, sums
from herdstats.llm.text import Words

# A passage is an n-gram plus this many preceding words. Kept small so that near-duplicates share most passages.
LEAD_WORDS = 2
# Number of distinct word tags. A tag is a one-byte hash that is much cheaper to compute than the full word hash.
N_TAGS = 256

_MULTIPLIER = GOLDEN_RATIO_64.view(np.int64)
# Bytes of text per chunk, chosen so that the working arrays fit in a CPU core's cache.
_CACHED_BYTES = 1 << 18
# Terminator appended to each text. The dot is a placeholder for the boundary token.
_END = b" . "


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    extended = keys * _MULTIPLIER
    extended += words
    return extended


def ngram_keys(keys: np.ndarray, words: Iterable[np.ndarray]) -> np.ndarray:
    """Extend n-gram keys by appending ``words`` in order. The key of the empty n-gram is the group ID."""
    return reduce(_extend_keys, words, keys)


def fast_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``keys % divisor`` using floor division, which is several times faster in NumPy."""
    multiples = keys // divisor
    multiples *= divisor
    return np.subtract(keys, multiples, out=multiples)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the grand total."""
    padded = np.append(0, values)
    return np.cumsum(padded, out=padded)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Replace each hash's low bits with its index, then return the sorted result and the index mask."""
    index_mask = (1 << len(keys).bit_length()) - 1
    indexed_keys = keys & ~index_mask
    indexed_keys |= np.arange(len(keys))
    indexed_keys.sort()
    return indexed_keys, index_mask


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes. A plain sort with indices in the low bits does nearly all the work."""
    order = np.bitwise_and(*_sort_with_indices(keys))
    presorted = keys.take(order)
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


class SortedKeys:
    """Signed hashes in ascending order, with an index on their leading bits that resolves most lookups in one step."""

    def __init__(self, keys: np.ndarray):
        prefix_bits = max(len(keys).bit_length() + 1, 14)
        self._shift = 8 * keys.itemsize - prefix_bits
        self._keys = np.append(keys, keys.dtype.type(np.iinfo(keys.dtype).max))
        self._firsts = np.full(1 << prefix_bits, len(keys), np.int32)
        prefixes = self._leading(keys)
        starts = run_offsets(prefixes)[:-1]
        self._firsts[prefixes.take(starts)] = starts

    def __len__(self) -> int:
        return len(self._keys) - 1

    def _leading(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(f"u{keys.itemsize}") >> self._shift).view(keys.dtype)

    def positions(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of each probe key, or ``len(self)`` if it is not found."""
        indices = self._firsts.take(self._leading(probes)).astype(np.int64)
        candidates = self._keys.take(indices)
        pending = np.flatnonzero(candidates < probes)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            candidates[pending] = keys = self._keys.take(next_indices)
            pending = pending.compress(keys < probes.take(pending))
        return np.maximum(indices, (candidates != probes) * len(self), out=indices)

    def has(self, probes: np.ndarray) -> np.ndarray:
        return self.positions(probes) < len(self)


@dataclass(frozen=True)
class Repeats:
    """The duplicates among ``n_places`` keys. ``at`` holds their indices, as one ascending run per distinct key.

    Most n-grams occur only once. Skipping them avoids most of the random memory access of a full sort.
    """

    n_places: int
    at: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Repeats":
        indexed_keys, index_mask = _sort_with_indices(keys)
        same_prefix = np.zeros(len(keys) + 1, bool)
        same_prefix[1:-1] = (indexed_keys[1:] ^ indexed_keys[:-1]).view(
            np.uint64
        ) <= index_mask
        indices = indexed_keys.compress(same_prefix[:-1] | same_prefix[1:]) & index_mask
        offsets = run_offsets(keys.take(indices))
        if len(offsets) - 1 > len(indices) - np.count_nonzero(same_prefix):
            # Some keys differ only in their low bits, so re-sort on the full key.
            indices = indices[np.argsort(keys[indices], kind="stable")]
            _, sizes = runs(keys[indices])
            indices = indices[np.repeat(sizes > 1, sizes)]
            offsets = sizes_to_offsets(sizes[sizes > 1])
        return cls(len(keys), indices, offsets)

    @cached_property
    def _firsts(self) -> np.ndarray:
        return self.at.take(self.offsets[:-1])

    def is_first(self) -> np.ndarray:
        """Return a mask that marks the first occurrence of each key."""
        is_first = np.ones(self.n_places, bool)
        is_first[self.at] = False
        is_first[self._firsts] = True
        return is_first

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by key, placing each sum at the key's first occurrence and 0 elsewhere."""
        totals = values.astype(np.int64)
        totals[self.at] = 0
        totals[self._firsts] = np.diff(
            prefix_sums(values.take(self.at)).take(self.offsets)
        )
        return totals

    def correction(self, is_counted: np.ndarray) -> Callable[..., np.ndarray]:
        """Return a function that computes exclusive prefix sums by key, minus the key's total where ``is_counted``.

        Pass ``back`` to that function to group each value by the key that many positions earlier.
        """
        sizes = np.diff(self.offsets)
        base_offsets = np.repeat(
            self.offsets[:-1] + sizes * is_counted.take(self._firsts), sizes
        )
        signs = np.negative(is_counted, dtype=np.int64)

        def compute_correction(values: np.ndarray, back: int = 0) -> np.ndarray:
            cumulative = prefix_sums(values[back:].take(self.at))
            result = values * signs
            result[back:][self.at] = cumulative[:-1] - cumulative.take(base_offsets)
            return result

        return compute_correction


class TokenizedTexts:
    """The tokens of a small batch of texts: their ASCII-lowercased words, plus a boundary token after each text.

    Each token is represented by a hash salted with the group ID. Hashes are computed lazily.
    """

    def __init__(self, texts: list[bytes | memoryview], group: int):
        data = np.frombuffer(
            _END.join([b"", *texts, b" " * 8]), np.uint8, offset=len(_END) - 1
        )
        in_word = (data - ord("\t") >= len("\t\n\v\f\r")) & (data != ord(" "))
        self.group = group
        self._data = (data | (data - ord("A") < 26).view(np.uint8) * 32) * in_word.view(
            np.uint8
        )
        # For each word, the offsets of the preceding byte and of its last byte.
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
        self.offsets = (
            np.searchsorted(
                self._edges.ravel(),
                sizes_to_offsets([len(text) + len(_END) for text in texts]),
            )
            // 2
        )
        # Represent the boundary token as the empty word.
        self._edges[self.offsets[1:] - 1, 1] -= 1

    def __len__(self) -> int:
        return len(self._edges)

    def _hashed(self, word_spans: np.ndarray) -> np.ndarray:
        hashes = Words(self._data[1:].tobytes(), *word_spans.T, self.offsets).hashes
        return (
            hashes + mix64(np.array([self.group]).view(np.uint64) + GOLDEN_RATIO_64)
        ).view(np.int64)

    @cached_property
    def symbols(self) -> np.ndarray:
        return self._hashed(self._edges)

    def places_after(self, tags: range) -> np.ndarray:
        """Return the positions whose previous token has a tag in ``tags``.

        A tag hashes a word's length with its leading and trailing bytes.
        """
        pairs, (before, last) = self._data[:-1] * 59 + self._data[1:], self._edges.T
        token_tags = (
            pairs[1:].take(before) * 101
            + pairs.take(last - 1) * 159
            + (last - before).astype(np.uint8) * 75
        )
        token_tags[self.offsets[1:] - 1] = 0
        token_tags = np.concatenate([token_tags[-1:], token_tags[:-1]])
        return np.flatnonzero((token_tags >= tags.start) & (token_tags < tags.stop))

    def words_up_to(self, end_positions: np.ndarray, size: int) -> np.ndarray:
        """Return the window of ``size`` token hashes ending at each of ``end_positions``, which must be ascending."""
        boundaries = np.repeat(
            self.offsets[:-1] - 1, np.diff(np.searchsorted(end_positions, self.offsets))
        )
        positions = np.maximum(end_positions - np.arange(size)[::-1, None], boundaries)
        return self._hashed(self._edges.take(positions.ravel(), 0)).reshape(
            positions.shape
        )

    def start_keys(self, order: int) -> np.ndarray:
        """Return the context keys of a text's first token, made of 0 to ``order`` - 1 boundary tokens."""
        keys = [np.array([self.group])]
        while len(keys) < order:
            keys.append(_extend_keys(keys[-1], self.symbols[-1:]))
        return np.concatenate(keys)

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each size from 1 to ``order``."""
        levels = [np.full(len(self), self.group)]
        for start_key in self.start_keys(order):
            contexts = np.append(start_key, levels[-1][:-1])
            contexts[self.offsets[:-1]] = start_key
            levels.append(_extend_keys(contexts, self.symbols))
        return levels[1:]

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each whole text, which lets a model recognize its training texts."""
        positions = np.arange(len(self)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        return sums(mix64(self.symbols + positions * _MULTIPLIER), self.offsets).view(
            np.int64
        )

    def repeats(self, levels: list[np.ndarray]) -> Iterator[Repeats]:
        """Yield the duplicates within each text for every level returned by ``keys``.

        An n-gram can only repeat if both its prefix and its suffix do, so other positions are skipped.
        """
        salts = np.repeat(
            mix64(self.offsets[:-1]).view(np.int64), np.diff(self.offsets)
        )
        yield (repeats := Repeats.of(levels[0] + salts))
        for keys in levels[1:]:
            is_repeat = np.zeros(len(self), bool)
            is_repeat[repeats.at] = True
            candidates = np.flatnonzero(is_repeat[:-1] & is_repeat[1:]) + 1
            duplicates = Repeats.of(keys.take(candidates) + salts.take(candidates))
            yield (
                repeats := Repeats(
                    len(self), candidates.take(duplicates.at), duplicates.offsets
                )
            )


def iter_texts_by_group(
    texts: pa.Array, groups: pa.Array
) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    """Split a batch into small single-group chunks and yield their row indices and tokens. Nulls are treated as empty."""
    if not len(texts):
        return
    raw = texts.cast(pa.large_binary())
    groups = groups.to_numpy()
    raw = raw.combine_chunks() if isinstance(raw, pa.ChunkedArray) else raw
    _, offsets, data = raw.buffers()
    offsets, data = np.frombuffer(
        offsets, np.int64, len(raw) + 1, 8 * raw.offset
    ), memoryview(data or b"")
    sizes = np.diff(offsets) * raw.is_valid().to_numpy(zero_copy_only=False)
    order = np.argsort(groups, kind="stable")
    for rows in np.split(
        order,
        runs(groups[order], np.cumsum(sizes[order] + len(_END)) // _CACHED_BYTES)[0][
            1:
        ],
    ):
        byte_spans = zip(offsets[rows].tolist(), sizes[rows].tolist())
        yield rows, TokenizedTexts(
            [data[start : start + size] for start, size in byte_spans],
            int(groups[rows[0]]),
        )
