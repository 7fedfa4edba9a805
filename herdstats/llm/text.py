"""Tokenize batches of texts into word hashes without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from herdstats.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    offsets_to_group_ids,
    mix64,
    sums,
)

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 20
CHUNK_ROW_BITS = 11

_SPACE = ord(" ")
_LONG_WORD_THRESHOLD = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _make_separator_table(separators: Iterable[int]) -> bytes:
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


# Tokenization modes, as byte translation tables that map each separator to a space. Only A-Z are lowercased.
WHITE_SPACE = _make_separator_table(b"\t\n\v\f\r")
LOWER_WHITE_SPACE = WHITE_SPACE.lower()
LOWER_ALPHANUMERIC = _make_separator_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).lower()


@dataclass
class Words:
    """A tokenized chunk: the ordered word spans in its translated bytes, and the index of each text's first word.

    Words are compared by their 64-bit ``hashes``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def _bytes_at(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[positions]
            & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        sizes = self.ends - self.starts
        hashes = mix64(
            self._bytes_at(self.starts, sizes)
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        active = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining_bytes = sizes[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ self._bytes_at(self.starts[active] + offset, remaining_bytes)
            )
            active = active[remaining_bytes > 8]
        for word_index in active:
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_group_ids(self.offsets)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``size``-byte prefix hash and index, skipping shorter words. ``size`` must be at most 8."""
        word_indices = np.flatnonzero(self.ends - self.starts >= size)
        return mix64(self._bytes_at(self.starts[word_indices], size)), word_indices

    def windows(self, pattern: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each window that lies within a single text.

        Pattern (0, 1) is a bigram and (0, 2) is a skip-gram that skips one word.
        """
        pattern = tuple(pattern)
        max_offset = pattern[-1]
        n_windows = max(len(self.hashes) - max_offset, 0)
        window_hashes = np.full(
            n_windows, sum(1 << offset for offset in pattern) % 2**64, np.uint64
        )
        for offset in pattern:
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += self.hashes[offset : offset + n_windows]
        window_starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[max_offset:]
        )
        return mix64(window_hashes[window_starts]), window_starts


@dataclass
class Chunk:
    """Complete texts concatenated into one UTF-8 buffer, each followed by a newline. Nulls are treated as empty."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Chunk":
        return cls(
            b"\n".join([*texts, b""]),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> list[bytes]:
        return [
            self.data[start : end - 1] for start, end in pairwise(self.offsets.tolist())
        ]

    def count(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes in each text that appear in ``target_bytes``."""
        is_match = np.frombuffer(
            self.data.translate(bytes(byte in target_bytes for byte in range(256))),
            bool,
        )
        return sums(is_match, self.offsets) - (b"\n" in target_bytes)

    def words(self, splitting: bytes) -> Words:
        data = self.data.translate(splitting) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets))


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """Split a text column into chunks of about ``CHUNK_BYTES``, preserving order. Oversized texts get their own chunk."""
    binary_texts = texts.cast(pa.large_binary())
    offsets = sizes_to_offsets(pc.binary_length(binary_texts).fill_null(0).to_numpy())
    start = 0
    while start < len(binary_texts):
        max_end = np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1
        n_rows = int(np.clip(max_end - start, 1, 1 << CHUNK_ROW_BITS))
        yield Chunk.of(
            [text or b"" for text in binary_texts.slice(start, n_rows).to_pylist()]
        )
        start += n_rows
