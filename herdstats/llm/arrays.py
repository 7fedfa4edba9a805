"""NumPy helpers shared by the operators."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand group offsets into a group ID for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each consecutive group along the first axis. Empty groups sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def binary_search(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the index of each probe in the sorted keys, or -1 if it is missing.

    Value arrays that end in a default (see ``with_default``) can be indexed with the result directly.
    """
    if not len(keys):
        return np.full(len(probes), -1)
    positions = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return np.where(keys[positions] == probes, positions, -1)


def with_default(values: np.ndarray, default: float = 0) -> np.ndarray:
    return np.append(values, values.dtype.type(default))


class KeySet:
    """A sorted set of distinct 64-bit hashes, with a prefix index on the leading bits that avoids most searches."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes.view(np.uint64)).astype(np.int32)
        self.keys = hashes.view(np.uint64)[self.order]
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        prefixes = (self.keys >> self._shift).view(np.int64)
        starts, _ = runs(prefixes)
        self._firsts = np.full(1 << prefix_bits, -1, np.int32)
        self._firsts[prefixes[starts]] = starts

    def __len__(self) -> int:
        return len(self.keys)

    def positions(self, probes: np.ndarray) -> np.ndarray:
        """Return the index of each probe in the original, unsorted hashes, or -1 if it is missing."""
        probes, result = probes.view(np.uint64), np.full(len(probes), -1)
        cursors = self._firsts[(probes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(cursors >= 0)
        cursors = cursors[pending]
        while len(pending):
            keys = self.keys[cursors]
            targets = probes[pending]
            is_match = keys == targets
            result[pending[is_match]] = self.order[cursors[is_match]]
            should_advance = (keys < targets) & (cursors < len(self.keys) - 1)
            pending = pending[should_advance]
            cursors = cursors[should_advance] + 1
        return result


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column that has no nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]
