"""NumPy helpers for ragged arrays: many short sequences stored as segments of one flat array."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio, and the multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Polynomial hashes modulo 2**64 have known collisions for inputs of about a thousand elements or more.
LONG_SPAN = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    offset_list = offsets.tolist()
    for start, end in zip(offset_list, offset_list[1:]):
        values[start:end].sort()
    is_first = change_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(HASH_BASE)
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


class HashPowers:
    """Caches powers of the hash base and its modular inverse, so a task can reuse them across arrays."""

    def __init__(self) -> None:
        self.rising = self.falling = np.empty(0, np.uint64)

    def extend_to(self, count: int) -> None:
        if count > len(self.rising):
            self.rising, self.falling = (
                np.cumprod(np.full(count + count // 4, base, np.uint64))
                for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
            )


class SpanHasher:
    """Computes a position-independent 64-bit content hash for any span of an unsigned integer array."""

    def __init__(self, values: np.ndarray, powers: HashPowers) -> None:
        powers.extend_to(len(values) + 1)
        self._values = values
        self._falling = powers.falling
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers.rising[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        polynomial_hashes = (self._sums[ends] - self._sums[starts]) * self._falling[
            starts
        ]
        hashes = mix64(
            polynomial_hashes * np.uint64(HASH_BASE) + lengths.astype(np.uint64)
        )
        for span in np.flatnonzero(lengths > LONG_SPAN):
            digest = hashlib.blake2b(
                self._values[starts[span] : ends[span]].tobytes(), digest_size=8
            ).digest()
            hashes[span] = int.from_bytes(digest)
        return hashes
