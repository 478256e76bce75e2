"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) over the token ids of one shard."""

from __future__ import annotations

import numpy as np

# The rank directory stores one count per 512 bits: 6% space overhead, and at most eight popcounts per query.
WORDS_PER_BLOCK = 8
CHUNK_SIZE = 2**16


def encode_bit_planes(ids: np.ndarray, levels: int) -> list[bytes]:
    """Encode ids as bit planes, most significant first. Each level stably partitions the ids, zeros before ones."""
    planes = []
    for shift in reversed(range(levels)):
        packed, zeros, ones = [], [], []
        for start in range(0, len(ids), CHUNK_SIZE):
            chunk = ids[start : start + CHUNK_SIZE]
            bits = (chunk & (1 << shift)) != 0
            packed.append(np.packbits(bits, bitorder="little"))
            zeros.append(chunk.compress(~bits))
            ones.append(chunk.compress(bits))
        planes.append(b"".join(packed))
        ids = np.concatenate([ids[:0], *zeros, *ones])
    return planes


def decode(planes: list[bytes], length: int) -> np.ndarray:
    """Decode all ids in their original order by inverting each level, which is far cheaper than ``access``."""
    ids = np.zeros(length, np.min_scalar_type(2 ** len(planes) - 1))
    for shift, plane in enumerate(reversed(planes)):
        bits = np.unpackbits(
            np.frombuffer(plane, np.uint8), count=length, bitorder="little"
        ).view(bool)
        zeros, ones = np.split(ids, [length - np.count_nonzero(bits)])
        ones |= 1 << shift
        ids = np.empty_like(ids)
        for start in range(0, length, CHUNK_SIZE):
            chunk = ids[start : start + CHUNK_SIZE]
            chunk_bits = bits[start : start + CHUNK_SIZE]
            zero_indices = np.flatnonzero(~chunk_bits)
            one_indices = np.flatnonzero(chunk_bits)
            chunk[zero_indices], zeros = (
                zeros[: len(zero_indices)],
                zeros[len(zero_indices) :],
            )
            chunk[one_indices], ones = (
                ones[: len(one_indices)],
                ones[len(one_indices) :],
            )
    return ids


class BitPlane:
    """A bit vector with vectorized rank and select queries."""

    def __init__(self, packed: bytes, length: int) -> None:
        block_bytes = 8 * WORDS_PER_BLOCK
        padded = bytes(packed).ljust(
            (len(packed) // block_bytes + 1) * block_bytes, b"\0"
        )
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(self._blocks).sum(1, dtype=np.uint32)
        self._ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.length = length
        self.zeros = length - int(popcounts.sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, 64 * WORDS_PER_BLOCK)
        excess_bits = np.clip(
            64 * np.arange(1, WORDS_PER_BLOCK + 1) - offset[:, None], 0, 64
        ).astype(np.uint64)
        ones = self._ones_before[block] + np.bitwise_count(
            self._blocks[block] << excess_bits
        ).sum(1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each zero-based rank."""
        positions = np.zeros(len(ranks), np.int64)
        for shift in reversed(range(self.length.bit_length())):
            candidates = np.minimum(positions + (1 << shift), self.length)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bit`` to their positions on the next level."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A token sequence index that supports access, count and locate queries in one step per bit plane."""

    def __init__(self, planes: list[bytes], length: int) -> None:
        self.planes = [BitPlane(plane, length) for plane in planes]
        self.length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        return len(self._last_level(token, start, self.length if end is None else end))

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token, in ascending order."""
        matches = [np.empty(0, np.int64)]
        leaf_range = self._last_level(token, 0, self.length)
        for start in leaf_range[::CHUNK_SIZE]:
            positions = np.arange(start, min(start + CHUNK_SIZE, leaf_range.stop))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = token >> shift & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            matches.append(positions)
        return np.concatenate(matches)

    def _last_level(self, token: int, start: int, end: int) -> range:
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.descend(token >> (len(self.planes) - level) & 1, bounds)
        return range(*bounds)
