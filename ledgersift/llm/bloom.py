"""A bit-sliced Bloom filter that tests a key against a small collection of sets (members) in one lookup."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from ledgersift.functions.arrays import Batches
from ledgersift.llm.frames import aggregate_arrays

NUM_HASHES = 2
MAX_BYTES = 2**26


@dataclass(frozen=True)
class SlicedBloomFilter:
    """One Bloom filter per member, with shared hash functions. Member ``m`` uses bit ``m % 8`` of plane ``m // 8``."""

    planes: np.ndarray
    members: int

    def masks(self, keys: np.ndarray) -> np.ndarray:
        """Return bitmasks of the members that may contain each well-mixed 64-bit key, with one row per plane."""
        return reduce(
            np.bitwise_and,
            (
                self.planes.take(slots, 1)
                for slots in _slot_indices(keys, self.planes.shape[1])
            ),
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each member's filter."""
        return np.array(
            [
                member_bits(self.planes, member).mean() ** NUM_HASHES
                for member in range(self.members)
            ]
        )


def member_bits(masks: np.ndarray, member: int) -> np.ndarray:
    """Return whether the given member's bit is set in each mask."""
    return (masks[member // 8] & (1 << member % 8)) != 0


def build_filter(
    df: DataFrame, num_members: int, num_slots: int, max_bytes: int = MAX_BYTES
) -> SlicedBloomFilter:
    """Build a filter with about ``num_slots`` slots from the ``key`` and ``member`` columns.

    Its size is capped at ``max_bytes``, so it is safe to broadcast. An overloaded filter has more false positives,
    but never false negatives.
    """
    num_planes = max(math.ceil(num_members / 8), 1)
    width = 2 ** min(
        max(num_slots - 1, 1).bit_length(),
        max(max_bytes // num_planes, 2).bit_length() - 1,
    )

    def insert(batches: Batches, planes: np.ndarray) -> None:
        for batch in batches:
            plane, bit = np.divmod(batch["member"].to_numpy(), 8)
            for slots in _slot_indices(batch["key"].to_numpy().view(np.uint64), width):
                np.bitwise_or.at(planes, (plane, slots), (1 << bit).astype(np.uint8))

    planes = aggregate_arrays(
        df.select("key", "member"), insert, (num_planes, width), np.uint8, np.bitwise_or
    )
    return SlicedBloomFilter(planes, num_members)


def _slot_indices(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for hash_index in range(NUM_HASHES):
        yield ((keys >> (hash_index * 64 // NUM_HASHES)) & (width - 1)).view(np.int64)
