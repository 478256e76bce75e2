"""Seeded, exact-size sampling and splitting without shuffling the rows."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.draws import SEED, seeded_hash
from ledgersift.functions.literals import collection_literal
from ledgersift.runtime import collect_bounded

TEST_FRACTION = 0.2

BITS_PER_SCAN = 12
MAX_LISTED_TICKETS = 2**14
MAX_COUNTED_RANGES = 2**20
ROWS_PER_WINDOW = 2**20
_FIRST_SHIFT = 64 - BITS_PER_SCAN


class ExactSampler:
    """Assigns each row a seeded hash and finds the hash cutoffs that select an exact number of rows.

    Hashes are bucketed into a histogram by prefix. Only the bucket containing a cutoff is recounted at a finer
    granularity, so a few narrow scans find the cutoff at any data size, and sampling itself is just a filter.
    IDs must be unique.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        salt: str,
        seed: int = SEED,
        stratum: str | None = None,
    ) -> None:
        self._rows = df
        self._ticket = seeded_hash(id_column, salt, seed)
        self._stratum = F.col(stratum) if stratum else F.lit(None).cast("int")
        self._histogram = self._count(df, _FIRST_SHIFT)
        self.sizes = {
            key: sum(counts.values()) for key, counts in self._histogram.items()
        }
        self.size = sum(self.sizes.values())

    def winners(self, quotas: Mapping[object, int]) -> Column:
        """Return a predicate that selects exactly each stratum's quota, or all of its rows if there are fewer."""
        full_strata = [
            key for key, size in self.sizes.items() if quotas.get(key, 0) >= size
        ]
        partial_quotas = {
            key: quota
            for key, quota in quotas.items()
            if 0 < quota < self.sizes.get(key, 0)
        }
        cutoffs = self._cutoffs(partial_quotas) if partial_quotas else {}
        return _any(
            [
                *(self._stratum.eqNullSafe(key) for key in full_strata),
                *(
                    self._stratum.eqNullSafe(key) & (self._ticket <= cutoff)
                    for key, cutoff in cutoffs.items()
                ),
            ]
        )

    def sample(self, size: int) -> DataFrame:
        """Sample exactly ``size`` rows from each stratum, or all of its rows if there are fewer."""
        return self._rows.filter(self.winners(dict.fromkeys(self.sizes, size)))

    def shuffled(self, index_column: str) -> DataFrame:
        """Add ``index_column``, a contiguous zero-based row index in hash order.

        Rows are sorted within hash buckets. The bucket count grows with the data to keep window partitions small.
        """
        prefix_offset = 2 ** (BITS_PER_SCAN - 1)
        strata = self._histogram.values()
        sizes = (
            sum(counts.get(prefix, 0) for counts in strata)
            for prefix in range(-prefix_offset, prefix_offset)
        )
        starts = collection_literal(list(accumulate(sizes, initial=0)), "array<bigint>")
        extra_bits = (self.size // (2 * prefix_offset * ROWS_PER_WINDOW)).bit_length()
        bucketed_df = self._rows.withColumn(
            "ticket_range", F.shiftright(self._ticket, _FIRST_SHIFT - extra_bits)
        )
        prefix = (F.shiftright("ticket_range", extra_bits) + prefix_offset).cast("int")
        row_index = (
            starts[prefix]
            + F.row_number().over(
                Window.partitionBy("ticket_range").orderBy(self._ticket)
            )
            - 1
        )
        if extra_bits:
            offset = F.sum("count").over(
                Window.partitionBy(prefix).orderBy("ticket_range")
            ) - F.col("count")
            offsets = (
                bucketed_df.groupBy("ticket_range")
                .count()
                .select("ticket_range", offset.alias("tickets_ahead"))
            )
            bucketed_df = bucketed_df.join(offsets, "ticket_range")
            row_index = row_index + F.col("tickets_ahead")
        return bucketed_df.select(*self._rows.columns, row_index.alias(index_column))

    def _cutoffs(self, places: Mapping[object, int]) -> dict[object, int]:
        """Find the hash at the given one-based rank in each stratum."""
        histogram, shift = self._histogram, _FIRST_SHIFT
        while True:
            locations = {
                key: _locate_rank(histogram[key], rank) for key, rank in places.items()
            }
            prefixes = {key: prefix for key, (prefix, _) in locations.items()}
            if shift == 0:
                return prefixes
            places = {key: rank for key, (_, rank) in locations.items()}
            in_cutoff_bucket = _any(
                self._stratum.eqNullSafe(key)
                & (F.shiftright(self._ticket, shift) == prefix)
                for key, prefix in prefixes.items()
            )
            max_bucket_size = max(
                histogram[key][prefix] for key, prefix in prefixes.items()
            )
            shift = (
                0
                if max_bucket_size <= MAX_LISTED_TICKETS
                else max(shift - BITS_PER_SCAN, 0)
            )
            histogram = self._count(self._rows.filter(in_cutoff_bucket), shift)

    def _count(self, df: DataFrame, shift: int) -> dict[object, dict[int, int]]:
        prefixes = df.select(
            self._stratum.alias("stratum"),
            F.shiftright(self._ticket, shift).alias("prefix"),
        )
        counts = prefixes.groupBy("stratum", "prefix").count()
        histogram = defaultdict(dict)
        for key, prefix, size in collect_bounded(
            counts, MAX_COUNTED_RANGES, "ticket ranges"
        ):
            histogram[key][prefix] = size
        return histogram


def _locate_rank(counts: Mapping[int, int], place: int) -> tuple[int, int]:
    """Return the prefix of the bucket containing the row at rank ``place``, and the row's rank in that bucket."""
    for prefix in sorted(counts):
        if place <= counts[prefix]:
            return prefix, place
        place -= counts[prefix]
    raise RuntimeError("The rows changed between two scans")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sample_exact(
    df: DataFrame, size: int, id_column: str = "txn_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return ExactSampler(df, id_column, "sample", seed).sample(size)


def train_quotas(
    legit_count: int, fraud_count: int, test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Return the training row count per label, rounding the test size up and preserving the fraud rate."""
    total_count = legit_count + fraud_count
    train_count = total_count - math.ceil(Fraction(str(test_fraction)) * total_count)
    train_fraud_count = math.ceil(
        Fraction(train_count * fraud_count, total_count or 1) - Fraction(1, 2)
    )
    return {0: train_count - train_fraud_count, 1: train_fraud_count}


def split_stratified(
    df: DataFrame,
    id_column: str = "txn_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/test ``split`` column with exact per-class counts. ``label`` must be 0 or 1."""
    sampler = ExactSampler(df, id_column, "split", seed, stratum="label")
    quotas = train_quotas(
        sampler.sizes.get(0, 0), sampler.sizes.get(1, 0), test_fraction
    )
    return df.withColumn(
        "split", F.when(sampler.winners(quotas), "train").otherwise("test")
    )


def stratified_folds(
    df: DataFrame, num_folds: int, id_column: str = "txn_id", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Each ``label`` is split evenly, with any remainder in the lowest folds."""
    sampler = ExactSampler(df, id_column, "folds", seed, stratum="label")

    def is_fold_at_least(fold: int) -> Column:
        sizes = sampler.sizes.items()
        quotas = {
            label: size // num_folds * fold + min(size % num_folds, fold)
            for label, size in sizes
        }
        return (~sampler.winners(quotas)).cast("int")

    return df.withColumn(
        "fold", sum(map(is_fold_at_least, range(1, num_folds)), F.lit(0))
    )
