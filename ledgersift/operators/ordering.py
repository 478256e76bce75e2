"""Grouped counts, running totals and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.functions.draws import SEED
from ledgersift.functions.literals import double_array_literal
from ledgersift.runtime import materialize, summary_task_count, task_count_for_rows

ROWS_PER_TASK = 2_000_000
ROWS_PER_PARTIAL_COUNT = 2**16
RANGES_PER_TASK = 4
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 32

SKETCH_ACCURACY = 2000
MAX_COLLECTED_VALUES = 50_000


def with_range_bucket(
    df: DataFrame, column: str, boundaries: Iterable[float]
) -> DataFrame:
    """Bucket a numeric column into ``range_no``, which increases at each boundary. Nulls go in the lowest bucket.

    Uses a binary search with one projection per level, so it stays within whole-stage codegen.
    """
    boundaries = sorted(set(boundaries))
    stride = 2 ** len(boundaries).bit_length()
    boundaries += boundaries[-1:] * (stride - 1 - len(boundaries))
    bucketed_df = df.withColumn("range_no", F.lit(0))
    bucket = F.col("range_no")
    while stride > 1:
        pivot = F.get(
            double_array_literal(
                df.sparkSession, boundaries[stride // 2 - 1 :: stride]
            ),
            bucket,
        )
        bucketed_df = bucketed_df.withColumn(
            "range_no", bucket * 2 + F.when(F.col(column) >= pivot, 1).otherwise(0)
        )
        stride //= 2
    return bucketed_df


def group_with_partial_counts(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Pre-aggregate duplicate rows into a ``copies`` count, then group by possibly high-cardinality or skewed keys.

    A plain aggregation holds every distinct key of a file split, and then of a shuffle partition. Here duplicates
    are counted in small chunks, and the task count scales with the number of partial counts, so task size stays
    bounded. Pre-aggregation is skipped if ``df`` already has a ``copies`` column.
    """
    if "copies" not in df.columns:
        df = df.mapInArrow(_count_duplicates, f"{df.schema.toDDL()}, copies bigint")
    counts_df = materialize(df)
    return counts_df.repartition(
        task_count_for_rows(df.sparkSession, counts_df.count(), ROWS_PER_TASK), *keys
    ).groupBy(*keys)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` for each of ``value_cols``, within each group of non-null ``keys``.

    ``order_col`` must be numeric and unique within a group. Rows are range-partitioned on it into buckets of
    roughly equal size, so the window runs within one bucket and then adds the total of the preceding buckets.
    The boundaries affect only how the work is distributed, never the result.
    """
    df = materialize(df)
    count = df.count()
    num_tasks = min(
        task_count_for_rows(df.sparkSession, count, ROWS_PER_TASK), MAX_RANGES
    )
    bucketed_df = with_range_bucket(
        df,
        order_col,
        _sample_range_boundaries(
            df, order_col, count, min(RANGES_PER_TASK * num_tasks, MAX_RANGES)
        ),
    )
    sort_order = F.desc if descending else F.asc

    offset_window = Window.partitionBy(*keys).orderBy(sort_order("range_no"))
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "range_no")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            "range_no",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "range_no")
        .orderBy(sort_order(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.repartition(num_tasks, *keys, "range_no")
        .join(offsets_df.hint("shuffle_hash"), [*keys, "range_no"])
        .withColumns(
            {
                f"running_{name}": F.col(f"running_{name}")
                + F.sum(name).over(running_window)
                for name in value_cols
            }
        )
        .drop("range_no")
    )


def interpolated_quantile(
    df: DataFrame, column: str, probability: float
) -> float | None:
    """Return the exact, linearly interpolated quantile of a column, ignoring nulls and NaNs."""
    exact_probability = Fraction(str(probability))

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            math.floor(exact_probability * (count - 1)),
            math.ceil(exact_probability * (count - 1)),
        ]

    count, values = _order_statistics(df, column, probability, get_adjacent_ranks)
    if not count:
        return None
    lower, upper = values
    if lower == upper:
        return lower
    if math.isinf(lower) or math.isinf(upper):
        return lower + upper
    return lower + float(exact_probability * (count - 1) % 1) * (upper - lower)


def discrete_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the smallest value in a column whose empirical CDF is at least ``probability``."""
    count, values = _order_statistics(
        df,
        column,
        probability,
        lambda count: [max(math.ceil(Fraction(str(probability)) * count) - 1, 0)],
    )
    return values[0] if count else None


def _count_duplicates(batches: Batches) -> Batches:
    for first_batch in batches:
        buffer = [first_batch]
        num_rows = first_batch.num_rows
        while (
            num_rows < ROWS_PER_PARTIAL_COUNT
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            num_rows += batch.num_rows
        columns = first_batch.schema.names
        counts = (
            pa.Table.from_batches(buffer)
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "copies"]
        ).to_batches()


def _sample_range_boundaries(
    df: DataFrame, column: str, count: int, num_ranges: int
) -> list[float]:
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(count, 1))
    sample = sorted(
        value
        for (value,) in df.select(column).dropna().sample(fraction, SEED).collect()
    )
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _order_statistics(
    df: DataFrame,
    column: str,
    probability: float,
    get_ranks: Callable[[int], list[int]],
) -> tuple[int, list[float]]:
    """Return the number of values and the exact values at zero-based ranks next to the given quantile.

    The first scan bounds the quantile with a sketch. The second counts each distinct value within the bounds,
    and aggregates the values below and above them into one bucket each.
    """
    values_df = df.select(F.col(column).alias("value")).dropna()
    margin = 3 / SKETCH_ACCURACY
    probabilities = [max(probability - margin, 0.0), min(probability + margin, 1.0)]
    sketch = F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    count, bounds = (
        values_df.coalesce(summary_task_count(df.sparkSession))
        .agg(F.count("*"), sketch)
        .first()
    )
    if not count:
        return 0, []

    value, ranks = F.col("value"), get_ranks(count)
    buckets_df = (
        values_df.groupBy(
            (value < bounds[0]).alias("below"), F.when(value.between(*bounds), value)
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("size"),
        )
        .select("low", "high", "size")
    )
    if 3 * margin * count <= MAX_COLLECTED_VALUES:
        buckets = sorted(buckets_df.collect())
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
    else:
        rank_filter = (
            f"running_size > {min(ranks)} AND running_size - size <= {max(ranks)}"
        )
        buckets = sorted(
            running_totals(buckets_df, [], "low", ["size"])
            .filter(rank_filter)
            .collect()
        )
        cumulative_counts = [bucket.running_size for bucket in buckets]

    def get_value_at(rank: int) -> float:
        bucket, end = next(
            (bucket, end)
            for bucket, end in zip(buckets, cumulative_counts)
            if end > rank
        )
        if bucket.low != bucket.high and end - bucket.size < rank < end - 1:
            raise RuntimeError(f"The values of {column} changed between two scans")
        return bucket.high if rank == end - 1 else bucket.low

    return count, [get_value_at(rank) for rank in ranks]
