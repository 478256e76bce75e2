"""DataFrame helpers for the corpus operators: working tables, document joins and per-task array aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.llm.ragged import change_mask
from ledgersift.runtime import (
    BROADCAST_BYTES,
    get_parallelism,
    materialize,
    summary_task_count,
)

MATERIALIZE_CONF_KEYS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
ROW_OVERHEAD_BYTES = 48
STRIPE_BYTES = 2**15
TALLY_KEYS = 2**20
KEY_COUNT_SCHEMA = "key long, member int, count long"


def select_docs_with_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the given columns, dropping rows with a null id."""
    return docs.select(F.col("doc_id").cast("long"), "text", *columns).filter(
        "doc_id IS NOT NULL"
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("long")
    ).filter("label IN (0, 1)")
    return (
        valid_labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a working table in the shared directory.

    The write forces skew join optimisation, even if that adds a shuffle, and cleans up shuffle files afterwards.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for conf_key in MATERIALIZE_CONF_KEYS:
            stack.callback(conf.set, conf_key, conf.get(conf_key))
            conf.set(conf_key, "true")
        return materialize(df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    The aggregate is materialized first, because Spark cannot split a hot key if the join runs in the same stage.
    """
    return df.join(settle(agg_df), key, how)


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a materialized lookup table on ``doc_id``.

    The lookup table is broadcast if its estimated size is small, so no text is shuffled. Otherwise a shuffle hash
    join partitions both sides by id, which is evenly distributed, and streams the texts without sorting them.
    """
    size_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return docs.join(
        lookup_df.hint(
            "broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash"
        ),
        "doc_id",
        how,
    )


def aggregate_arrays(
    df: DataFrame,
    accumulate: Callable[[Batches, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Run ``accumulate`` on each partition with a zero-initialised array, and combine the results element-wise.

    Partial arrays are merged in stripes on the executors, so the driver only collects the final array.
    """
    stripe_length = STRIPE_BYTES // np.dtype(dtype).itemsize

    def to_record_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array(
            [stripe.tobytes() for stripe in stripes.values()], pa.binary()
        )
        return pa.record_batch(
            [pa.array(list(stripes), pa.int64()), values], ["start", "stripe"]
        )

    def aggregate_partition(batches: Batches) -> Batches:
        flat = np.zeros(shape, dtype).ravel()
        accumulate(batches, flat.reshape(shape))
        stripes = {
            start: flat[start : start + stripe_length]
            for start in range(0, len(flat), stripe_length)
        }
        yield to_record_batch(
            {start: stripe for start, stripe in stripes.items() if stripe.any()}
        )

    def merge_partials(batches: Batches) -> Batches:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, raw in zip(
                batch["start"].to_pylist(), batch["stripe"].to_pylist()
            ):
                stripe = np.frombuffer(raw, dtype)
                stripes[start] = (
                    combine(stripes[start], stripe) if start in stripes else stripe
                )
        yield to_record_batch(stripes)

    spark = df.sparkSession
    schema = "start long, stripe binary"
    partials = df.coalesce(summary_task_count(spark)).mapInArrow(
        aggregate_partition, schema
    )
    result = np.zeros(shape, dtype).ravel()
    for start, raw in (
        partials.repartition(get_parallelism(spark), "start")
        .mapInArrow(merge_partials, schema)
        .collect()
    ):
        result[start : start + stripe_length] = np.frombuffer(raw, dtype)
    return result.reshape(shape)


def count_keys(member_keys: Iterable[tuple[int, np.ndarray]]) -> Batches:
    """Count 64-bit keys per class member within a task, yielding ``KEY_COUNT_SCHEMA`` rows for Spark to sum.

    Partial counts are flushed whenever the buffer exceeds a fixed size, to bound memory use.
    """
    buffers: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def compact() -> int:
        for member, partials in buffers.items():
            keys, counts = map(np.concatenate, zip(*partials))
            order = np.argsort(keys)
            group_starts = np.flatnonzero(change_mask(keys[order]))
            buffers[member] = [
                (
                    keys[order[group_starts]],
                    np.add.reduceat(counts[order], group_starts),
                )
            ]
        return sum(len(partials[0][0]) for partials in buffers.values())

    def flush() -> Batches:
        while buffers:
            member, [(keys, counts)] = buffers.popitem()
            members = np.full(len(keys), member, np.int32)
            yield pa.record_batch(
                [keys.view(np.int64), members, counts], ["key", "member", "count"]
            )

    n_uncompacted = 0
    for member, keys in member_keys:
        buffers.setdefault(member, []).append(np.unique(keys, return_counts=True))
        n_uncompacted += len(buffers[member][-1][0])
        if n_uncompacted > TALLY_KEYS:
            n_uncompacted = 0
            if compact() > TALLY_KEYS:
                yield from flush()
    compact()
    yield from flush()
