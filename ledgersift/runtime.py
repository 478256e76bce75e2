"""Spark runtime utilities: shared scratch storage, bounded collects, skew-aware joins and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce, wraps
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

BROADCAST_BYTES = 64 * 2**20
SALTED_KEYS, SALTS_PER_KEY = 500, 256
CONCURRENT_ACTIONS = 8
MIN_SUMMARY_TASKS = 4096
# Feature vector tables are by far the largest, so they justify a higher-compression codec than the default.
VECTOR_COMPRESSION = "zstd"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("working_block", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back to a temporary folder, which goes away with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="ledgersift-")).as_uri()
    file_system, path = hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/ledgersift/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table that survives executor loss, and read it back.

    The table is deleted when the enclosing ``working_tables`` block exits, or otherwise on application exit.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "work")
    rows.write.mode("errorifexists").parquet(scratch_dir, compression=compression)
    file_system, path = hadoop_path(rows.sparkSession, scratch_dir)
    if (stack := _cleanup_stack.get()) is None:
        file_system.deleteOnExit(path)
    else:
        stack.callback(file_system.delete, path, True)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def working_tables() -> Iterator[None]:
    """On exit, delete the temporary tables created by ``materialize`` within the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_and_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with working_tables():
        return outer_context.run(materialize, compute())


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator in ``materialize_and_cleanup``. Use when its result is far smaller than its intermediates."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        return materialize_and_cleanup(lambda: operator(*args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame for repeated scans within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for ``rows`` rows, rounded up to a multiple of the parallelism to avoid idle cores."""
    parallelism = get_parallelism(spark)
    return parallelism * max(math.ceil(rows / (parallelism * rows_per_task)), 1)


def summary_task_count(spark: SparkSession) -> int:
    """Return the partition count to coalesce a large input to before computing large partial aggregates.

    The number of sketches or matrices to merge then scales with cluster size rather than data volume.
    """
    return max(MIN_SUMMARY_TASKS, 4 * get_parallelism(spark))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as fitted parameters. Missing fields are null."""
    struct = StructType.fromDDL(schema)
    columns = {name: [record.get(name) for record in records] for name in struct.names}
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup table is broadcast if its estimated size is within ``BROADCAST_BYTES``. Otherwise the hot keys
    are salted to spread their rows across tasks; the remaining keys are too infrequent to cause much skew.
    """
    lookup_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)

    hot_keys = (
        rows.groupBy(F.xxhash64(key)).count().orderBy(F.desc("count")).take(SALTED_KEYS)
    )
    is_hot_key = F.xxhash64(key).isin([key_hash for key_hash, _ in hot_keys])
    salt_count = F.when(is_hot_key, SALTS_PER_KEY).otherwise(1)
    salted_df = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), salt_count))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")


def concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
