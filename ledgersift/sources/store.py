"""Partitioned Parquet tables with atomic writes.

Every write goes to a new versioned directory::

    <root>/write=00000002-replace-<stamp>-<nonce>/resampling=none/split=train/part-....parquet

Readers use only directories with a ``_SUCCESS`` marker, so a failed write leaves the previous rows visible,
and queries that are still reading them are unaffected. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.functions.literals import collection_literal
from ledgersift.runtime import hadoop_path, create_small_df

Key = tuple[str, ...]

APPENDS_PER_COMPACTION = 32

# The placeholder that Spark uses in directory names for an empty partition value.
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARQUET_OVERHEAD_OPTIONS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
    "parquet.size.statistics.enabled",
)


class Part(NamedTuple):
    """The data for one partition key in one committed write."""

    version: int
    stamp: str
    folder: str


class StoredTable:
    """A table that supports overwriting and appending by partition key.

    ``key`` lists non-null string partition columns; if it is empty, the whole table is overwritten.
    ``split_by`` adds subpartition columns for partition pruning. A write may carry a ``stamp``, an
    alphanumeric identifier of its inputs that lets a later run detect stale data.
    ``vectors`` lists numeric array columns that are never filtered on. Parquet dictionary encoding and
    statistics are disabled for them to avoid the per-element overhead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str] = (),
        split_by: Sequence[str] = (),
        compression: str | None = None,
        vectors: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = tuple(key)
        self._split_by = tuple(split_by)
        self._compression = compression
        self._options = {
            f"{option}#{name}.list.element": "false"
            for name in vectors
            for option in _PARQUET_OVERHEAD_OPTIONS
        }

    def replace(self, df: DataFrame, stamp: str = "") -> None:
        """Overwrite the partition keys present in ``df``, leaving all others unchanged."""
        self._write(df, "replace", stamp)

    def append(self, df: DataFrame, stamp: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", stamp)

    def compact(self) -> None:
        """Compact the active writes into one, keeping the latest stamp, once their count reaches a threshold.

        The threshold grows with the square root of the total number of writes, which balances the cost of
        rewriting against that of reading many directories.
        """
        parts = [part for key_parts in self.parts().values() for part in key_parts]
        if (
            parts
            and len({part.version for part in parts}) ** 2
            >= APPENDS_PER_COMPACTION * max(parts).version
        ):
            self.replace(self.read_parts(parts), max(parts).stamp)

    def keys(self, stamp: str | None = None) -> set[Key]:
        """Return the committed keys, optionally only those written with ``stamp``."""
        return {
            key
            for key, parts in self.parts().items()
            if any(stamp in (None, part.stamp) for part in parts)
        }

    def is_stored(self, *key: str, stamp: str | None = None) -> bool:
        """Return whether ``key`` (or an unkeyed table) has a committed write, optionally with ``stamp``."""
        return key in self.keys(stamp)

    def read(self, keys: Iterable[Key] | None = None) -> DataFrame:
        """Read the current rows for ``keys``, or for all keys by default."""
        parts_by_key = self.parts()
        selected_keys = parts_by_key if keys is None else set(keys)
        return self.read_parts(
            [part for key in selected_keys for part in parts_by_key.get(key, ())]
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read exactly these parts, ignoring any writes made since they were listed."""
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        df = reader.parquet(*(part.folder for part in parts))
        return df.selectExpr(
            *(
                f"coalesce({name}, '') AS {name}" if name in self._key else name
                for name in self._columns
            )
        )

    def parts(self, as_of_stamp: str | None = None) -> dict[Key, list[Part]]:
        """Return each key's latest overwrite and subsequent appends, oldest first.

        If ``as_of_stamp`` is given, writes with any other stamp are ignored, even if they are newer.
        """
        committed_dirs = {
            marker.rpartition("/")[0] for marker in self._glob("write=*/_SUCCESS")
        }
        parts_by_key: dict[Key, list[Part]] = {}
        write_pattern = f"write=*-*-{'*' if as_of_stamp is None else as_of_stamp}-*"
        for partition_dir in sorted(
            self._glob("/".join([write_pattern, *(f"{name}=*" for name in self._key)]))
        ):
            write_dir, *segments = partition_dir.rsplit("/", len(self._key))
            if write_dir in committed_dirs:
                version, mode, stamp = _parse_write_folder(write_dir)
                key = tuple(_partition_value(segment) for segment in segments)
                previous_parts = parts_by_key.get(key, []) if mode == "append" else []
                parts_by_key[key] = [
                    *previous_parts,
                    Part(version, stamp, partition_dir),
                ]
        return parts_by_key

    def unused_writes(self) -> list[str]:
        """List uncommitted and fully superseded write directories, which are safe to delete when no job is running."""
        active_dirs = {
            part.folder.rsplit("/", len(self._key))[0]
            for parts in self.parts().values()
            for part in parts
        }
        return sorted(set(self._glob("write=*")) - active_dirs)

    def _write(self, df: DataFrame, mode: str, stamp: str) -> None:
        if stamp and not stamp.isalnum():
            raise ValueError(f"A stamp holds only letters and digits, unlike {stamp!r}")
        version = 1 + max(
            (_parse_write_folder(write_dir)[0] for write_dir in self._glob("write=*")),
            default=0,
        )
        output_dir = (
            f"{self.root}/write={version:08d}-{mode}-{stamp}-{uuid.uuid4().hex[:8]}"
        )
        (
            df.select(*dict.fromkeys([*self._columns, *self._split_by]))
            .write.partitionBy(*self._key, *self._split_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**self._options)
            .parquet(output_dir, compression=self._compression)
        )

    def _glob(self, pattern: str) -> list[str]:
        file_system, path = hadoop_path(self.spark, f"{self.root}/{pattern}")
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        ]


class StampedTable(StoredTable):
    """A table that tracks a separate stamp per key, even when several keys are written together."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema, key, split_by=["stamp"])

    def replace(self, df: DataFrame, stamp: str = "") -> None:
        """Overwrite the keys present in ``df``, using the same stamp for all."""
        super().replace(df.withColumn("stamp", F.lit(stamp)), stamp)

    def replace_each(self, df: DataFrame, stamps: Mapping[Key, str]) -> None:
        """Overwrite the keys present in ``df``, each with its own stamp."""
        stamp_map = collection_literal(
            {"/".join(key): stamp for key, stamp in stamps.items()},
            "map<string, string>",
        )
        super().replace(df.withColumn("stamp", stamp_map[F.concat_ws("/", *self._key)]))

    def stamps(self) -> dict[Key, str]:
        """Return the stamp of every stored key."""
        stamp_segments = dict(
            path.rsplit("/", 1)
            for path in self._glob(f"write=*/{'*/' * len(self._key)}stamp=*")
        )
        return {
            key: _partition_value(stamp_segments.get(parts[-1].folder, ""))
            for key, parts in self.parts().items()
        }

    def stale(self, expected_stamps: Mapping[Key, str]) -> list[Key]:
        """Return the keys that are missing or whose stored stamp differs from the expected one."""
        stored_stamps = self.stamps()
        return [
            key
            for key, stamp in expected_stamps.items()
            if stored_stamps.get(key) != stamp
        ]


def _parse_write_folder(write_dir: str) -> tuple[int, str, str]:
    version, mode, stamp, _ = write_dir.rpartition("write=")[2].split("-")
    return int(version), mode, stamp


def _partition_value(segment: str) -> str:
    value = segment.partition("=")[2]
    return "" if value == _EMPTY_VALUE else unquote(value)


def export_csv(report: DataFrame, output_dir: str, *sort_cols: Column | str) -> str:
    """Write a small report (about one row per configuration) as a single sorted CSV file with a header.

    Each export goes to a new timestamped directory under ``output_dir``. Returns that directory's path.
    """
    path = f"{output_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    report.repartition(1).sortWithinPartitions(*sort_cols).write.csv(
        path, header=True, escape='"'
    )
    return path
