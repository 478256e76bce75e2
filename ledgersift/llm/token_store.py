"""Store a corpus's token ids as wavelet-matrix shards, which serve as both training data and a search index.

A store is a folder with two Parquet tables:

- ``shards`` has one single-row, zstd-compressed file per shard, holding its document ids and lengths and the bit
  planes of its tokens. Documents never span shards, and shards are ordered by ``doc_id``.
- ``offsets`` has the global position of each shard's first token. It is written last, so its presence marks the
  store as complete.

Both are written through Spark's output committer, so any file system works and task retries leave no partial files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgersift.functions.arrays import Batches
from ledgersift.llm import wavelet
from ledgersift.llm.encoding import Encoder
from ledgersift.llm.frames import select_docs_with_id
from ledgersift.llm.ragged import lengths_to_offsets
from ledgersift.llm.texts import BATCH_BYTES, split_text_batches, map_texts
from ledgersift.operators.ordering import running_totals
from ledgersift.runtime import lookup_join, task_count_for_rows

SHARD_TOKENS = 2**22
TEXT_BYTES_PER_TASK = 2**27
SHARDS_PER_TASK = 2**24

SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>"
OFFSET_SCHEMA = "shard long, start long, end long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text in full, append ``eos_id``, and write a new store in ascending ``doc_id`` order.

    A shard ends with the document that brings it to ``shard_tokens``, so long texts are never split. Null or empty
    text encodes to just ``eos_id``. Rows with duplicate ids are all written, ordered by text. Rows with a null id
    are dropped, and empty input produces an empty store. ``tokenizer_file`` is only needed on the driver.
    """
    if eos_id < 0 or shard_tokens < 1:
        raise ValueError(
            "end_id must not be negative, and shard_tokens must be positive"
        )
    spark = docs.sparkSession
    docs = select_docs_with_id(docs)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    max_token_id = max(
        eos_id, 1, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
    )

    def tokenize(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in split_text_batches(batches, BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(
                ids.astype(np.min_scalar_type(max_token_id)), doc_offsets[1:], eos_id
            )
            yield batch["doc_id"].to_numpy().copy(), np.diff(doc_offsets) + 1, ids

    def build_shards(batches: Batches) -> Batches:
        first_shard = TaskContext.get().partitionId() * SHARDS_PER_TASK
        for shard, (doc_ids, lengths, ids) in enumerate(
            _group_into_shards(tokenize(batches), shard_tokens), first_shard
        ):
            planes = wavelet.encode_bit_planes(ids, max_token_id.bit_length())
            row = {
                "shard": shard,
                "n_tokens": len(ids),
                "doc_ids": doc_ids,
                "doc_tokens": lengths,
                "planes": planes,
            }
            yield pa.RecordBatch.from_pylist([row])

    n_tasks = task_count_for_rows(
        spark,
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        TEXT_BYTES_PER_TASK,
    )
    sorted_docs = docs.repartitionByRange(n_tasks, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_texts(sorted_docs, build_shards, SHARD_SCHEMA).write.options(
        **SHARD_WRITE_OPTIONS
    ).parquet(f"{folder}/shards")
    store = TokenStore(spark, folder)
    totals = running_totals(
        store.shards().select("shard", "n_tokens"), [], "shard", ["n_tokens"]
    )
    offsets = totals.selectExpr(
        "shard", "running_n_tokens - n_tokens AS start", "running_n_tokens AS end"
    )
    offsets.hint("rebalance").write.parquet(f"{folder}/offsets")
    return store


@dataclass(frozen=True)
class Shard:
    """A shard loaded on an executor. ``bounds`` holds the shard-local token offsets of its documents."""

    start: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    planes: list[bytes]

    def matrix(self) -> wavelet.WaveletMatrix:
        return wavelet.WaveletMatrix(self.planes, int(self.bounds[-1]))

    def token_rows(
        self, positions: np.ndarray, tokens: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build columns with the global position, document id and in-document offset of the given tokens."""
        doc_idx = np.searchsorted(self.bounds, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_idx],
            "offset": positions - self.bounds[doc_idx],
            "token": tokens,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Queries run as Spark jobs that process each shard independently."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the ``shards`` table."""
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def offsets(self) -> DataFrame:
        """Read the global ``start`` and exclusive ``end`` token positions of each ``shard``."""
        return self.spark.read.schema(OFFSET_SCHEMA).parquet(f"{self.folder}/offsets")

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens``, and ``ids`` packed as little-endian uint32."""

        def unpack(shard: Shard) -> Iterator[dict]:
            ids = wavelet.decode(shard.planes, int(shard.bounds[-1])).astype("<u4")
            buffers = [
                None,
                pa.py_buffer((4 * shard.bounds).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }

        return self._ask(
            self.shards(), unpack, "doc_id long, start long, n_tokens long, ids binary"
        )

    def manifest(self) -> DataFrame:
        """Return ``documents`` with ``ids`` replaced by its unsigned CRC-32 checksum, ``ids_crc32``."""
        return self.documents().select(
            "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions ``[start, end)``, reading only the shards that overlap the range."""

        def read_range(shard: Shard) -> Iterator[dict]:
            matrix = shard.matrix()
            local_range = range(
                max(start - shard.start, 0), min(end - shard.start, matrix.length)
            )
            for chunk_start in local_range[:: wavelet.CHUNK_SIZE]:
                positions = np.arange(
                    chunk_start, min(chunk_start + wavelet.CHUNK_SIZE, local_range.stop)
                )
                yield shard.token_rows(positions, matrix.access(positions))

        overlapping = self.offsets().filter(
            (F.col("start") < end) & (F.col("end") > start)
        )
        first_shard, last_shard = overlapping.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards = self.shards().filter(F.col("shard").between(first_shard, last_shard))
        return self._ask(
            shards, read_range, "position long, doc_id long, offset long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count ``occurrences`` of each ``token`` with two rank queries per plane. An empty store returns no rows."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            counts = map(shard.matrix().count, unique_tokens)
            yield {
                "token": np.array(unique_tokens, np.int64),
                "occurrences": np.fromiter(counts, np.int64),
            }

        shard_counts = self._ask(
            self.shards(), count_tokens, "token long, occurrences long"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def locate(shard: Shard) -> Iterator[dict]:
            positions = shard.matrix().locate(token)
            yield shard.token_rows(positions, np.full(len(positions), token))

        return self._ask(
            self.shards(), locate, "position long, doc_id long, offset long, token long"
        )

    def _ask(
        self, shards: DataFrame, query: Callable[[Shard], Iterator[dict]], schema: str
    ) -> DataFrame:
        def run_query(batches: Batches) -> Batches:
            for batch in batches:
                for start, doc_ids, lengths, planes in zip(*batch.columns):
                    doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
                    shard = Shard(
                        start.as_py(),
                        doc_ids.values.to_numpy(),
                        doc_offsets,
                        planes.as_py(),
                    )
                    yield from map(pa.record_batch, query(shard))

        shards_with_offsets = lookup_join(shards, self.offsets(), "shard", "inner")
        return shards_with_offsets.select(
            "start", "doc_ids", "doc_tokens", "planes"
        ).mapInArrow(run_query, schema)


def _group_into_shards(
    batches: Iterator[tuple[np.ndarray, ...]], shard_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Regroup batches of document ids, lengths and tokens into shards without splitting documents."""
    parts, remaining = [], shard_tokens
    for doc_ids, lengths, ids in batches:
        while len(doc_ids):
            n_docs = np.searchsorted(np.cumsum(lengths), remaining) + 1
            n_tokens = lengths[:n_docs].sum()
            parts.append((doc_ids[:n_docs], lengths[:n_docs], ids[:n_tokens]))
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[n_tokens:]
            remaining = remaining - n_tokens
            if remaining <= 0:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts, remaining = [], shard_tokens
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))
