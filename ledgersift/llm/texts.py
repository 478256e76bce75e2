"""Executor-side helpers for processing batches of documents as arrays of code points."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.functions.arrays import Batches
from ledgersift.llm.ragged import (
    HashPowers,
    SpanHasher,
    lengths_to_offsets,
    change_mask,
    find_runs,
)

# Character class bit flags. SPACE is ASCII whitespace: U+0009 to U+000D, and U+0020.
SPACE, LETTER, UPPER, DIGIT = 1, 2, 4, 8

# Small enough for a text batch's working arrays to fit in the CPU cache.
TEXT_BLOCK_BYTES = 2**18
BATCH_BYTES = 2**22
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class CodePointTable:
    """Lookup tables for the character class and lowercase form of every code point."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        self.kinds = np.zeros(len(code_points), np.uint8)
        self.kinds[[*range(0x09, 0x0E), 0x20]] = SPACE
        self.kinds[np.strings.isdecimal(characters)] = DIGIT
        letters = np.flatnonzero(np.strings.isalpha(characters))
        uppercase = letters[np.strings.isupper(characters[letters])]
        self.kinds[letters] = LETTER
        self.kinds[uppercase] |= UPPER
        self.lower = code_points.copy()
        self.lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]


class TextBatch:
    """A batch of concatenated texts, each terminated by a newline. Null text is treated as empty.

    ``codes`` and ``kinds`` have one entry per code point, and text ``i`` starts at ``bounds[i]``.
    """

    def __init__(
        self, texts: list[str], code_table: CodePointTable, powers: HashPowers
    ) -> None:
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds = code_table.kinds.take(self.codes)
        self.bounds = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        self._alphabet, self._powers = code_table, powers

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def are(self, flags: int) -> np.ndarray:
        """Return a mask of the code points in any of the character classes set in ``flags``."""
        return (self.kinds & flags) != 0

    def lower(self) -> np.ndarray:
        """Return the lowercased code points, mapped one-to-one so offsets are preserved."""
        return self._alphabet.lower.take(self.codes)

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text offsets of the runs in ``mask``, which must exclude newlines."""
        starts, ends = find_runs(mask)
        return starts, ends, np.searchsorted(starts, self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` in each text, including its trailing newline."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)

    def hasher(self, values: np.ndarray) -> SpanHasher:
        """Return a callable that hashes spans of ``values``, such as this batch's code points or word hashes."""
        return SpanHasher(values, self._powers)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over rows with long texts while keeping memory usage low.

    Sets a small Arrow batch byte limit on the session unless one is already configured. Each task first releases
    unused Arrow memory left in its worker by earlier tasks.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))

    def release_memory_and_run(batches: Batches) -> Batches:
        pa.default_memory_pool().release_unused()
        return func(batches)

    return df.mapInArrow(release_memory_and_run, schema)


def split_text_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches into non-empty slices with about ``target_bytes`` of ``text`` each. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        starts = np.flatnonzero(
            change_mask(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings; invalid UTF-8 becomes replacement characters."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast(pa.large_binary()).to_numpy(False)
    ]


def read_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield small batches of rows, each paired with the ``TextBatch`` of its ``text`` column."""
    code_table, powers = None, HashPowers()
    for batch in split_text_batches(batches, TEXT_BLOCK_BYTES):
        code_table = code_table or CodePointTable()
        yield batch, TextBatch(decode_strings(batch["text"]), code_table, powers)
