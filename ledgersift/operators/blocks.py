"""Pack training rows into compressed blocks, for iterative fits that scan the same rows many times.

Spark passes a block to a task as a single binary value, which avoids per-element conversion on every scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.arrays import Batches, slice_batches, to_matrix

ROWS_PER_BLOCK = 8192
BLOCK_SCHEMA = "label int, fold int, size int, width int, numbers binary"

_CODEC = "lz4"


class Block(NamedTuple):
    """Rows that share a label and fold, each with a uniform random draw and a frequency weight."""

    label: int
    fold: int
    features: np.ndarray
    draws: np.ndarray
    weights: np.ndarray


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack rows of ``label``, ``fold``, ``features`` and ``draw`` into blocks, without a shuffle."""
    return df.select("label", "fold", "features", "draw").mapInArrow(
        lambda batches: pack(_group_by_label_and_fold(batches)), BLOCK_SCHEMA
    )


def pack(blocks: Iterable[Block]) -> Batches:
    """Regroup blocks so that all but the last of each label and fold are full, and compress them."""
    buffers = defaultdict(list)
    for label, fold, *columns in blocks:
        buffer = buffers[label, fold]
        if len(matrix := np.column_stack(columns)):
            buffer.append(matrix)
        while sum(map(len, buffer)) > ROWS_PER_BLOCK:
            matrix = np.vstack(buffer)
            yield _compress_block(label, fold, matrix[:ROWS_PER_BLOCK])
            buffer[:] = [matrix[ROWS_PER_BLOCK:].copy()]
    for (label, fold), buffer in buffers.items():
        if buffer:
            yield _compress_block(label, fold, np.vstack(buffer))


def unpack_blocks(batches: Batches) -> Iterator[Block]:
    """Decompress the blocks produced by ``pack``, one at a time."""
    for batch in batches:
        for *header, compressed in zip(
            *(batch[name] for name in ("label", "fold", "size", "width", "numbers"))
        ):
            label, fold, size, width = (value.as_py() for value in header)
            matrix = np.frombuffer(
                pa.decompress(compressed.as_buffer(), 8 * size * width, _CODEC)
            ).reshape(width, size)
            yield Block(label, fold, matrix[:-2].T, matrix[-2], matrix[-1])


def _group_by_label_and_fold(batches: Batches) -> Iterator[Block]:
    for batch in slice_batches(batches, 2 * ROWS_PER_BLOCK):
        features = to_matrix(batch["features"])
        labels, folds, draws = (
            batch[name].to_numpy() for name in ("label", "fold", "draw")
        )
        group_keys = 2 * folds + labels
        for group_key in np.unique(group_keys).tolist():
            indices = np.flatnonzero(group_keys == group_key)
            yield Block(
                group_key % 2,
                group_key // 2,
                features[indices],
                draws[indices],
                np.ones(len(indices)),
            )


def _compress_block(label: int, fold: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Compress a block in column-major order, since many features have low cardinality."""
    header = {
        "label": label,
        "fold": fold,
        "size": matrix.shape[0],
        "width": matrix.shape[1],
    }
    columns = {name: pa.array([value], pa.int32()) for name, value in header.items()}
    return pa.record_batch(
        columns | {"numbers": [pa.compress(matrix.T.copy(), _CODEC, asbytes=True)]}
    )
