"""Build the word shingle sets of a corpus, ordered by ascending document frequency.

A corpus has about as many shingles as words, and nearly all occur once. They are therefore shuffled as packed,
compressed batches rather than as rows, and only those shared by multiple documents are regrouped by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.llm.frames import settle
from ledgersift.llm.parcels import PACKED_RECORDS_SCHEMA, BucketRouter
from ledgersift.llm.ragged import (
    lengths_to_offsets,
    change_mask,
    segment_distinct,
    mix64,
    concat_ranges,
    to_lists,
)
from ledgersift.llm.texts import SPACE, TextBatch, map_texts, read_texts
from ledgersift.runtime import task_count_for_rows

POSTINGS_PER_BUCKET = 2**20
BUCKETS_PER_TASK = 4
# Minimum occurrences within a bucket-sized chunk of consecutive postings for a shingle to be a hot key candidate.
HOT_REPEATS = 8
HOT_SHINGLES = 2**17


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets of a corpus. ``sizes`` has ``doc_id`` and ``n_shingles`` for every document.

    ``sets`` has only the documents with enough shared shingles to be match candidates: their ``id``, their
    ``size``, and their ``shared`` shingles in a global order of ascending document frequency.
    """

    sizes: DataFrame
    sets: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, min_shared_ratio: Fraction
) -> ShingleSets:
    """Build sets of 64-bit shingle hashes, keeping those that share at least ``min_shared_ratio`` of their members.

    A first pass computes set sizes and finds hot shingles, a bounded number of which are broadcast. To avoid skew,
    their postings are bucketed by document and all others by shingle, so buckets stay small and counts stay exact.
    """
    stats = settle(
        map_texts(
            docs,
            lambda batches: _collect_shingle_stats(_iter_postings(batches, width)),
            "doc_ids array<long>, sizes array<long>, shingles array<long>, counts array<long>",
        )
    )
    sizes = stats.selectExpr("inline(arrays_zip(doc_ids, sizes))").toDF(
        "doc_id", "n_shingles"
    )
    n_buckets = max(
        math.ceil(
            (sizes.agg(F.sum("n_shingles")).first()[0] or 0) / POSTINGS_PER_BUCKET
        ),
        1,
    )
    n_tasks = task_count_for_rows(docs.sparkSession, n_buckets, BUCKETS_PER_TASK)
    n_buckets = n_tasks * math.ceil(n_buckets / n_tasks)
    repeated = (
        stats.selectExpr("inline(arrays_zip(shingles, counts))")
        .groupBy("shingles")
        .agg(F.sum("counts"))
    )
    hottest = (
        repeated.toDF("shingle", "count")
        .orderBy(F.desc("count"), "shingle")
        .limit(HOT_SHINGLES)
        .toArrow()
    )
    hot_keys = docs.sparkSession.sparkContext.broadcast(hottest.combine_chunks())

    def document_hash(postings: np.ndarray) -> np.ndarray:
        return mix64(postings[1].view(np.uint64))

    def skew_aware_hash(postings: np.ndarray) -> np.ndarray:
        is_hot = pc.is_in(pa.array(postings[0]), hot_keys.value["shingle"]).to_numpy(
            False
        )
        hashes = postings[0].astype(np.uint64)
        hashes[is_hot] = document_hash(postings[:, is_hot])
        return hashes

    shingle_router = BucketRouter(3, skew_aware_hash, n_buckets, n_tasks)
    doc_router = BucketRouter(4, document_hash, n_buckets, n_tasks)

    def pack_postings(batches: Batches) -> Batches:
        for doc_ids, sizes, shingles in _iter_postings(batches, width):
            yield shingle_router.pack(
                np.stack([shingles, np.repeat(doc_ids, sizes), np.repeat(sizes, sizes)])
            )

    def count_shared(postings: np.ndarray) -> pa.RecordBatch:
        shingles, inverse, counts = np.unique(
            postings[0], return_inverse=True, return_counts=True
        )
        hot_counts = hot_keys.value["count"].take(
            pc.index_in(pa.array(shingles), hot_keys.value["shingle"])
        )
        counts = pc.coalesce(hot_counts, pa.array(counts)).to_numpy()[inverse]
        return doc_router.pack(np.vstack([postings[:, counts > 1], counts[counts > 1]]))

    def build_sets(postings: np.ndarray) -> pa.RecordBatch:
        postings = postings[:, np.lexsort(postings[[0, 3, 1]])]
        shingles, doc_ids, sizes, _ = postings[:, change_mask(postings[0], postings[1])]
        doc_starts = np.flatnonzero(change_mask(doc_ids))
        offsets = np.append(doc_starts, len(doc_ids))
        sizes = np.maximum(np.maximum.reduceat(sizes, doc_starts), np.diff(offsets))
        sets = pa.record_batch(
            {
                "id": doc_ids[doc_starts],
                "size": sizes,
                "shared": to_lists(shingles, offsets),
            }
        )
        return sets.filter(
            np.diff(offsets) * min_shared_ratio.denominator
            >= sizes * min_shared_ratio.numerator
        )

    shared = shingle_router.deliver(
        map_texts(docs, pack_postings, PACKED_RECORDS_SCHEMA),
        count_shared,
        PACKED_RECORDS_SCHEMA,
    )
    return ShingleSets(
        sizes,
        settle(
            doc_router.deliver(
                shared, build_sets, "id long, size long, shared array<long>"
            )
        ),
    )


def distinct_shingles(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets into them.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text with no words produces none.
    """
    lowered = texts.codes | ((texts.codes - ord("A") < 26).view(np.uint8) << 5)
    starts, ends, offsets = texts.spans(~texts.are(SPACE))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingle_starts = concat_ranges(offsets[:-1], counts)
    hasher = texts.hasher(texts.hasher(lowered)(starts, ends))
    return segment_distinct(
        hasher(
            shingle_starts,
            shingle_starts + np.repeat(np.minimum(n_words, width), counts),
        ),
        lengths_to_offsets(counts),
    )


def _iter_postings(batches: Batches, width: int) -> Iterable[tuple[np.ndarray, ...]]:
    """Yield document ids, set sizes and shingles in chunks of about ``POSTINGS_PER_BUCKET`` postings."""
    parts, n_buffered = [], 0
    for batch, texts in read_texts(batches):
        shingles, offsets = distinct_shingles(texts, width)
        parts.append(
            (
                batch["doc_id"].to_numpy().copy(),
                np.diff(offsets),
                shingles.view(np.int64),
            )
        )
        n_buffered += len(shingles) + len(texts)
        if n_buffered >= POSTINGS_PER_BUCKET:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts, n_buffered = [], 0
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


def _collect_shingle_stats(postings: Iterable[tuple[np.ndarray, ...]]) -> Batches:
    for doc_ids, sizes, shingles in postings:
        shingles, counts = np.unique(shingles, return_counts=True)
        columns = [
            doc_ids,
            sizes,
            shingles[counts >= HOT_REPEATS],
            counts[counts >= HOT_REPEATS],
        ]
        lists = [to_lists(column, np.array([0, len(column)])) for column in columns]
        yield pa.record_batch(lists, ["doc_ids", "sizes", "shingles", "counts"])
