"""Derive weak token labels from document labels, for corpora without span annotations.

A *cue* is a token feature that occurs mostly in positive documents (label 1), significantly more often than chance.
Tokens in positive documents are labelled if they match a cue. Near-duplicate documents are removed first,
since repeated copies of a text would make any of its words look significant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.llm.bloom import SlicedBloomFilter, build_filter
from ledgersift.llm.crf import TokenFeatures
from ledgersift.llm.frames import (
    KEY_COUNT_SCHEMA,
    select_docs_with_id,
    join_by_id,
    deduplicate_labels,
    settle,
    count_keys,
)
from ledgersift.llm.ragged import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    to_lists,
)
from ledgersift.llm.shingles import distinct_shingles
from ledgersift.llm.texts import map_texts, read_texts
from ledgersift.runtime import working_tables

SPANS_TYPE = "array<struct<start: long, end: long>>"
SKETCH_WIDTH, SKETCH_SIZE = 3, 24
# A stem is counted once per distinct word that contains it, up to this limit per document.
WORDS_PER_DOCUMENT = 3
SLOTS_PER_CANDIDATE = 32


def label_cue_spans(
    docs: DataFrame,
    labels: DataFrame,
    min_precision: float = 0.5,
    max_cues: int = 2**16,
) -> DataFrame:
    """Return the ``text`` and ``spans`` of labelled documents: no spans for label 0, cue matches for label 1.

    At least ``min_precision`` of a cue's occurrences must be in positive documents. Features are counted over all
    labelled documents, and the ``max_cues`` most significant are used. Positive documents with no cue are dropped.
    """
    labelled = settle(
        join_by_id(select_docs_with_id(docs), settle(deduplicate_labels(labels)))
    )
    deduplicated = join_by_id(
        labelled, settle(_deduplicated_doc_ids(labelled)), "left_semi"
    )
    with working_tables():
        cues = _select_cues(deduplicated, min_precision, max_cues)

    def extract_spans(batches: Batches) -> Batches:
        for batch, texts in read_texts(batches):
            tokens = TokenFeatures(texts)
            matches = _match_cue_tokens(tokens, cues)
            bounds = np.searchsorted(matches, tokens.bounds)
            doc_starts = texts.bounds[parent_indices(bounds)]
            span_offsets = [
                tokens.starts[matches] - doc_starts,
                tokens.ends[matches] - doc_starts,
            ]
            spans = to_lists(
                pa.StructArray.from_arrays(span_offsets, ["start", "end"]), bounds
            )
            yield pa.record_batch({"text": batch["text"], "spans": spans}).filter(
                np.diff(bounds) > 0
            )

    annotated = map_texts(
        deduplicated.where("label = 1"),
        extract_spans,
        f"text string, spans {SPANS_TYPE}",
    )
    return settle(annotated).union(
        deduplicated.where("label = 0").select("text", F.array().cast(SPANS_TYPE))
    )


def _match_cue_tokens(tokens: TokenFeatures, cues: pd.Index) -> np.ndarray:
    """Return the indices of tokens that match a cue. A bigram counts only if neither token matches on its own."""
    is_cue = cues.get_indexer(tokens.keys) >= 0
    is_match = np.zeros(len(tokens), bool)
    is_match[tokens.holders[: tokens.own][is_cue[: tokens.own]]] = True
    bigrams = tokens.holders[tokens.own :][is_cue[tokens.own :]].reshape(2, -1)
    is_match[bigrams[:, ~is_match[bigrams].any(0)]] = True
    return np.flatnonzero(is_match)


def _deduplicated_doc_ids(labelled: DataFrame) -> DataFrame:
    """Return the ids of documents with at least half of their bottom-k shingle hashes unseen earlier in their class."""

    def build_sketches(batches: Batches) -> Batches:
        for batch, texts in read_texts(batches):
            shingles, bounds = distinct_shingles(texts, SKETCH_WIDTH)
            sizes = np.minimum(np.diff(bounds), SKETCH_SIZE)
            rows = (
                batch.drop_columns("text")
                .append_column("size", pa.array(sizes))
                .take(parent_indices(lengths_to_offsets(sizes)))
            )
            yield rows.append_column(
                "shingle",
                pa.array(shingles[concat_ranges(bounds[:-1], sizes)].view(np.int64)),
            )

    sketches = map_texts(
        labelled, build_sketches, "doc_id long, label long, size long, shingle long"
    )
    first_occurrences = sketches.groupBy("label", "shingle").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size")
    )
    return (
        first_occurrences.groupBy("doc_id", "size")
        .count()
        .where("2 * count >= size")
        .select("doc_id")
    )


def _select_cues(docs: DataFrame, min_precision: float, max_cues: int) -> pd.Index:
    """Select the top features by log-likelihood ratio against the base rate, correcting for multiple testing."""
    positive_counts = settle(
        _count_feature_occurrences(docs.where("label = 1")).where(
            F.col("count") > WORDS_PER_DOCUMENT
        )
    )
    num_candidates = positive_counts.count()
    if not num_candidates:
        return pd.Index([], np.uint64)
    bloom_filter = build_filter(
        positive_counts.withColumn("member", F.lit(0)),
        1,
        SLOTS_PER_CANDIDATE * num_candidates,
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter.planes)
    negative_counts = _count_feature_occurrences(
        docs.where("label = 0"), broadcast_filter
    )
    counts = (
        positive_counts.toDF("key", "ones")
        .join(negative_counts.toDF("key", "zeros"), "key", "left")
        .fillna(0)
    )

    num_docs, num_positive = docs.agg(F.count("*"), F.sum("label")).first()
    base_rate = (num_positive + 1) / (num_docs + 2)
    precision = F.col("ones") / (F.col("ones") + F.col("zeros"))
    negative_term = F.coalesce(
        F.col("zeros") * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    llr = F.col("ones") * F.log(precision / base_rate) + negative_term
    significant = counts.where(
        (precision >= max(min_precision, base_rate)) & (llr >= math.log(num_candidates))
    )
    top_cues = significant.orderBy(llr.desc(), "key").limit(max_cues)
    return pd.Index(top_cues.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _count_feature_occurrences(
    docs: DataFrame, broadcast_filter: Broadcast | None = None
) -> DataFrame:
    """Return the occurrence ``count`` of each feature ``key``, optionally only for keys that pass a Bloom filter."""

    def extract_keys(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for _, texts in read_texts(batches):
            tokens = TokenFeatures(texts)
            indices = np.arange((len(tokens.keys) + tokens.own) // 2)
            if broadcast_filter is not None:
                indices = indices[
                    SlicedBloomFilter(broadcast_filter.value, 1).masks(
                        tokens.keys[indices]
                    )[0]
                    > 0
                ]
            yield 0, _capped_occurrences(
                tokens, tokens.holders[indices], tokens.keys[indices]
            )

    partial_counts = map_texts(
        docs.select("text"),
        lambda batches: count_keys(extract_keys(batches)),
        KEY_COUNT_SCHEMA,
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _capped_occurrences(
    tokens: TokenFeatures, token_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Deduplicate keys by document and word, keeping each at most ``WORDS_PER_DOCUMENT`` times per document."""
    doc_key_hashes = (
        keys + mix64(parent_indices(tokens.bounds).view(np.uint64))[token_indices]
    ) >> 16
    _, unique_indices = np.unique(
        doc_key_hashes << 16 | tokens.keys[token_indices] & 0xFFFF, return_index=True
    )
    groups = doc_key_hashes[unique_indices]
    return keys[
        unique_indices[
            np.arange(len(groups)) - np.searchsorted(groups, groups)
            < WORDS_PER_DOCUMENT
        ]
    ]
