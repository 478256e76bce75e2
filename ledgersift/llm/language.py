"""Language identification using a single bit-sliced Bloom filter of character n-grams.

A lookup returns a bitmask of the languages that contain an n-gram. Summing each language's bit over a text's
masks gives its hit count. A heavily loaded filter also returns false positives, so their expected count is
subtracted before the highest-scoring language is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.functions.literals import double_array_literal
from ledgersift.llm.bloom import MAX_BYTES, SlicedBloomFilter, build_filter
from ledgersift.llm.frames import (
    KEY_COUNT_SCHEMA,
    select_docs_with_id,
    settle,
    count_keys,
)
from ledgersift.llm.ragged import parent_indices, window_hashes
from ledgersift.llm.texts import LETTER, TextBatch, map_texts, read_texts
from ledgersift.runtime import collect_bounded, working_tables

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 5)
SLOTS_PER_NGRAM = 16
# Exceeds the number of written languages. Guards against a column that does not contain language labels.
MAX_LANGUAGES = 8192
# Lookup table: row m holds the eight bits of mask m.
MASK_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


@dataclass(frozen=True)
class LanguageModel:
    """Member ``m`` of ``filters`` holds the n-grams of ``languages[m]``, trained on ``volumes[m]`` occurrences."""

    languages: list[str]
    volumes: np.ndarray
    filters: SlicedBloomFilter

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang_pred`` for each row. ``score`` is its n-gram hit rate, corrected for false positives.

        Ties are broken by most training text, then by language name. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model has no languages. Duplicate rows get the same
        prediction, rows with a null id are dropped, and empty input produces an empty result.
        """
        broadcast_planes = docs.sparkSession.sparkContext.broadcast(self.filters.planes)
        labels = pa.array([UNDETERMINED, *self.languages])
        n_languages = len(self.languages)
        fp_rates = self.filters.false_positive_rates()
        precedence = np.argsort(-self.volumes, kind="stable")

        def predict_batches(batches: Batches) -> Batches:
            for batch, texts in read_texts(batches):
                ngram_counts, hits = _count_hits(
                    SlicedBloomFilter(broadcast_planes.value, n_languages), texts
                )
                hit_rates = (
                    hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
                ) / np.maximum(1 - fp_rates, 1e-9)
                label_indices = (
                    precedence[hit_rates.clip(min=0)[:, precedence].argmax(1)] + 1
                    if n_languages
                    else 0
                )
                predictions = labels.take(np.where(ngram_counts > 0, label_indices, 0))
                scores = hit_rates.max(1, initial=0).clip(max=1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": scores,
                    }
                )

        return map_texts(
            select_docs_with_id(docs),
            predict_batches,
            "doc_id long, lang_pred string, score double",
        )


def fit_language_model(
    examples: DataFrame, min_relative_rate: float = 0.25, max_bytes: int = MAX_BYTES
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is assigned to a language if its rate there is at least ``min_relative_rate`` times its highest rate in
    any language. Otherwise quotations and boilerplate would put every n-gram into every language of a large corpus.
    The filter size is capped at ``max_bytes``.
    """
    spark = examples.sparkSession
    examples = examples.select("text", "lang").filter("lang IS NOT NULL")
    language_rows = collect_bounded(
        examples.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)

    def iter_language_ngrams(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch, texts in read_texts(batches):
            members = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for row_indices, keys in ngrams(texts):
                key_members = members[row_indices]
                yield from (
                    (member, keys[key_members == member])
                    for member in np.unique(members).tolist()
                )

    with working_tables():
        partial_counts = map_texts(
            examples,
            lambda batches: count_keys(iter_language_ngrams(batches)),
            KEY_COUNT_SCHEMA,
        )
        counts = settle(
            partial_counts.groupBy("key", "member").agg(F.sum("count").alias("count"))
        )
        ngram_totals, vocab_sizes = np.zeros((2, len(languages)))
        for member, *totals in (
            counts.groupBy("member").agg(F.sum("count"), F.count("*")).collect()
        ):
            ngram_totals[member], vocab_sizes[member] = totals
        rates = counts.withColumn(
            "rate",
            F.col("count") / F.get(double_array_literal(spark, ngram_totals), "member"),
        )
        rates = rates.withColumn(
            "top_rate", F.max("rate").over(Window.partitionBy("key"))
        )
        selected_ngrams = rates.filter(
            F.col("rate") >= min_relative_rate * F.col("top_rate")
        )
        filters = build_filter(
            selected_ngrams,
            len(languages),
            SLOTS_PER_NGRAM * int(vocab_sizes.max(initial=1)),
            max_bytes,
        )
    return LanguageModel(languages, ngram_totals, filters)


def ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes for each order. Words are lowercased and delimited by single spaces."""
    is_letter = texts.are(LETTER)
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    chars = np.pad(
        np.where(is_letter, texts.lower(), 0)[positions], (1, max(NGRAM_ORDERS))
    ).astype(np.uint64)
    offsets = np.searchsorted(positions, texts.bounds)
    row_indices = parent_indices(offsets)
    remaining_chars = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(
        len(positions)
    )
    for order in NGRAM_ORDERS:
        in_bounds = remaining_chars >= order
        yield row_indices[in_bounds], window_hashes(chars, order)[: len(positions)][
            in_bounds
        ]


def _count_hits(
    filters: SlicedBloomFilter, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram count and its Bloom filter hit count per language."""
    mask_counts = np.zeros((len(filters.planes), len(texts), 256), np.int64)
    for row_indices, keys in ngrams(texts):
        for plane, masks in zip(mask_counts, filters.masks(keys)):
            plane += np.bincount(
                row_indices * 256 + masks, minlength=plane.size
            ).reshape(plane.shape)
    return (
        mask_counts[0].sum(1),
        np.hstack(mask_counts @ MASK_BITS)[:, : filters.members],
    )
