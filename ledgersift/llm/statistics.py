"""Language-independent document statistics used as features for quality scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.arrays import Batches
from ledgersift.llm.frames import select_docs_with_id
from ledgersift.llm.ragged import (
    lengths_to_offsets,
    change_mask,
    segment_distinct,
    concat_ranges,
    segment_sums,
)
from ledgersift.llm.texts import (
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    TextBatch,
    map_texts,
    read_texts,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "doubled_mark_share",
    "sentence_end_share",
    "letterless_word_share",
    "echoed_word_share",
    "vocabulary_growth",
    "repeated_phrase_share",
    "repeated_line_share",
    "finished_line_share",
)
PHRASE_WORDS = 3
# Sentence terminators and other common prose punctuation. Any other mark counts as a symbol.
SENTENCE_ENDS = ".!?…。！？"
PUNCTUATION = SENTENCE_ENDS + ",;:'\"()-–—‘’“”«»¿¡，、"


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` for each row with a non-null id. All are 0 for null or blank text."""

    def compute_statistics(batches: Batches) -> Batches:
        for batch, texts in read_texts(batches):
            stats = {**_character_statistics(texts), **_word_statistics(texts)}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: stats[name] for name in STATISTICS},
                }
            )

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_texts(select_docs_with_id(docs), compute_statistics, schema)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _character_mask(codes: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(codes, [*map(ord, characters)])


def _character_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    n_non_space = texts.count(~texts.are(SPACE))
    n_letters = texts.count(texts.are(LETTER))
    marks = np.flatnonzero(texts.kinds == 0)
    offsets = np.searchsorted(marks, texts.bounds)
    return {
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "capital_share": _safe_ratio(texts.count(texts.are(UPPER)), n_letters),
        "digit_share": _safe_ratio(texts.count(texts.are(DIGIT)), n_non_space),
        "symbol_share": _safe_ratio(
            segment_sums(~_character_mask(texts.codes[marks], PUNCTUATION), offsets),
            n_non_space,
        ),
        "doubled_mark_share": _safe_ratio(
            segment_sums(texts.codes[marks] == texts.codes[marks + 1], offsets),
            n_non_space,
        ),
    }


def _word_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    def count_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(segment_distinct(values, offsets)[1])

    hasher = texts.hasher(texts.lower())
    starts, ends, offsets = texts.spans(~texts.are(SPACE))
    hashes = hasher(starts, ends)
    n_words = np.diff(offsets)
    letters_before = lengths_to_offsets(texts.are(LETTER))
    ends_sentence = _character_mask(texts.codes[ends - 1], SENTENCE_ENDS)
    repeats_previous = ~change_mask(hashes)
    repeats_previous[offsets[:-1][n_words > 0]] = False

    n_phrases = np.maximum(n_words - PHRASE_WORDS + 1, 0)
    phrase_starts = concat_ranges(offsets[:-1], n_phrases)
    phrase_hashes = texts.hasher(hashes)(phrase_starts, phrase_starts + PHRASE_WORDS)

    line_edges = np.unique(
        np.searchsorted(starts, np.append(0, np.flatnonzero(texts.codes == ord("\n"))))
    )
    first_words = line_edges[:-1]
    last_words = line_edges[1:] - 1
    line_offsets = np.searchsorted(first_words, offsets)
    n_lines = np.diff(line_offsets)
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(
            _safe_ratio(segment_sums(ends - starts, offsets), n_words)
        ),
        "log_line_words": np.log1p(_safe_ratio(n_words, n_lines)),
        "sentence_end_share": _safe_ratio(
            segment_sums(ends_sentence, offsets), n_words
        ),
        "letterless_word_share": _safe_ratio(
            segment_sums(letters_before[starts] == letters_before[ends], offsets),
            n_words,
        ),
        "echoed_word_share": _safe_ratio(
            segment_sums(repeats_previous, offsets), n_words
        ),
        "vocabulary_growth": np.log1p(count_distinct(hashes, offsets))
        / np.log1p(np.maximum(n_words, 1)),
        "repeated_phrase_share": _safe_ratio(
            n_phrases - count_distinct(phrase_hashes, lengths_to_offsets(n_phrases)),
            n_phrases,
        ),
        "repeated_line_share": _safe_ratio(
            n_lines
            - count_distinct(
                hasher(starts[first_words], ends[last_words]), line_offsets
            ),
            n_lines,
        ),
        "finished_line_share": _safe_ratio(
            segment_sums(ends_sentence[last_words], line_offsets), n_lines
        ),
    }
