"""Canonicalise text into lowercase words, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgersift.llm.ragged import change_mask, parent_indices, window_hashes
from ledgersift.llm.texts import DIGIT, LETTER, UPPER, TextBatch, read_texts

# Word kinds. The first five remain after canonicalisation; the last two are resolved from context.
FIXED, PRONOUN, NUMBER, UNIT, NAME, UNIT_AFTER_NUMBER, UNLISTED = range(7)

WORD_KINDS = {
    # Spelled-out numbers.
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million""",
    # Units of length, mass, volume, time and money. Each also matches with a plural "s".
    UNIT: """
        mm cm km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile mph
        mg kg gram kilogram ounce pound lb ton ml liter litre gallon cup second minute hour day week month year
        cent dollar euro yen percent degree""",
    # Unit symbols that are also ordinary words or letters.
    UNIT_AFTER_NUMBER: "m g l s h ft oz min sec",
    # Gendered pronouns, which may change when a name is substituted.
    PRONOUN: "he she him her his hers himself herself",
    # Common sentence-initial words, which are not treated as names when capitalised.
    FIXED: """
        a an the this that these those each every all some it they we you there what which who when where why how
        if and but or so then after before at by for from in of on to with is are was were do does did can will
        find compute calculate solve suppose let given""",
}


@dataclass(frozen=True)
class Template:
    """A tokenized text batch, holding each word's hash, kind, text index and code point offsets."""

    words: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(self, width: int, literal: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash key of each sliding window over the literal or canonical words."""
        values = (
            self.words
            if literal
            else np.where(self.kinds == FIXED, ~self.words, self.kinds)
        )
        keys = window_hashes(values, width)
        window_starts = np.flatnonzero(
            self.owners[: len(keys)] == self.owners[width - 1 :]
        )
        return window_starts, keys[window_starts]


def read_templates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Template]]:
    """Yield batches of rows, each paired with the ``Template`` of its ``text`` column.

    A word is a run of letters, or a run of digits with embedded periods and commas. A name is any word outside the
    lexicon that starts with an uppercase letter followed by a lowercase one. Characters between words are ignored.
    """
    lexicon = None
    for batch, texts in read_texts(batches):
        lexicon = lexicon or _listed_words(texts)
        classes = texts.kinds & (LETTER | DIGIT)
        is_digit = texts.are(DIGIT)
        is_separator = (texts.codes == ord(".")) | (texts.codes == ord(","))
        classes[is_separator & np.roll(is_digit, 1) & np.roll(is_digit, -1)] = DIGIT
        run_starts = np.flatnonzero(change_mask(classes))
        word_runs = np.flatnonzero(classes[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        offsets = np.searchsorted(starts, texts.bounds)
        text_idx = parent_indices(offsets)
        hashes = texts.hasher(texts.lower())(starts, ends)

        kinds = lexicon[1][lexicon[0].get_indexer(hashes)]
        kinds[is_digit[starts]] = NUMBER
        kinds[
            (kinds == UNIT_AFTER_NUMBER)
            & (np.roll(kinds, 1) == NUMBER)
            & ~change_mask(text_idx)
        ] = UNIT
        is_capitalised = (texts.kinds[starts] == LETTER | UPPER) & (
            texts.kinds[starts + 1] == LETTER
        )
        kinds[(kinds == UNLISTED) & is_capitalised] = NAME
        kinds[kinds > NAME] = FIXED
        yield batch, Template(
            hashes,
            kinds,
            offsets,
            text_idx,
            starts - texts.bounds[text_idx],
            ends - texts.bounds[text_idx],
        )


def _listed_words(texts: TextBatch) -> tuple[pd.Index, np.ndarray]:
    """Return the lexicon's word hashes and their kinds, with a trailing ``UNLISTED`` entry for lookup misses."""
    kinds = {word: kind for kind, words in WORD_KINDS.items() for word in words.split()}
    kinds.update({f"{word}s": UNIT for word in WORD_KINDS[UNIT].split()})
    offsets = np.cumsum([0, *map(len, kinds)])
    hashes = texts.hasher(np.frombuffer("".join(kinds).encode("utf-32-le"), np.uint32))(
        offsets[:-1], offsets[1:]
    )
    return pd.Index(hashes), np.array([*kinds.values(), UNLISTED], np.uint8)
