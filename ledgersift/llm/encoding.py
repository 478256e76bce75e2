"""Turn texts into token ids with a ``tokenizers`` vocabulary, inside a task."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgersift.llm.ragged import lengths_to_offsets, concat_ranges
from ledgersift.llm.texts import decode_strings

REMEMBERED_WORDS = 2**20
# Mixes the kinds of white space, case, punctuation and marks by which tokenizers let words affect each other.
PROBE_TEXT = " The  cat's\tNew York\r\n\n12 345 ,. e ́x  of the\x0b\x0c世 界 ! "

# A plain word is some Latin-1 letters, perhaps followed by some of these marks.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = '.,;:!?)"#$%&*'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION}]*$"


class Encoder:
    """Gives the ids of ``tokenizer.encode(text, add_special_tokens=False)`` for whole columns of texts.

    Two shortcuts are taken where probing the tokenizer shows that they change nothing. If it drops white space,
    it works ``by_word``, so each distinct word is encoded once and remembered. If it prepares plain words
    ``by_letter``, their letters are looked up in a table and go straight to its model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._prepared = [self._prepare(chr(point)) for point in range(256)]
        self._words = pa.array([], pa.string())
        self._word_ids = np.empty(0, np.uint32)
        self._word_bounds = np.zeros(1, np.int64)

        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        text = " ".join([PROBE_TEXT, *added])
        self.by_word = self._ids(text) == [*chain(*map(self._ids, text.split()))]
        plain = [
            LETTERS + PUNCTUATION,
            LETTERS[::-1],
            *(letter + mark for letter, mark in zip(LETTERS, PUNCTUATION * 9)),
        ]
        never_added = all(
            set(content) - set(LETTERS + PUNCTUATION) for content in added
        )
        self.by_letter = never_added and all(
            self._plain_ids(word) == self._ids(word) for word in plain
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's bounds among them. A null text has none."""
        if not self.by_word:
            return _flatten_sequences(map(self._ids, decode_strings(texts)))
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        entries = self._look_up(words.flatten())
        starts = self._word_bounds[entries]
        lengths = self._word_bounds[1:][entries] - starts
        return (
            self._word_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the remembered words, after encoding those that are new."""
        # The words that came first stay, since the frequent ones are among them.
        known = self._words[:REMEMBERED_WORDS]
        coded = words.dictionary_encode()
        met = pc.index_in(known, coded.dictionary)
        places = np.full(len(coded.dictionary), -1)
        places[met.drop_null()] = pc.indices_nonzero(met.is_valid())
        new = coded.dictionary.filter(places < 0)
        places[places < 0] = len(known) + np.arange(len(new))

        plain = (
            pc.match_substring_regex(new, PLAIN_WORD_PATTERN).to_numpy(False)
            & self.by_letter
        ).tolist()
        encoded = (
            self._plain_ids(word) if fits else self._ids(word)
            for word, fits in zip(decode_strings(new), plain)
        )
        (ids, bounds), kept = _flatten_sequences(encoded), self._word_bounds[len(known)]
        self._words, self._word_ids = pa.concat_arrays([known, new]), np.concatenate(
            [self._word_ids[:kept], ids]
        )
        self._word_bounds = np.concatenate(
            [self._word_bounds[: len(known)], kept + bounds]
        )
        return places[coded.indices]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _plain_ids(self, word: str) -> list[int]:
        letters = word.rstrip(PUNCTUATION)
        tokens = self._tokenize(letters.translate(self._prepared))
        if letters != word:
            tokens += self._tokenize(word[len(letters) :].translate(self._prepared))
        return [token.id for token in tokens]

    def _prepare(self, character: str) -> str:
        """What the tokenizer's model gets to see of a character."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = character if normalizer is None else normalizer.normalize_str(character)
        return (
            text
            if splitter is None
            else "".join(piece for piece, _ in splitter.pre_tokenize_str(text))
        )


def _flatten_sequences(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), array("q", [0])
    for sequence in sequences:
        ids.fromlist(sequence)
        bounds.append(len(ids))
    return np.array(ids, np.uint32), np.array(bounds, np.int64)
