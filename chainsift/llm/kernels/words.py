"""Tokenize a chunk of texts into hashed or dictionary-encoded words."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainsift.llm.kernels.arrays import lengths_to_offsets, span_hashes, ragged_indices

# Kana and Han characters, which are written without spaces. Each counts as a word.
_UNSPACED_SCRIPT_RANGE = 0x3040, 0x9FFF


class Characters:
    """The concatenated code ``points`` of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.int64)
        self.offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        counts = np.bincount(self.points)
        unique_points = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[unique_points] = [func(chr(point)) for point in unique_points]
        return lookup_table[self.points]


def not_space(character: str) -> bool:
    return not character.isspace()


def alphanumeric(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


class Words:
    """Word spans and hashes. A word is a maximal run of characters matching ``is_word_char``."""

    def __init__(self, characters: Characters, is_word_char: Callable[[str], bool]):
        self.points = characters.points.view(np.uint64)
        in_word = characters.mapped(is_word_char, np.bool_)
        joinable = in_word & (
            (self.points < _UNSPACED_SCRIPT_RANGE[0])
            | (self.points > _UNSPACED_SCRIPT_RANGE[1])
        )
        self.starts = np.flatnonzero(in_word & ~(joinable & np.roll(joinable, 1)))
        self.ends = np.flatnonzero(in_word & ~(joinable & np.roll(joinable, -1))) + 1
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        self.hashes = span_hashes(self.points, self.starts, self.ends)

    @classmethod
    def caseless(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> "Words":
        return cls(
            Characters([text.casefold() for text in texts.to_pylist()]), is_word_char
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``size``-word shingle's hash and text index. Shorter texts get one each."""
        text_idx, positions = ragged_indices(
            np.maximum(np.diff(self.offsets) - size + 1, 1)
        )
        starts = self.offsets[text_idx] + positions
        ends = np.minimum(starts + size, self.offsets[text_idx + 1])
        return span_hashes(self.hashes, starts, ends), text_idx


class Lexicon(NamedTuple):
    """The dictionary-encoded words of a chunk of texts.

    ``words`` holds the distinct words. For each occurrence, ``number`` is its index in ``words``
    and ``text`` is the index of its text. Words repeat heavily, so expensive computations should
    run once per distinct word.
    """

    words: pa.Array
    number: np.ndarray
    text: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Lexicon":
        """Split texts on whitespace. Leading or trailing whitespace produces an empty word."""
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        text_idx = word_lists.value_parent_indices().to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, len(texts))

    def respelled(self, words: pa.Array) -> "Lexicon":
        """Return a copy with each word replaced by its entry in ``words``, merging duplicates."""
        encoded = words.dictionary_encode()
        return self._replace(
            words=encoded.dictionary, number=encoded.indices.to_numpy()[self.number]
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values[self.number], self.texts)
