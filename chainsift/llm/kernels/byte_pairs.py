"""Encoding texts with the tokenizers library, paying once for each different word of a task."""

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from chainsift.llm.kernels.arrays import to_binary_array, byte_view, lengths_to_offsets

_SPACE = ord(" ")

# The bytes with which the UTF-8 form of a white-space character may begin.
_WHITE_SPACE_LEADS = [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]

# A call of the library costs as much as a word, so words are handed over joined into phrases.
_WORDS_PER_PHRASE = 128

# A task remembers the ids of the words that it meets first, among them all the frequent ones.
_CACHE_BYTES = 6 << 20


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Whether this is a plain byte-level tokenizer, where a space before a word begins a token."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and all(
            token.content.isascii() and not set(" ,.") & set(token.content)
            for token in added
        )
        and not any(token.lstrip or token.rstrip for token in added)
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Where a comma or full stop follows a small letter, and so begins a token."""
    marks = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return marks[(data[marks] >= ord("a")) & (data[marks] <= ord("z"))] + 1


class TextEncoder:
    """Gives each text's ids, exactly the library's, as one binary of ``dtype`` numbers."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_words(tokenizer)

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.dtype = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")

        added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.ones(256, bool)
        self._opens_word[[*_WHITE_SPACE_LEADS, *(token[0] for token in added)]] = False
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._by_word:
            return pa.array([self._ids([text]).tobytes() for text in texts.to_pylist()])
        data, offsets = byte_view(texts)
        cuts = self._word_starts(data, offsets)
        cuts[offsets] = cuts[_find_word_ends(data)] = True
        cuts = np.flatnonzero(cuts).astype(np.int32)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids, bounds = byte_view(
            self._recall_or_encode(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, bounds[np.searchsorted(cuts, offsets.astype(np.int32))]
        )

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(ids), self.dtype)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each place up to the end, whether text can be cut or joined there with no effect."""
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        starts[spaces] = self._opens_word[data[1:][spaces]]
        starts[offsets - 1] = False
        return starts

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        places = pc.index_in(self._known_words, words)
        known = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False))
        rows = np.full(len(words), -1)
        rows[places.drop_null().to_numpy()] = known
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._known_words) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new)])
        if self._known_words.nbytes + new.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new]),
                ids,
            )
        return ids.take(rows)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = byte_view(words)
        opens_phrase = ~self._word_starts(data, offsets)[offsets]
        opens_phrase[::_WORDS_PER_PHRASE] = True
        ids = self._ids(
            to_binary_array(data, offsets[opens_phrase]).view(pa.string()).to_pylist()
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
