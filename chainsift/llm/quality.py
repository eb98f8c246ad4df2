"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A
document's quality score is the expected fraction of its characters that are in good lines.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from chainsift.llm.corpus import CHUNK_BYTES, per_text
from chainsift.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    chunks,
    lengths_to_offsets,
    span_hashes,
)
from chainsift.llm.kernels.crf import ChainField
from chainsift.llm.kernels.words import Characters, Words, not_space
from chainsift.llm.sampling import SamplingConfig

_CHAR_CLASSES = _SPACE, _UPPER, _LETTER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_CHAR_CLASS_BY_CATEGORY = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}

# Sentence-ending and mid-sentence punctuation typical of ordinary prose.
_STOPS = ".?…。？"
_PAUSES = ",;:'\"()-’“”«»，、"

_COMMON_WORDS = 200
_REPEAT_WORDS = 3
_MEAN_CHAIN_LINES = 8

# Clip standardised features to this bound so that a single outlier cannot dominate.
_MAX_DEVIATIONS = 4


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _STOPS + _PAUSES:
        return _STOP if character in _STOPS else _PAUSE
    if character.isupper():
        return _UPPER
    return _CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], _SYMBOL)


class _Lines:
    """The non-blank lines in a batch of texts, trimmed of surrounding whitespace."""

    def __init__(self, texts: pa.Array):
        self._characters = Characters(texts.to_pylist())
        self.words = Words(self._characters, not_space)
        newlines = np.flatnonzero(self._characters.points == ord("\n"))
        self._bounds = np.unique(
            np.append(0, np.searchsorted(self.words.starts, newlines))
        )
        self._starts = self.words.starts[self._bounds[:-1]]
        self.lengths = self.words.ends[self._bounds[1:] - 1] - self._starts
        self.text = (
            np.searchsorted(self._characters.offsets, self._starts, side="right") - 1
        )
        self.per_text = np.bincount(self.text, minlength=len(texts))
        self.start_in_text = self._starts - self._characters.offsets[self.text]

    def _word_flags(self, common_hashes: pd.Index) -> list[np.ndarray]:
        """Return four boolean flags per word.

        They mark words that are common, are short, repeat the previous word, or start an n-gram
        seen earlier in the same text.
        """
        words = self.words
        word_idx = np.arange(len(self.words.hashes))
        text_idx = np.repeat(self.text, np.diff(self._bounds))
        ngram_ends = np.minimum(word_idx + _REPEAT_WORDS, words.offsets[text_idx + 1])
        ngrams = (
            span_hashes(words.hashes, word_idx, ngram_ends)
            + text_idx.view(np.uint64) * GOLDEN_RATIO_64
        )
        return [
            common_hashes.get_indexer(words.hashes) >= 0,
            words.ends - words.starts <= 3,
            (words.hashes == np.roll(words.hashes, 1))
            & (word_idx > words.offsets[text_idx]),
            pd.Series(ngrams).duplicated().to_numpy(),
        ]

    def features(self, common_hashes: pd.Index) -> np.ndarray:
        """Return per-line features: character and word ratios, log lengths and boundary flags."""
        char_classes = self._characters.mapped(_classify_character, np.uint8)
        n_words = np.diff(self._bounds)
        ends = self._starts + self.lengths
        ratios = [
            np.add.reduceat(char_classes == char_class, self._starts, dtype=np.int32)
            / self.lengths
            for char_class in _CHAR_CLASSES[1:]
        ] + [
            np.add.reduceat(flags, self._bounds[:-1], dtype=np.int32) / n_words
            for flags in self._word_flags(common_hashes)
        ]
        log_lengths = np.log([self.lengths, self.lengths / n_words])
        boundary_flags = (
            char_classes[self._starts] == _UPPER,
            char_classes[ends - 1] == _STOP,
        )
        return np.column_stack(
            [*ratios, *np.square(ratios), *log_lengths, *boundary_flags]
        )


def _iter_line_chunks(texts: pa.Array) -> Iterator[_Lines]:
    return map(_Lines, chunks(texts, CHUNK_BYTES) if len(texts) else [texts])


def _standardise_features(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    scaled = np.clip((features - mean) / std, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)
    return np.column_stack([scaled, np.ones(len(scaled))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, hashes of the ``common`` words in good texts, and feature scaling statistics."""

    field: ChainField
    common: pd.Index
    mean: np.ndarray
    deviation: np.ndarray

    def _marginals(self, lines: _Lines) -> np.ndarray:
        features = _standardise_features(
            lines.features(self.common), self.mean, self.deviation
        )
        return self.field.marginals(features, lines.per_text)

    def _score(self, texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        good_chars = np.bincount(
            lines.text, self._marginals(lines) * lines.lengths, len(texts)
        )
        return pa.array(
            good_chars
            / np.maximum(np.bincount(lines.text, lines.lengths, len(texts)), 1)
        )

    def _label(self, texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        starts = lines.start_in_text
        labelled = to_struct_array(
            start=starts, end=starts + lines.lengths, good=self._marginals(lines)
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(lines.per_text), labelled)

    def score(self, column: str = "text") -> Column:
        """Return a quality score between 0 and 1. Null or blank text scores 0."""
        return per_text(self._score, "double", column)

    def lines(self, column: str = "text") -> Column:
        """Return each non-blank line's ``start``, ``end`` and probability of being ``good``."""
        return per_text(
            self._label, "array<struct<start: long, end: long, good: double>>", column
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(documents=2_000),
) -> QualityModel:
    """Fit a quality model on a sample of labelled documents (``label`` is 1 for good, 0 for bad).

    Lines inherit their document's label. The shuffled documents are concatenated and split into
    random sequences so that the CRF also sees transitions between good and bad lines. With no
    labelled lines, the model assigns every line a probability of 0.5.
    """
    texts, targets = sampling.fetch(sampling.draw(docs, labels))
    good_word_hashes = [
        lines.words.hashes for lines in _iter_line_chunks(texts.filter(targets == 1))
    ]
    hashes, counts = np.unique(np.concatenate(good_word_hashes), return_counts=True)
    common_hashes = pd.Index(hashes[np.argsort(-counts, kind="stable")[:_COMMON_WORDS]])

    batches = [
        (lines.features(common_hashes), lines.per_text)
        for lines in _iter_line_chunks(texts)
    ]
    features, lines_per_text = map(np.concatenate, zip(*batches))
    count = max(len(features), 1)
    mean = features.sum(axis=0) / count
    std = np.sqrt(np.square(features - mean).sum(axis=0) / count) + 1e-3

    is_chain_start = (
        np.random.default_rng(sampling.seed).random(len(features))
        < 1 / _MEAN_CHAIN_LINES
    )
    crf = ChainField.fitted(
        _standardise_features(features, mean, std),
        np.bincount(np.cumsum(is_chain_start)),
        np.repeat(targets, lines_per_text),
    )
    return QualityModel(crf, common_hashes, mean, std)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score``, without a shuffle.

    Null or blank text scores 0, and even very long text is scored as a single sequence. Rows with
    null or duplicate ids are processed normally. Extra columns are ignored, and empty input yields
    empty output.
    """
    return docs.select("doc_id", model.score().alias("score"))


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Explode ``model.lines()`` into one row per non-blank line, with its ``doc_id``."""
    return docs.select("doc_id", inline(model.lines()))
