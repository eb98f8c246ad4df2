"""Toxicity scoring with a small recurrent network over overlapping windows of words.

Each word is represented by its word embedding concatenated with its max-pooled character n-gram
embeddings, which generalise to unseen inflections. Attention pools a window's hidden states into
one logit, and a document's score is the maximum over its windows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, log, percentile, sqrt

from chainsift.llm.corpus import CHUNK_BYTES, TEXT_OVERHEAD, per_text
from chainsift.llm.kernels.adam import Adam
from chainsift.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    byte_sizes,
    distinct,
    split_balanced_ranges,
    lengths_to_offsets,
    ragged_indices,
)
from chainsift.llm.kernels.gru import Network, sigmoid
from chainsift.llm.kernels.words import Words, alphanumeric
from chainsift.llm.sampling import SamplingConfig
from chainsift.sources.folders import materialize

WINDOW_WORDS, STRIDE_WORDS = 128, 96

_CHAR_NGRAM_SIZES = range(4, 9)
_FEATURES, _DIMENSIONS, _UNITS = 30_000, 4, 8
_WINDOW_BATCH_SIZE = 512

# Confidence margin, in standard deviations, on the counts used to compute a feature's evidence.
_UNCERTAINTY_PENALTY = 3.0

_VISITS = 16
_STEPS_PER_VISIT = 16
_BATCH_WINDOWS = 64
_NETWORK_RATE = 0.02
_EMBEDDING_RATE = 0.05
_WEIGHT_DECAY = 0.02


class _SubwordFeatures:
    """Word hashes and character n-gram hashes for the distinct words in a batch of texts.

    Words are padded with a space on each side. ``runs`` holds the n-gram hashes, with 0 where an
    n-gram would extend past the trailing space.
    """

    def __init__(self, texts: pa.Array):
        words = Words.caseless(texts, alphanumeric)
        self.number, unique_idx = distinct(words.hashes)
        self.offsets = words.offsets
        self.hashes = words.hashes[unique_idx]

        lengths = words.ends[unique_idx] - words.starts[unique_idx] + 2
        word_idx, char_idx = ragged_indices(lengths)
        remaining = lengths[word_idx] - char_idx
        chars = words.points[words.starts[unique_idx][word_idx] + char_idx - 1]
        chars[(char_idx == 0) | (remaining == 1)] = ord(" ")
        rolling_hash, ngram_hashes = chars, []
        for size in range(2, _CHAR_NGRAM_SIZES.stop):
            rolling_hash = rolling_hash * GOLDEN_RATIO_64 + np.roll(chars, 1 - size)
            if size in _CHAR_NGRAM_SIZES:
                ngram_hashes.append(rolling_hash * (remaining >= size))
        self.runs = np.column_stack(ngram_hashes).ravel()
        self.runs_per_word = lengths * len(_CHAR_NGRAM_SIZES)


def _iter_labelled_chunks(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for start, end in split_balanced_ranges(
        byte_sizes(texts) + TEXT_OVERHEAD, CHUNK_BYTES
    ):
        yield texts[start:end], labels[start:end]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in clean and toxic texts, counting each word once per text."""
    for batch in batches:
        for texts, labels in _iter_labelled_chunks(
            batch["text"], batch["label"].to_numpy()
        ):
            subwords = _SubwordFeatures(texts)
            text_idx = ragged_indices(np.diff(subwords.offsets))[0]
            unique_idx = distinct(subwords.number * len(texts) + text_idx)[1]
            word_ids = subwords.number[unique_idx]
            word_labels = labels[text_idx[unique_idx]]
            feature_ids, feature_hashes = pd.factorize(
                np.append(subwords.hashes, subwords.runs)
            )
            counts = {"feature": feature_hashes.view(np.int64)}
            for name, weights in (("clean", 1 - word_labels), ("toxic", word_labels)):
                frequencies = np.bincount(word_ids, weights)
                frequencies = np.append(
                    frequencies, np.repeat(frequencies, subwords.runs_per_word)
                )
                counts[name] = np.bincount(feature_ids, frequencies).astype(np.int64)
            yield pa.record_batch(counts).filter(feature_hashes != 0)


def _select_features(sample_df: DataFrame) -> pa.Table:
    """Select the features to embed, ranked by evidence of toxicity and then by frequency.

    ``evidence`` is a lower confidence bound on the log ratio of toxic to clean frequency, floored
    at 0.
    """
    counts = materialize(
        sample_df.mapInArrow(
            _count_features, "feature bigint, clean bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = col("clean"), col("toxic")
    totals = counts.agg(count("*"), F.sum(clean), F.sum(toxic)).first()
    num_features, total_clean, total_toxic = (total or 1 for total in totals)
    # Without this cutoff, every partition would send its most frequent features to the final sort.
    (cutoff,) = counts.agg(
        percentile(clean + toxic, max(1 - _FEATURES / num_features, 0))
    ).first()
    toxic_lower = (toxic - _UNCERTAINTY_PENALTY * sqrt(toxic)) / total_toxic
    clean_upper = (
        clean + _UNCERTAINTY_PENALTY * sqrt(clean) + _UNCERTAINTY_PENALTY**2 / 2
    ) / total_clean
    return (
        counts.withColumn(
            "evidence", log(greatest(toxic_lower / clean_upper, lit(1.0)))
        )
        .where((col("evidence") > 0) | (clean + toxic >= cutoff))
        .orderBy(desc("evidence"), desc(clean + toxic), "feature")
        .limit(_FEATURES)
        .toArrow()
    )


class _Windows:
    """Texts encoded as sliding windows of word IDs, with the feature IDs of each word.

    Feature ID 0 means out of vocabulary. A text's last window is aligned to end at its last word.
    """

    def __init__(self, texts: pa.Array, features: pd.Index):
        subwords = _SubwordFeatures(texts)
        self.word_feature = (features.get_indexer(subwords.hashes) + 1).astype(
            np.uint16
        )
        self.run_features = (features.get_indexer(subwords.runs) + 1).astype(np.uint16)
        self.run_offsets = lengths_to_offsets(subwords.runs_per_word)

        lengths = np.diff(subwords.offsets)
        max_start = np.maximum(lengths - WINDOW_WORDS, 0)
        self.text, window_idx = ragged_indices(
            np.where(lengths > 0, 1 - (-max_start // STRIDE_WORDS), 0)
        )
        starts = subwords.offsets[self.text] + np.minimum(
            window_idx * STRIDE_WORDS, max_start[self.text]
        )
        steps = np.arange(WINDOW_WORDS)[:, None]
        self.present = steps < lengths[self.text]
        self.words = subwords.number[starts + steps * self.present]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with its feature vocabulary and embeddings.

    ``embeddings`` has an out-of-vocabulary column followed by one column per hash in ``features``.
    """

    features: pd.Index
    embeddings: np.ndarray
    network: Network

    def _embed(
        self, word_features: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        pooled = [
            np.maximum.reduceat(row.take(ngrams), offsets[:-1])
            for row in self.embeddings
        ]
        return np.vstack([self.embeddings.take(word_features, axis=1), *pooled])

    def logits(self, windows: _Windows) -> np.ndarray:
        vectors = self._embed(
            windows.word_feature, windows.run_features, windows.run_offsets
        )
        logits = np.empty(len(windows.text))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            inputs = vectors.take(windows.words[:, batch], axis=1).swapaxes(0, 1)
            logits[batch] = self.network.logits(inputs, windows.present[:, batch])
        return logits

    def gradient(
        self, windows: _Windows, indices: np.ndarray, labels: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return the network and embedding gradients of the loss on the windows at ``indices``."""
        word_ids, inverse = np.unique(windows.words[:, indices], return_inverse=True)
        lengths = np.diff(windows.run_offsets)[word_ids]
        word_idx, ngram_idx = ragged_indices(lengths)
        word_features = windows.word_feature[word_ids]
        ngrams = windows.run_features[
            windows.run_offsets[word_ids][word_idx] + ngram_idx
        ]
        vectors = self._embed(word_features, ngrams, lengths_to_offsets(lengths))
        inputs = vectors.take(inverse, axis=1).swapaxes(0, 1)
        network_grad, input_grad = self.network.gradient(
            inputs, windows.present[:, indices], labels
        )

        vector_grad = [
            np.bincount(inverse.ravel(), row.ravel())
            for row in input_grad.swapaxes(0, 1)
        ]
        embedding_grad = np.zeros_like(self.embeddings)
        for dim, (row_grad, row) in enumerate(zip(embedding_grad, self.embeddings)):
            pooled_dim = dim + len(self.embeddings)
            max_idx = np.flatnonzero(row[ngrams] == vectors[pooled_dim][word_idx])
            argmax_ngrams = ngrams[max_idx[np.diff(word_idx[max_idx], prepend=-1) > 0]]
            row_grad += np.bincount(word_features, vector_grad[dim], len(row))
            row_grad += np.bincount(argmax_ngrams, vector_grad[pooled_dim], len(row))
        return network_grad, embedding_grad

    def _score(self, texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, self.features)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.text, sigmoid(self.logits(windows)))
        return pa.array(scores)

    def score(self, column: str = "text") -> Column:
        """Return a toxicity score from 0 to 1. Null texts and texts without words score 0."""
        return per_text(self._score, "double", column)


def _init_model(vocabulary: pa.Table, rng: np.random.Generator) -> ToxicityModel:
    """Initialise a model with random weights.

    One unit is preset to attend to feature evidence, so training always starts with some signal.
    """
    embeddings = rng.normal(0, 0.02, (_DIMENSIONS, len(vocabulary) + 1)).astype(
        np.float32
    )
    embeddings[0, 1:] += vocabulary["evidence"].to_numpy()
    network = Network.random(2 * _DIMENSIONS, _UNITS, rng)
    network.from_input[:, -_UNITS, ::_DIMENSIONS] = 0.5
    network.heads[:, :, 0], network.bias[:] = 4, -2
    features = pd.Index(vocabulary["feature"].to_numpy().view(np.uint64))
    return ToxicityModel(features, embeddings, network)


def _run_gradient_descent(
    model: ToxicityModel,
    chunks: list[tuple[_Windows, np.ndarray]],
    rng: np.random.Generator,
) -> None:
    """Train the model in place, assigning each text's label to its highest-scoring window."""
    optimiser = Adam(model.network)
    for iteration, (windows, labels) in zip(range(_VISITS), cycle(chunks)):
        order = np.lexsort([model.logits(windows), windows.text])
        top_windows = order[np.diff(windows.text, append=-1) != 0]
        targets = labels[windows.text[top_windows]]
        sample_weights = 1 / np.bincount(targets)[targets]
        lr_scale = 1 - iteration / _VISITS
        for batch in rng.choice(
            len(top_windows),
            (_STEPS_PER_VISIT, _BATCH_WINDOWS),
            p=sample_weights / sample_weights.sum(),
        ):
            network_grad, embedding_grad = model.gradient(
                windows, top_windows[batch], targets[batch]
            )
            optimiser.descend(network_grad, lr_scale * _NETWORK_RATE)
            model.embeddings[:] -= lr_scale * _EMBEDDING_RATE * embedding_grad
            for weights in (model.network.from_input, model.network.from_state):
                weights *= 1 - lr_scale * _WEIGHT_DECAY


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> ToxicityModel:
    """Fit a model on a sample of the documents with a ``label`` in ``labels`` (1 toxic, 0 clean).

    Spark counts features over the whole sample; gradient descent uses a size-limited prefix with
    class-balanced sampling. If the labelled documents contain no words, no text scores as toxic.
    """
    sample_df = sampling.draw(docs, labels)
    rng = np.random.default_rng(sampling.seed)
    model = _init_model(_select_features(sample_df), rng)
    chunks = [
        (windows, chunk_labels)
        for texts, chunk_labels in _iter_labelled_chunks(*sampling.fetch(sample_df))
        if len((windows := _Windows(texts, model.features)).text)
    ]
    _run_gradient_descent(model, chunks, rng)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row, without a shuffle.

    Null texts and texts without words score 0, and long texts are not truncated. Rows with null or
    duplicate IDs are scored normally. Extra columns are ignored, and empty input gives empty
    output.
    """
    return docs.select("doc_id", model.score().alias("score"))
