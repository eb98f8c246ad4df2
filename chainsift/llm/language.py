"""Language identification using unigram models over a shared public subword vocabulary.

Each language assigns a probability to each piece. A word's likelihood is summed over all its
segmentations, so no language is penalized by a segmentation tuned for another. Words are lowercased
and stripped of non-letters before scoring.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from chainsift.errors import SetupError
from chainsift.llm.corpus import (
    LEXICON_BYTES,
    limit_arrow_batch_size,
    per_text,
    tokenizer_file,
    sanitize_text,
)
from chainsift.llm.kernels.arrays import (
    to_struct_array,
    byte_sizes,
    chunks,
    split_balanced_ranges,
)
from chainsift.llm.kernels.lattice import Lattice, PieceTrie
from chainsift.llm.kernels.words import Lexicon
from chainsift.sources.folders import materialize

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# The model is sent to every task, and takes 400 kB per language with a 50,000-piece vocabulary.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass spread over all pieces to avoid zero probabilities.
_SMOOTHING = 1e-3

# Prior of a uniform background model that represents unknown languages and noise. It makes such
# text score low instead of being confidently assigned to the closest known language.
_FOREIGN_PRIOR = 0.01

_LETTER = r"\p{L}"
_LATTICE_CELLS = 1 << 19


def load_pieces(vocab_path: Path | str | None = None) -> list[bytes]:
    """Load the pieces from a tiktoken rank file, adding any missing single bytes."""
    lines = Path(vocab_path or tokenizer_file(VOCABULARY)).read_bytes().splitlines()
    pieces = {base64.b64decode(line.split()[0]) for line in lines if line}
    return sorted((pieces | {bytes([byte]) for byte in range(256)}) - {b""})


def _build_lexicon(texts: pa.Array) -> Lexicon:
    """Build a lexicon with words normalized to the vocabulary's format.

    Each word becomes a space followed by its lowercase letters, or is empty if it has no letters.
    """
    lexicon = Lexicon.of(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(lexicon.words), r"[^\p{L}\p{M}]+", ""
    )
    prefixed = pc.binary_replace_slice(letters, 0, 0, " ")
    return lexicon.respelled(pc.ascii_rtrim_whitespace(prefixed))


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for texts in chunks(batch["text"], LEXICON_BYTES):
            words, word_ids, *_ = _build_lexicon(texts)
            counts = np.bincount(word_ids, minlength=len(words))
            lang = pa.repeat(pa.scalar(language, words.type), len(words))
            yield pa.record_batch({"lang": lang, "word": words, "uses": counts})


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``probabilities`` has a row per piece and a column per language. ``priors`` sum to 1.
    """

    trie: PieceTrie
    languages: Sequence[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def expected_uses(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute expected piece counts from a partition's word counts (the E-step).

        Results are keyed by ``cell``, a flat index into ``probabilities``.
        """
        piece_counts = np.zeros_like(self.probabilities)
        for language, batch in _split_by_language(batches):
            lang_idx = self.languages.index(language)
            lang_probs = self.probabilities[:, lang_idx].copy()
            counts = batch["uses"].to_numpy()
            for start, end in split_balanced_ranges(
                byte_sizes(batch["word"]), _LATTICE_CELLS
            ):
                lattice = Lattice(self.trie, batch["word"][start:end])
                piece_counts[:, lang_idx] += lattice.expected_uses(
                    lang_probs, counts[start:end]
                )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": cells, "uses": piece_counts.ravel()[cells]})

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lexicon = _build_lexicon(texts)
        word_chunks = chunks(lexicon.words, _LATTICE_CELLS // len(self.languages))
        lattices = (Lattice(self.trie, words) for words in word_chunks)
        all_probs = np.pad(
            self.probabilities, [(0, 0), (0, 1)], constant_values=1 / self.trie.size
        )
        word_log_probs = np.hstack(
            [lattice.log_likelihoods(all_probs) for lattice in lattices]
        )
        scores = np.column_stack([lexicon.sum_per_text(row) for row in word_log_probs])
        scores += np.log([*self.priors, _FOREIGN_PRIOR])
        log_posteriors = (scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))[
            :, :-1
        ]
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predicted_langs = pa.array(self.languages).take(log_posteriors.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, predicted_langs, UNDETERMINED),
            score=pc.if_else(has_letter, np.exp(log_posteriors.max(axis=1)), 0.0),
        )

    def prediction(self, column: str = "text") -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its posterior ``score``.

        Ties go to the first language by name. Texts that are null or have no letters get ``und``
        with score 0, as does every text if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        chunk_bytes = LEXICON_BYTES // -(-len(self.languages) // 8)
        return_type = "struct<lang_pred: string, score: double>"
        return per_text(self._predict, return_type, column, chunk_bytes)


def fit_languages(
    docs: DataFrame, pieces: Sequence[bytes], iterations: int = 2
) -> LanguageModel:
    """Fit a model by expectation-maximization on all rows that have a ``lang`` and letters.

    The texts are scanned once to build a table of word counts. Each iteration scans that table and
    collects only the expected piece counts to the driver. Rows are not deduplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    training_docs = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    word_counts = materialize(
        training_docs.filter(col("lang").isNotNull())
        .mapInArrow(_count_words, "lang string, word string, uses bigint")
        .filter(col("word") != "")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .sortWithinPartitions("lang", "word")
    )
    lang_totals = dict(
        sorted(word_counts.groupBy("lang").sum("uses").head(MAX_LANGUAGES + 1))
    )
    if len(lang_totals) > MAX_LANGUAGES:
        raise SetupError(f"the column lang holds more than {MAX_LANGUAGES} languages")

    trie = PieceTrie(pieces)
    priors = np.fromiter(lang_totals.values(), float)
    make_model = partial(LanguageModel, trie, list(lang_totals), priors / priors.sum())
    probs = np.full((trie.size, len(lang_totals)), 1 / trie.size)
    for _ in range(iterations):
        counts = word_counts.mapInArrow(
            make_model(probs).expected_uses, "cell bigint, uses double"
        )
        cell_totals = counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = np.zeros_like(probs)
        piece_counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals[
            "uses"
        ].to_numpy()
        probs = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + _SMOOTHING / trie.size
    return make_model(probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id``, ``lang_pred`` and ``score`` of every row, without a shuffle.

    Rows with null or duplicate ids are scored normally, and texts are never truncated. Extra
    columns, including ``lang``, are ignored. Empty input produces empty output.
    """
    return docs.select("doc_id", model.prediction().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``min_score``.

    ``min_score`` must be positive. Texts without letters are always dropped. If the model has no
    languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    return docs.filter(model.prediction()["score"] >= min_score)
