"""Detect benchmark contamination in training documents.

Each passage of each document is queried against a BM25 index of the benchmark items. Items scoring
above a threshold are retrieved as candidates, then verified by their question and answer overlap
with the passage. Matching ignores case and punctuation. The index is shipped to the executors, so
document text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    inline,
    left,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftleft,
    size,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from chainsift.llm.corpus import per_text, sanitize_text
from chainsift.llm.kernels.arrays import lengths_to_offsets
from chainsift.llm.kernels.wand import InvertedIndex
from chainsift.llm.kernels.words import Words, alphanumeric
from chainsift.operators.keyed import lookup
from chainsift.operators.unions import union_all
from chainsift.sources.folders import materialize

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75

# Fixed-point scale: the impacts of an item's terms sum to this value.
_FULL_SCORE = 1 << 30

_MIN_STRIDE = 64


@dataclass(frozen=True)
class LeakMatchConfig:
    """Thresholds for deciding whether a benchmark item has leaked into a passage.

    An item is a candidate if its BM25 score is at least ``min_score`` times the score of its own
    text. A word is covered if it is part of an n-gram of ``run_words`` words that also occurs in
    the passage; a shorter question or answer must match in full. The item has leaked if both its
    question and answer reach ``min_overlap`` coverage, or if either does with at least
    ``telling_words`` covered words. Items with fewer than ``min_words`` words would match by chance
    and are never reported.

    Each index holds about ``index_words`` words in total. A larger benchmark requires one pass over
    the documents per index, which does not affect the result.
    """

    min_score: float = 0.25
    run_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 13
    min_words: int = 5
    index_words: int = 2_000_000

    def covered(self, part: Sequence[int], passage: Sequence[int]) -> int:
        n = min(self.run_words, len(part))
        passage_ngrams = set(zip(*(passage[shift:] for shift in range(n))))
        ngrams = enumerate(zip(*(part[shift:] for shift in range(n))))
        return len(
            {
                i + shift
                for i, ngram in ngrams
                if ngram in passage_ngrams
                for shift in range(n)
            }
        )

    def overlaps(
        self, parts: Sequence[Sequence[int]], passage: Sequence[int]
    ) -> list[float | None] | None:
        """Return each part's overlap ratio (None if empty), or None if the item has not leaked."""
        counts = [self.covered(part, passage) for part in parts]
        passed = [
            count >= self.min_overlap * len(part) for count, part in zip(counts, parts)
        ]
        if all(passed) or any(
            ok and n >= self.telling_words for ok, n in zip(passed, counts)
        ):
            return [
                count / len(part) if part else None
                for count, part in zip(counts, parts)
            ]
        return None


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``, the last of multiple sentences or lines."""
    text = sanitize_text()
    answer = regexp_extract(text, r"(?s)^.*(?:[.?!]\s|\n)(\S*?[\p{L}\p{N}].*)", 1)
    question = left(text, F.length(text) - F.length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _hash_words(texts: pa.Array) -> pa.ListArray:
    words = Words.caseless(texts, alphanumeric)
    return pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64))


def _build_postings(items: DataFrame, num_items: int, mean_terms: float) -> DataFrame:
    """Return a row per ``item`` and ``term``; ``impact`` is its share of the item's BM25 score.

    Terms are word bigrams, since unigrams would match almost any passage.
    """
    words = concat("question", "answer")
    length = col("words") - 1
    bigrams = zip_with(
        F.slice(words, 1, length),
        F.slice(words, 2, length),
        lambda first, second: shiftleft(first, 1).bitwiseXOR(second),
    )
    terms = items.select("item", "words", explode(bigrams).alias("term"))
    terms = terms.groupBy("item", "words", "term").agg(F.count("*").alias("uses"))
    idf = log1p((num_items - F.count("*") + 0.5) / (F.count("*") + 0.5))
    length_norm = _K1 * (1 - _B + _B * length / mean_terms)
    weight = col("rarity") * col("uses") * (_K1 + 1) / (col("uses") + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("item"))
    with_idf = lookup(
        terms, terms.groupBy("term").agg(idf.alias("rarity")), ["term"], "inner"
    )
    return with_idf.select(
        "item", "term", ceil(normalized_weight * _FULL_SCORE).alias("impact")
    )


class _LeakSearcher:
    """Searches one index shard. Passages overlap by 50%, and any item fits in half a passage."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, stride: int, config: LeakMatchConfig
    ):
        self._items = items.sort_by("item")
        self._stride = stride
        self._matching = config
        item_indices = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        self._index = InvertedIndex(
            postings["term"].to_numpy(), item_indices, postings["impact"].to_numpy()
        )
        metric_fields = dict.fromkeys(
            ["score", "question_overlap", "answer_overlap"], pa.float64()
        )
        self._type = pa.list_(
            pa.struct({"item_id": items["item_id"].type} | metric_fields)
        )

    def _retrieve(self, words: Words) -> Iterator[tuple[int, list[int], int, float]]:
        """Yield (text index, passage hashes, item index, score) for each candidate match."""
        hashes = words.hashes.view(np.int64)
        offsets = words.offsets
        terms = self._index.term_numbers((hashes[:-1] << 1) ^ hashes[1:])
        pos = np.flatnonzero(terms >= 0)
        text_indices = np.searchsorted(offsets, pos, side="right") - 1
        in_bounds = pos + 1 < offsets[text_indices + 1]
        pos = pos[in_bounds]
        text_indices = text_indices[in_bounds]
        passage_offsets = lengths_to_offsets(np.diff(offsets) // self._stride + 1)
        block = (pos - offsets[text_indices]) // self._stride
        queries = (
            passage_offsets[text_indices] + np.stack([block, np.maximum(block - 1, 0)])
        ).ravel()

        threshold = max(round(self._matching.min_score * _FULL_SCORE), 1)
        for query, item, score in self._index.search(
            queries, np.tile(terms[pos], 2), threshold
        ):
            text_idx = np.searchsorted(passage_offsets, query, side="right") - 1
            start = (
                offsets[text_idx] + (query - passage_offsets[text_idx]) * self._stride
            )
            passage = hashes[
                start : min(start + 2 * self._stride + 1, offsets[text_idx + 1])
            ]
            yield text_idx, passage.tolist(), item, min(score / _FULL_SCORE, 1.0)

    def _search(self, texts: pa.Array) -> pa.Array:
        leaks_by_text: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, passage, item, score in self._retrieve(
            Words.caseless(texts, alphanumeric)
        ):
            parts = [self._items[name][item].as_py() for name in ("question", "answer")]
            if overlaps := self._matching.overlaps(parts, passage):
                leak = self._items["item_id"][item].as_py(), score, *overlaps
                leaks_by_text[text_idx][item] = max(
                    leak, leaks_by_text[text_idx].get(item, leak)
                )
        return pa.array([list(leaks.values()) for leaks in leaks_by_text], self._type)

    def leaks(self) -> Column:
        return per_text(self._search, from_arrow_type(self._type).simpleString())


def _iter_searchers(
    items: DataFrame, config: LeakMatchConfig
) -> Iterator[_LeakSearcher]:
    """Yield one searcher per index shard. BM25 statistics are computed over all items."""
    parts = [
        per_text(_hash_words, "array<bigint>", n).alias(n)
        for n in ("question", "answer")
    ]
    items = materialize(
        items.select("item_id", "question", "answer")
        .distinct()
        .select("item_id", *parts)
        .withColumn("words", size("question") + size("answer"))
        .withColumn("item", monotonically_increasing_id())
    ).where(col("words") >= max(config.min_words, 2))
    stats = items.agg(F.count("*"), F.sum("words"), F.max("words")).first()
    num_items, total_words, max_words = (stat or 0 for stat in stats)
    postings = _build_postings(
        items, num_items, total_words / num_items - 1 if num_items else 1
    )
    num_shards = total_words // config.index_words + 1
    for shard in range(num_shards):
        in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard
        tables = items.where(in_shard).toArrow(), postings.where(in_shard).toArrow()
        yield _LeakSearcher(*tables, max(max_words, _MIN_STRIDE), config)


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Return one row per document and leaked item, with metrics for the top-scoring passage.

    ``items`` must have ``item_id``, ``question`` and ``answer``. A null question or answer is
    treated as empty and gets a null overlap. Items are deduplicated. The output columns are
    ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``. Duplicate
    documents are each reported, and null or empty texts never match. Long texts are searched in
    full, and score ties are broken by higher overlap. Null ids are passed through and extra columns
    are ignored. The result is empty if either input is empty.
    """
    return union_all(
        [
            materialize(docs.select("doc_id", inline(searcher.leaks())))
            for searcher in _iter_searchers(items, config)
        ]
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged and regardless of their ids."""
    for shard, searcher in enumerate(_iter_searchers(items, config)):
        docs = (materialize(docs) if shard else docs).where(size(searcher.leaks()) == 0)
    return docs
