import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from chainsift.errors import SetupError
from chainsift.llm.kernels.lattice import RUN_BYTES, Lattice, PieceTrie
from chainsift.llm.language import (
    MAX_LANGUAGES,
    fit_languages,
    identify_languages,
    filter_by_language_score,
    load_pieces,
)
from chainsift.llm.queries import language_id
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_tuples

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab", b"bbbb"]
WORDS = ["", "a", "abab", "aababbbbba", "bbbbbbbbb"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for n in range(100, 130)
        for lang in ("aa", "bb")
    ]
    return fit_languages(documents(spark, rows), load_pieces())


def test_forward_pass_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    likelihoods = [
        sum(
            probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(w.encode())
        )
        for w in WORDS
    ]
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    assert np.allclose(lattice.log_likelihoods(probs), np.log(likelihoods).T)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_word_likelihood_is_independent_of_batch(count):
    rng = np.random.default_rng(count)
    words = ["".join(rng.choice(["a", "b"], rng.integers(11))) for _ in range(count)]
    probs = rng.dirichlet(np.ones(len(PIECES)))
    likelihoods = [
        sum(
            probs[piece_ids].prod()
            for piece_ids in enumerate_segmentations(word.encode())
        )
        for word in words
    ]
    lattice = Lattice(PieceTrie(PIECES), pa.array(words, pa.string()))
    assert np.allclose(lattice.log_likelihoods(probs[:, None])[0], np.log(likelihoods))


def test_expected_piece_counts_weight_segmentations_by_probability():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    counts = np.arange(1, 6)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        segmentations = [
            (piece_ids, probs[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        for piece_ids, prob in segmentations:
            np.add.at(
                expected, piece_ids, count * prob / sum(p for _, p in segmentations)
            )
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    assert np.allclose(lattice.expected_uses(probs, counts), expected)


def test_every_byte_of_a_long_word_is_scored():
    length = 1_000 * RUN_BYTES + 1
    lattice = Lattice(PieceTrie(PIECES), pa.array(["a" * length]))
    score = lattice.log_likelihoods(np.full((len(PIECES), 1), 2e-8)).item()
    assert math.isclose(score, length * math.log(2e-8))


def test_predicts_language_of_held_out_documents(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_data, "documents")}
    rows = language_id(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 2_000) + " " + generate_text(2, 8_000, "bb").upper()
    assert identify_languages(documents(spark, [(1, text)]), model).collect() == [
        (1, "bb", 1.0)
    ]


def test_filters_out_unknown_languages_and_noise(spark, model):
    texts = [
        generate_text(1),
        "Это совсем другой язык.",
        "xqz vvjx qqwyp zzxj",
        "Words of another tongue.",
    ]
    filtered = filter_by_language_score(documents(spark, enumerate(texts)), model)
    assert [row.doc_id for row in filtered.collect()] == [0]


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    edge_case_model = fit_languages(docs, load_pieces())
    predictions = collect_sorted_tuples(
        identify_languages(docs, edge_case_model).filter("doc_id BETWEEN 1 AND 8")
    )
    assert predictions[:4] == [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, 4)]
    assert [row[:2] for row in predictions[4:]] == [
        (5, "bb"),
        (6, "aa"),
        (7, "aa"),
        (8, "aa"),
        (8, "aa"),
    ]
    filtered = filter_by_language_score(docs, edge_case_model)
    assert collect_sorted_tuples(filtered) == collect_sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 4)")
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    tied_model = fit_languages(docs, load_pieces())
    tie_score = pytest.approx(0.5)
    assert collect_sorted_tuples(identify_languages(docs, tied_model)) == [
        (1, "yy", tie_score),
        (2, "yy", tie_score),
    ]
    assert filter_by_language_score(docs, tied_model).isEmpty()


def test_empty_model_drops_only_texts_without_letters(spark):
    empty_model = fit_languages(documents(spark, []), load_pieces())
    docs = documents(spark, [(1, "word"), (2, "7")])
    assert collect_sorted_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]


def test_fit_raises_on_too_many_languages(spark):
    rows = [(i, "word", str(i)) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(SetupError, match="languages"):
        fit_languages(documents(spark, rows), load_pieces())
