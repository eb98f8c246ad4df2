import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, lit

from chainsift.llm.fingerprints import (
    NUM_LANES,
    delete,
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    insert_paragraphs,
    estimate_similarity,
    replace_suffix,
    to_hex,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import evaluate, get_final_plan


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "b", "ab", "é ", ""], k=n % 7)) for n in range(400)
    ]
    multisets = [tuple(sorted(filter(None, text.split("\n")))) for text in texts]
    fingerprints = evaluate(spark, texts, lambda text: to_hex(fingerprint(text)))
    assert (
        len(set(multisets))
        == len(set(fingerprints))
        == len(set(zip(multisets, fingerprints)))
    )
    assert {len(hex_digest) for hex_digest in fingerprints} == {8 * NUM_LANES}


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    edited = delete(
        insert_paragraphs(fingerprint(lit("a\nb\nb")), lit("c\nd")), lit("b\nd")
    )
    (row,) = spark.range(1).select(edited, fingerprint(lit("c\nb\na"))).collect()
    assert row[0] == row[1]


def test_lanes_wrap_on_overflow(spark):
    text = lit("a")
    wrapped = insert_paragraphs(array_repeat(lit(2**31 - 1), NUM_LANES), text)
    row = (
        spark.range(1).select(fingerprint(text), wrapped, delete(wrapped, text)).first()
    )
    assert row[1] == [(lane - 1) % 2**32 - 2**31 for lane in row[0]]
    assert row[2] == [2**31 - 1] * NUM_LANES


def test_replace_suffix_matches_recomputed_fingerprint(spark):
    text = "ab\n\n😀d\ne\n"
    suffixes = ["", "x", "\nx\ny", None]
    rows = [
        (text, n, suffix, text[:n] + (suffix or ""))
        for n in range(len(text) + 1)
        for suffix in suffixes
    ]
    edits = spark.createDataFrame(
        [*rows, (None, 0, "x", "x")], ["text", "kept", "end", "new"]
    )
    updated = replace_suffix(
        fingerprint(edits.text), edits.text, edits.kept.cast("int"), edits.end
    )
    assert all(
        row[0] for row in edits.select(updated == fingerprint(edits.new)).collect()
    )


@pytest.mark.parametrize("shared", [0, 100, 250, 300])
def test_similarity_approximates_paragraph_jaccard(spark, shared):
    def make_text(seed: int, start: int) -> str:
        return "\n".join(f"{seed} {i}" for i in range(start, start + 300))

    pairs = [[make_text(seed, 0), make_text(seed, 300 - shared)] for seed in range(20)]
    estimates = evaluate(
        spark,
        pairs,
        lambda pair: estimate_similarity(fingerprint(pair[0]), fingerprint(pair[1])),
    )
    assert np.mean(estimates) == pytest.approx(shared / (600 - shared), abs=0.06)
    assert 0 <= min(estimates) <= max(estimates) <= 1


def test_empty_text_is_similar_only_to_empty_texts(spark):
    empty_fingerprint = fingerprint(lit(""))
    estimates = evaluate(
        spark,
        [None, "\n", "a"],
        lambda text: estimate_similarity(fingerprint(text), empty_fingerprint),
    )
    assert estimates == [1, 1, 0]


def test_group_fingerprint_of_edge_case_rows_matches_concatenated_text(spark):
    fingerprinted = fingerprint_documents(
        make_edge_case_documents(spark).withColumn("fingerprint", lit("own"))
    )
    combined_text = "\n".join(text or "" for _, text, *_ in EDGE_CASE_ROWS)
    assert fingerprinted.count() == len(EDGE_CASE_ROWS)
    assert [*fingerprint_groups(fingerprinted, []).first()] == evaluate(
        spark, [combined_text], fingerprint
    )
    assert "Python" not in get_final_plan(fingerprinted)


def test_empty_input_has_zero_group_fingerprint(spark):
    fingerprinted = fingerprint_documents(documents(spark, []))
    assert (
        fingerprinted.isEmpty()
        and fingerprint_groups(fingerprinted, []).first()[0] == [0] * NUM_LANES
    )
