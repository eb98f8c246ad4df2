import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsift.llm.decontamination import (
    LeakMatchConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from chainsift.llm.kernels.wand import InvertedIndex
from chainsift.llm.queries import decontamination
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, question string, answer string"
QUESTIONS = [
    generate_text(n, num_words, "bb") for n, num_words in enumerate([30, 8, 200])
]
ANSWERS = [
    generate_text(n + 10, num_words, "bb") for n, num_words in enumerate([10, 2, 1])
]


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


@pytest.fixture
def items(spark):
    return spark.createDataFrame(zip(range(3), QUESTIONS, ANSWERS), ITEM_SCHEMA)


@settings(deadline=None, database=None)
@given(st.integers(0, 9_999), st.integers(1, 6), st.integers(1, 150))
def test_block_skipping_search_matches_exhaustive_scoring(seed, block_size, threshold):
    rng = np.random.default_rng(seed)
    impacts = rng.geometric(0.08, (12, 60)) * (
        rng.random((12, 60)) < rng.random((12, 1))
    )
    query_term_mask = rng.random((9, 14)) < 0.4
    index = InvertedIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    queries, terms = np.nonzero(query_term_mask)
    term_ids = index.term_numbers(terms)
    hits = index.search(queries[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_term_mask[:, :12] @ impacts
    assert sorted(hits) == [
        (*idx, scores[*idx]) for idx in np.argwhere(scores >= threshold)
    ]


def test_sample_contamination_flags_match_substring_search(spark, sample_data):
    def normalize(text: str) -> str:
        return f" {' '.join(tokenize_words(text))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_rows(sample_data, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_rows(sample_data, "documents")
    }
    item_ids_by_doc = {
        doc_id: ",".join(
            str(item_id) for item_id in sorted(items) if items[item_id] in text
        )
        for doc_id, text in texts.items()
    }
    actual = decontamination(spark, sample_data).drop("score")
    assert collect_sorted_tuples(actual) == sorted(
        (doc_id, bool(ids), ids) for doc_id, ids in item_ids_by_doc.items()
    )


def test_finds_leaked_item_at_any_position(spark, items):
    words = generate_text(50, 450).split(" ")
    item_text = f"{QUESTIONS[2]} {ANSWERS[2]}"
    rows = [
        (pos, " ".join([*words[:pos], item_text, *words[pos:]]))
        for pos in range(len(words) + 1)
    ]
    leaks = collect_sorted_tuples(find_leaks(documents(spark, rows), items))
    assert leaks == [(pos, 2, 1.0, 1.0, 1.0) for pos, _ in rows]


def test_verifies_question_and_answer_regardless_of_index_sharding(spark, items):
    words = QUESTIONS[0].split()
    bigrams = [" ".join(pair) for pair in pairwise(words)]
    texts = [
        f"Q: {QUESTIONS[0].upper()} | A: {ANSWERS[0].replace(' ', ', ')}",
        " ".join([*words[:15], "other", *words[16:], ANSWERS[0]]),
        QUESTIONS[0],
        f"{QUESTIONS[1]} The answer is {ANSWERS[1]}",
        QUESTIONS[1],
        " and ".join(bigrams),
        ANSWERS[0],
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n)} {text} {generate_text(-n)}")
            for n, text in enumerate(texts)
        ],
    )
    leaks = find_leaks(docs, items)
    assert collect_sorted_tuples(leaks.drop("score")) == [
        (0, 0, 1.0, 1.0),
        (1, 0, 29 / 30, 1.0),
        (2, 0, 1.0, 0.0),
        (3, 1, 1.0, 1.0),
    ]
    sharded_config = LeakMatchConfig(index_words=100)
    assert collect_sorted_tuples(
        find_leaks(docs, items, sharded_config)
    ) == collect_sorted_tuples(leaks)
    clean_docs = drop_contaminated(docs, items, sharded_config)
    assert collect_sorted_tuples(clean_docs) == collect_sorted_tuples(
        docs.filter("doc_id > 3")
    )


def test_score_is_bm25_normalized_by_item_self_score(spark, items):
    term_counts = [
        Counter(pairwise(tokenize_words(f"{q} {a}")))
        for q, a in zip(QUESTIONS, ANSWERS)
    ]
    length_norm = 1.2 * (
        0.25
        + 0.75
        * term_counts[0].total()
        / np.mean([counts.total() for counts in term_counts])
    )

    def bm25_weight(term: tuple) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[0][term]
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    expected = sum(map(bm25_weight, set(pairwise(tokenize_words(QUESTIONS[0]))))) / sum(
        map(bm25_weight, term_counts[0])
    )
    (leak,) = find_leaks(documents(spark, [(1, QUESTIONS[0])]), items).collect()
    assert leak.score == pytest.approx(expected)


def test_handles_edge_case_documents_and_items(spark):
    rows = [(1, generate_text(8), None)] * 2 + [
        (None, None, generate_text(9, lang="bb")),
        (2, None, None),
    ]
    items = spark.createDataFrame([*rows, (3, "12 + 34", "46")], ITEM_SCHEMA)
    docs = make_edge_case_documents(spark)
    assert Counter(find_leaks(docs, items).collect()) == {
        (8, 1, 1.0, 1.0, None): 2,
        (None, None, 1.0, None, 1.0): 1,
    }
    assert collect_sorted_tuples(
        drop_contaminated(docs, items)
    ) == collect_sorted_tuples(docs.filter("doc_id <> 8"))


def test_empty_inputs_produce_no_leaks(spark, items):
    docs = documents(spark, [(1, QUESTIONS[0])])
    assert find_leaks(documents(spark, []), items).isEmpty()
    assert drop_contaminated(docs, items.limit(0)).count() == 1


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["Who? Me. You.", "One line\nand another ...", "Only 3.5 of one.", None]
    benchmark = spark.createDataFrame(enumerate(texts), "item_id int, text string")
    assert [row[1:] for row in collect_sorted_tuples(split_items(benchmark))] == [
        ("Who? Me. ", "You."),
        ("One line\n", "and another ..."),
        ("Only 3.5 of one.", ""),
        ("", ""),
    ]
