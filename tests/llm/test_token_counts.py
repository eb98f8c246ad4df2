import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from chainsift.llm.kernels.automaton import PieceAutomaton
from chainsift.llm.queries import token_counts
from chainsift.llm.token_counts import count_tokens, load_automaton, load_word_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_rows,
)
from tests.support import get_final_plan, collect_sorted_tuples

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


def count_tokens_greedy(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    offset, count = 0, 0
    while offset < len(word):
        vocabulary = continuation_pieces if offset else initial_pieces
        ends = range(offset + 1, min(offset + 20, len(word)) + 1)
        offset, count = (
            max((end for end in ends if word[offset:end] in vocabulary), default=0),
            count + 1,
        )
        if not offset:
            return 0
    return count


@pytest.fixture(scope="module")
def automaton() -> PieceAutomaton:
    return load_automaton()


@settings(deadline=None, database=None, max_examples=500)
@given(PIECES, PIECES, st.lists(st.text("abc", max_size=12), max_size=20))
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    count_pieces = PieceAutomaton(initial_pieces, continuation_pieces).count
    assert list(map(count_pieces, words)) == [
        count_tokens_greedy(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_sample_counts_match_wordpiece_tokenizer(spark, sample_data):
    initial_pieces, continuation_pieces = load_word_pieces()
    pieces = [
        "\0",
        *set(initial_pieces),
        *(f"\1{piece}" for piece in continuation_pieces),
    ]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="\0"))
    (
        tokenizer.model.continuing_subword_prefix,
        tokenizer.model.max_input_chars_per_word,
    ) = ("\1", 10**6)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    rows = read_rows(sample_data, "documents")
    encodings = tokenizer.encode_batch([row["text"] for row in rows])
    assert collect_sorted_tuples(token_counts(spark, sample_data)) == sorted(
        (
            row["doc_id"],
            len(row["text"].split()),
            len(encoding.ids),
            encoding.ids.count(0),
        )
        for row, encoding in zip(rows, encodings)
    )


def test_edge_case_rows_are_counted_without_truncation(spark, automaton):
    pieces = list(map(set, load_word_pieces()))

    def compute_expected_counts(text: str | None) -> tuple:
        tokens_per_word = [
            count_tokens_greedy(word, *pieces) for word in (text or "").split()
        ]
        return (
            len(tokens_per_word),
            sum(tokens_per_word) + tokens_per_word.count(0),
            tokens_per_word.count(0),
        )

    actual_rows = count_tokens(make_edge_case_documents(spark), automaton).collect()
    assert sorted(map(repr, map(tuple, actual_rows))) == sorted(
        repr((doc_id, *compute_expected_counts(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert any(row.n_unknown for row in actual_rows)


def test_empty_input_returns_no_rows(spark, automaton):
    assert count_tokens(documents(spark, []), automaton).isEmpty()


def test_plan_applies_kernel_once_without_shuffle(spark, sample_data):
    plan = get_final_plan(token_counts(spark, sample_data))
    assert "Exchange" not in plan and plan.count("apply_kernel(") == 1
