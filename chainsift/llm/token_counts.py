"""WordPiece token counting with an automaton, without materializing the tokens."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from chainsift.llm.corpus import LEXICON_BYTES, per_text, tokenizer_file
from chainsift.llm.kernels.arrays import to_struct_array, byte_sizes
from chainsift.llm.kernels.automaton import PieceAutomaton
from chainsift.llm.kernels.words import Lexicon

VOCABULARY = "piece_bpe_32k.model"

_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def load_word_pieces(
    vocab_path: Path | str | None = None,
) -> tuple[list[str], list[str]]:
    """Load the word-initial and continuation pieces of a SentencePiece model.

    Control, unknown and byte pieces are excluded. As in WordPiece vocabularies, a single character
    may either start or continue a word.
    """
    model = SentencePieceProcessor(
        model_file=str(vocab_path or tokenizer_file(VOCABULARY))
    )
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuations = [piece for piece in pieces if not piece.startswith(_WORD_MARK)]
    initial_pieces = [
        piece[1:] for piece in pieces if piece.startswith(_WORD_MARK) and piece[1:]
    ]
    return (
        initial_pieces + [piece for piece in continuations if len(piece) == 1],
        continuations,
    )


def load_automaton(vocab_path: Path | str | None = None) -> PieceAutomaton:
    return PieceAutomaton(*load_word_pieces(vocab_path))


def _count_pieces(automaton: PieceAutomaton, texts: pa.Array) -> pa.StructArray:
    lexicon = Lexicon.of(texts)
    is_word = byte_sizes(lexicon.words) > 0
    n_pieces = np.fromiter(map(automaton.count, lexicon.words.to_pylist()), np.int64)
    is_unknown = is_word & (n_pieces == 0)
    counts = {
        "n_words": is_word,
        "n_tokens": n_pieces + is_unknown,
        "n_unknown": is_unknown,
    }
    return to_struct_array(
        **{
            name: lexicon.sum_per_text(values).astype(np.int64)
            for name, values in counts.items()
        }
    )


def piece_counts(automaton: PieceAutomaton, column: str = "text") -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for each text.

    Words are whitespace-delimited and have no length limit. A word that greedy matching cannot
    tokenize counts as one unknown token. All counts are 0 for null or blank text.
    """
    return_type = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"
    return per_text(
        partial(_count_pieces, automaton), return_type, column, LEXICON_BYTES
    )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return each row's ``doc_id`` and ``piece_counts`` fields, without a shuffle.

    Rows with null or duplicate ids are processed normally, and long text is not truncated.
    Extra columns are ignored, and empty input yields empty output.
    """
    counts = docs.select("doc_id", piece_counts(automaton).alias("counts"))
    return counts.select("doc_id", "counts.*")
