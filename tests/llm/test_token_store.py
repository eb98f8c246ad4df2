import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from chainsift.llm.corpus import tokenizer_file
from chainsift.llm.kernels.addressable import encode_levels, read_levels
from chainsift.llm.kernels.byte_pairs import TextEncoder
from chainsift.llm.queries import token_ids
from chainsift.llm.token_store import TOKENIZER, TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import get_final_plan, collect_sorted_tuples

FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0 　aé日😀7.,<'", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))


@pytest.fixture(scope="module")
def encoder(library) -> TextEncoder:
    return TextEncoder(library)


def encode_text(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def checksums(library: Tokenizer, rows: list[tuple]) -> list[tuple]:
    start, expected = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array([*encode_text(library, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return expected


@settings(deadline=None, database=None)
@given(st.integers(1, 32), st.integers(1, 3_000), st.integers(0, 99))
def test_level_encoding_supports_random_access(bit_width, num_values, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bit_width, num_values) >> rng.integers(
        0, bit_width + 1, num_values
    )
    positions = rng.permutation(num_values)
    levels = encode_levels(values.astype(np.uint32))
    assert read_levels(levels, positions).tolist() == values[positions].tolist()


def test_level_encoding_compresses_small_values():
    values = (
        np.random.default_rng(0).zipf(1.5, 50_000).clip(max=50_000).astype(np.uint32)
    )
    levels = encode_levels(values)
    assert (
        len(levels) > 2
        and sum(len(buffer) for level in levels for buffer in level[1:]) < 45_000
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    encoded = [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder(pa.array(texts)).to_pylist()
    ]
    assert encoded == [encode_text(library, text) for text in texts]


def test_sample_round_trips_in_doc_id_order(spark, sample_data, library):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    assert collect_sorted_tuples(token_ids(spark, sample_data)) == checksums(
        library, rows
    )


def test_stores_all_edge_case_rows(spark, library):
    checksums_df = (
        write_token_store(make_edge_case_documents(spark)).checksums().orderBy("start")
    )
    assert checksums_df.collect() == checksums(library, EDGE_CASE_ROWS)


def test_empty_input_creates_empty_store(spark):
    store = write_token_store(documents(spark, []))
    assert store.documents().isEmpty() and store.tokens_at([0]).isEmpty()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_tokens_at_reads_across_shards_and_segments(spark, folder, name):
    rows = [(n * 7, generate_text(n, n % 20)) for n in range(200)]
    tokenizer_path = tokenizer_file(name)
    docs = documents(spark, reversed(rows))
    write_token_store(
        docs, folder.path, tokenizer_path, end_id=70_000, shards=4, segment_tokens=300
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    corpus_tokens = [
        token for _, text in rows for token in (*encode_text(tokenizer, text), 70_000)
    ]

    positions = {
        0,
        len(corpus_tokens) - 1,
        *random.Random(0).sample(range(len(corpus_tokens)), 300),
    }
    tokens_df = TokenStore(spark, folder.path).tokens_at(
        [*positions, -1, len(corpus_tokens)]
    )
    assert collect_sorted_tuples(tokens_df) == [
        (position, corpus_tokens[position]) for position in sorted(positions)
    ]
    assert spark.read.parquet(f"{folder.path}/shards").count() == 4


def test_gather_reads_across_pages_and_deduplicates_positions(spark, library):
    rows = [
        (doc_id, generate_text(doc_id, 60_000 if doc_id == 50 else 300))
        for doc_id in range(100)
    ]
    store = write_token_store(documents(spark, rows), shards=3, segment_tokens=5_000)
    corpus_tokens = [
        token for _, text in rows for token in (*encode_text(library, text), 0)
    ]
    assert len(corpus_tokens) > 3 << 16

    strided_df = spark.range(-6, len(corpus_tokens) + 9, 3).toDF("position")
    skewed_df = spark.range(200_000).selectExpr("IF(id % 9 = 0, NULL, 3) AS position")
    positions_df = strided_df.union(skewed_df).selectExpr(
        "*", "1 AS start", "2 AS page", "3 AS positions"
    )
    assert (
        collect_sorted_tuples(store.gather(positions_df))
        == list(enumerate(corpus_tokens))[::3]
    )
    assert store.gather(positions_df.limit(0)).isEmpty()


def test_point_lookup_uses_predicate_pushdown_and_store_rejects_overwrite(
    spark, folder
):
    docs = documents(spark, [(1, generate_text(1))])
    plan = get_final_plan(write_token_store(docs, folder.path).tokens_at([5]))
    assert (
        "PushedFilters: [IsNotNull(shard), IsNotNull(end), IsNotNull(begin), EqualTo("
        in plan
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, folder.path)
