import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainsift.llm.corpus import tokenizer_file
from chainsift.llm.token_store import TOKENIZER, TokenStore
from chainsift.sources.folders import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    make_document_table,
)

BENCHMARK_ITEM = generate_text(777, 30)


@pytest.fixture
def corpus(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, corpus):
    injected_rows = [
        (20, generate_text(20, 200), "aa", "src1"),
        (21, generate_text(20, 200) + " Kaki.", "aa", "src4"),
        (22, f"{generate_text(22)} {BENCHMARK_ITEM}", "aa", "src1"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, injected_rows), allowMissingColumns=True
    )
    *filter_stages, (_, mixing_stage), (_, encoding_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[1, 2, 3, 4], [8, 21], [22]], strict=True
    ):
        before, docs = Counter(docs.collect()), materialize(stage(spark, docs, corpus))
        after = Counter(docs.collect())
        assert (
            after <= before
            and sorted(row.doc_id for row in (before - after).elements()) == dropped_ids
        )

    mixed = materialize(mixing_stage(spark, docs, corpus))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(after)
    stored = encoding_stage(spark, mixed, corpus).select("doc_id").collect()
    assert stored and Counter(stored) == Counter(mixed.select("doc_id").collect())


@pytest.mark.parametrize("size", [0, 300])
def test_run_writes_mixture_to_token_store(spark, corpus, folder, size):
    rows = [(n, generate_text(n % 250), "aa", f"src{n % 3}") for n in range(size)]
    pq.write_table(make_document_table(rows), f"{corpus}/documents.parquet")
    report = corpus_pipeline.run(spark, corpus, folder.path).orderBy("start").collect()
    stored = TokenStore(spark, folder.path).documents().orderBy("start").collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    texts = [
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()) for row in stored
    ]
    assert texts == [generate_text(row.doc_id) for row in report]
    assert [zlib.crc32(row.ids) for row in stored] == [row.ids_crc32 for row in report]
    assert len(report) == pytest.approx(size / 2, rel=0.05)


def test_benchmark_change_applies_without_rerunning_upstream_stages(
    spark, corpus, folder, monkeypatch
):
    def fail_if_called(spark, docs, sf_dir):
        raise AssertionError("a finished stage ran again")

    rows = [(n, generate_text(n), "aa", "src1") for n in range(20)]
    pq.write_table(make_document_table(rows), f"{corpus}/documents.parquet")
    leaked_id = corpus_pipeline.run(spark, corpus, work=folder.path).first().doc_id

    items = pa.table(
        {"item_id": [0, 1], "text": [BENCHMARK_ITEM, generate_text(leaked_id)]}
    )
    pq.write_table(items, f"{corpus}/benchmark.parquet")
    stubbed_stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES[:2]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", stubbed_stages + corpus_pipeline.STAGES[2:]
    )
    stored_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus, work=folder.path).collect()
    }
    assert stored_ids and leaked_id not in stored_ids
