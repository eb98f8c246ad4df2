"""Tests for PII masking. All addresses and numbers are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from chainsift.llm.corpus import read_table
from chainsift.llm.personal_data import (
    PiiRecognizer,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.support import documents, make_edge_case_documents


def mask_texts(spark, texts, **options) -> list[str | None]:
    masked = mask_personal_data(documents(spark, enumerate(texts)), **options)
    return [row.text for row in sorted(masked.collect())]


def mask_spans_sequentially(text: str, spans) -> str:
    result, cursor = "", 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.start >= cursor:
            result += f"{text[cursor : span.start]}<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return result + text[cursor:]


def test_replaces_spans_with_pii_type_placeholders(spark):
    cases = {
        "ann@mail.example": "<EMAIL>",
        "😀 ann@mail.example,\r\nfrom 192.0.2.7 ß": "😀 <EMAIL>,\r\nfrom <IP> ß",
        "root@192.0.2.7 logged in": "<EMAIL> logged in",
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "<CARD> or 4111 1111 1111 1112",
        "é😀 ann@mail.example\n" * 20_000: "é😀 <EMAIL>\n" * 20_000,
        "": "",
        None: None,
    }
    assert mask_texts(spark, cases) == list(cases.values())


def test_overlapping_spans_are_fully_masked(spark):
    patterns = {
        "outer": "1234",
        "inner": "2",
        "late": "456",
        "short": "12",
        "twin": "1234",
    }
    recognizers = [
        PiiRecognizer(*named_pattern, lambda _: lit(True), 1.0, "id")
        for named_pattern in patterns.items()
    ]
    texts = ["a123456b", "12341234", "a2b456"]
    assert mask_texts(spark, texts, kinds=recognizers) == [
        "a<OUTER>b",
        "<OUTER><OUTER>",
        "a<INNER>b<LATE>",
    ]


def test_masking_matches_sequential_reference(spark, sample_data):
    rng = random.Random(0)
    fragments = [
        "ann@mail.example",
        "192.0.2.7",
        "+1 202 555 0143",
        " ",
        "\n",
        "😀" * 511,
        "é" * 1024,
    ]
    rows = [(-n, "".join(rng.choices(fragments, k=n))) for n in range(1, 60)]
    sample = read_table(spark, sample_data, "documents")
    docs = documents(spark, rows).unionByName(sample, allowMissingColumns=True)
    texts = dict(docs.select("doc_id", "text").collect())
    spans = dict(find_personal_data(docs).collect())
    expected = {
        doc_id: text and mask_spans_sequentially(text, spans[doc_id])
        for doc_id, text in texts.items()
    }
    assert expected != texts
    assert dict(mask_personal_data(docs).select("doc_id", "text").collect()) == expected


def test_rows_without_pii_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert Counter(mask_personal_data(docs).collect()) == Counter(docs.collect())
    assert mask_texts(spark, []) == []


def test_masking_plan_has_no_python_udf_or_shuffle(spark, sample_data, capsys):
    mask_personal_data(read_table(spark, sample_data, "documents")).explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )
