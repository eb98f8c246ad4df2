"""Tests for PII detection. All addresses and numbers are synthetic or published checksum test values."""

import hashlib
import random
import re

import pytest

from chainsift.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    detect_pii_spans,
)
from chainsift.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_rows,
)
from tests.support import evaluate, get_final_plan, collect_sorted_tuples


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def found_in(spark, texts: list[str], **options) -> list[list[tuple]]:
    detected = evaluate(spark, texts, lambda text: detect_pii_spans(text, **options))
    return [[tuple(span.values()) for span in spans] for spans in detected]


def test_base_recognizers_match_reference_detectors(spark):
    fragments = [
        *"@..+- (_😀é\n",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "0" * 12,
        "+44",
        "4" + "1" * 15,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " test "], k=n % 40)) for n in range(3_000)
    ]
    actual = [
        [span[:3] for span in spans]
        for spans in found_in(spark, texts, kinds=BASE_RECOGNIZERS)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_DETECTORS)


def test_computes_sample_counts_and_digests_without_python_udf_or_shuffle(
    spark, sample_data
):
    def summarize_spans(text: str) -> tuple:
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    actual = personal_data(spark, sample_data).drop("score")
    rows = read_rows(sample_data, "documents")
    assert collect_sorted_tuples(actual) == sorted(
        (row["doc_id"], *summarize_spans(row["text"])) for row in rows
    )
    plan = get_final_plan(actual)
    assert not re.search("Python|Exchange", plan) and plan.count("[0-9@]") == 1


@pytest.mark.parametrize(
    ("kind", "context", "right", "wrong"),
    [
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("short_card", "Amex", "3782 822463 10005", "3782 822463 10006"),
        ("routing_number", "routing", "123456780", "123456781"),
        ("ssn", "SSN", "123-45-6789", "666-45-6789"),
        ("local_phone", "TÉL", "(202) 555-0143", "9 202 555-0143"),
    ],
)
def test_extended_recognizers_require_valid_value_and_context(
    spark, kind, context, right, wrong
):
    texts = [
        f"{context}: {right}.",
        f"{right}, {context}",
        f"{context}: {wrong}.",
        f"is {right}",
    ]
    context_before, context_after, invalid, no_context = found_in(spark, texts)
    assert [span[:3] for span in context_before] == [
        (kind, len(context) + 2, len(texts[0]) - 1)
    ]
    assert (len(context_after), invalid, len(no_context)) == (
        1,
        [],
        0 if context else 1,
    )


def test_context_words_adjust_score(spark):
    texts = [
        "host 192.0.2.1",
        "at 192.0.2.1",
        "version 192.0.2.1",
        f"host{' ' * 40}192.0.2.1",
    ]
    assert [score for ((*_, score),) in found_in(spark, texts)] == [
        1.0,
        0.75,
        0.5,
        0.75,
    ]


def test_avoids_quadratic_time_on_long_runs_and_many_matches(spark):
    runs = [
        "a" * 500_000 + "1",
        "1" * 500_000,
        "1 " * 250_000,
        "a@" + "b." * 250_000 + "c",
    ]
    *spans_per_run, email_spans = found_in(spark, [*runs, "é a@b.example" * 30_000])
    assert [[span[:3] for span in spans] for spans in spans_per_run] == [
        [],
        [],
        [],
        [("email", 0, 500_003)],
    ]
    assert [span[1] for span in email_spans] == list(range(2, 390_000, 13))


def test_finds_no_pii_in_edge_case_rows_or_empty_input(spark):
    rows = find_personal_data(make_edge_case_documents(spark)).collect()
    assert [row.spans for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert find_personal_data(documents(spark, [])).isEmpty()
