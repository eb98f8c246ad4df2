"""Tests for decoding topic records. All payloads are synthetic, and many deliberately corrupt."""

import json
import random

import pytest

from chainsift.domain.messages import get_decoded_messages, validate_records
from chainsift.functions.payloads import message_fields, message_payload, parse_message
from chainsift.schemas import MESSAGE, MESSAGE_ENTRY
from tests import awkward, by_hand
from tests.support import evaluate, create_dataframe, collect_rows

ENTRY = dict.fromkeys(MESSAGE_ENTRY.names)

# Payloads that would parse as a single object if they could escape the parser's wrapper array.
INJECTION_PAYLOADS = [
    b"{},{}",
    b"{}]}",
    b'{}],"items":[{}',
    b'{},{"seal":true}]}',
    b'{}],"fault":null,"x":[{}',
    b'{"a":[{}',
    b'{"a":"',
]


def generate_corrupted_payloads(num_payloads: int) -> list[bytes]:
    """Generate copies of a message, each with one to three bytes inserted, replaced or removed."""
    rng = random.Random(5)
    message = {
        "address": "a\\é",
        "tx": [{"hash": "h", "gas": [1.5, None]}],
        "itx": 7,
        "x": {},
    }
    replacements = [b"", *(bytes([value]) for value in b'{}[]",:\\ 0-e.n\n\t\x00\xff/')]
    payloads = []
    for _ in range(num_payloads):
        payload = bytearray(json.dumps(message, ensure_ascii=False).encode())
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(payload) + 1)
            payload[start : start + rng.randrange(2)] = rng.choice(replacements)
        payloads.append(bytes(payload))
    return payloads


@pytest.mark.parametrize("fields", [MESSAGE, message_fields("address", "bytecode")])
def test_parses_complete_json_objects_and_rejects_other_payloads(spark, fields):
    payloads = [
        *awkward.MALFORMED_PAYLOADS,
        *INJECTION_PAYLOADS,
        b"{}",
        b" {}\n",
        *generate_corrupted_payloads(4_000),
    ]
    parsed = evaluate(spark, payloads, lambda payload: parse_message(payload, fields))
    accepted = {
        payload for payload, message in zip(payloads, parsed) if message is not None
    }
    assert accepted == {
        payload for payload in payloads if by_hand.message_of(payload) is not None
    }


def test_array_type_mismatch_does_not_affect_other_fields(spark):
    invalid_values = ["busy", 7, {"hash": "h"}, [{"hash": "h"}, 1], [[]]]
    payloads = [
        json.dumps({"tx": tx, "itx": [{}, None], "supply": 0}).encode()
        for tx in invalid_values
    ]
    for message in evaluate(spark, payloads, parse_message):
        assert (message["tx"], message["itx"], message["supply"]) == (
            None,
            [ENTRY, None],
            "0",
        )


def test_large_integers_preserve_precision(spark):
    (message,) = evaluate(
        spark, [json.dumps({"supply": 2**256}).encode()], parse_message
    )
    assert message["supply"] == str(2**256)


def test_decimal_and_exponent_literals_are_preserved_verbatim(spark):
    numbers = [
        "1e30",
        "1E+2",
        "-2.50e-07",
        "0.10",
        "-0.0",
        "1e999",
        "-1e999",
        f"{2**256}.0",
    ]
    texts = [
        *numbers,
        *(f'[{number},{{"value":{number}}},"{number}"]' for number in numbers),
    ]
    supply_payloads = [f'{{"itx":{text},"supply":{text}}}'.encode() for text in texts]
    tx_payloads = [
        f'{{"tx":[null,{{}},{{"value": {text} }}]}}'.encode() for text in texts
    ]
    empty_message = dict.fromkeys(MESSAGE.names)
    assert evaluate(spark, supply_payloads + tx_payloads, parse_message) == [
        *(empty_message | {"supply": text} for text in texts),
        *(
            empty_message | {"tx": [None, ENTRY, ENTRY | {"value": text}]}
            for text in texts
        ),
    ]


def test_numbers_within_strings_are_unchanged(spark):
    texts = ["a:1.50,", '":1.50}', "\\", '\\":[1e3]', '"\\' * 200_000]
    payloads = [
        f'{{"address":{json.dumps(text)},"supply":1.50}}'.encode() for text in texts
    ]
    messages = evaluate(spark, payloads, parse_message)
    assert [(m["address"], m["supply"]) for m in messages] == [
        (text, "1.50") for text in texts
    ]


def test_payloads_with_malformed_numbers_parse_to_null(spark):
    numbers = [
        "01.5",
        "+1.5",
        "--1.5",
        ".5",
        "1.",
        "1e",
        "1.5.5",
        "1.5 2.5",
        '"a"1.5',
        "{1.5:1}",
    ]
    payloads = [f'{{"supply":{number}}}'.encode() for number in numbers]
    assert evaluate(spark, payloads, parse_message) == [None] * len(numbers)


def test_message_serialization_round_trip(spark):
    messages = [
        dict.fromkeys(MESSAGE.names, text)
        | {"tx": [ENTRY | {"input": text}, None], "itx": []}
        for text in awkward.NAMES
    ]
    records_df = create_dataframe(spark, messages, MESSAGE).select(
        message_payload().alias("payload")
    )
    assert [json.loads(row["payload"]) for row in collect_rows(records_df)] == messages
    assert collect_rows(get_decoded_messages(records_df)) == messages


def test_validation_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "empty_payload",
        b"": "empty_payload",
        b"[]": "not_json_object",
        b'{"bytecode": "zz"}': "missing_address",
        b'{"address": "", "bytecode": "0x"}': "missing_address",
        b'{"address": "a"}': "missing_bytecode",
        b'{"address": "a", "bytecode": "0X"}': "bad_bytecode",
        b'{"address": 1, "bytecode": 556, "tx": "busy"}': None,
    }
    records_df = spark.createDataFrame(zip(expected_reasons), "payload binary")
    validated_rows = collect_rows(
        validate_records(records_df).select("payload", "reason")
    )
    assert {row["payload"]: row["reason"] for row in validated_rows} == expected_reasons
