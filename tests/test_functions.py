from datetime import date

from chainsift.functions.text import (
    is_address,
    is_positive,
    significant_digits,
    wei,
    whole_number,
)
from chainsift.functions.times import day_of_epoch, floor_div, format_clock, parse_clock
from tests.support import address, at, evaluate


def assert_expression_results(spark, expression, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, list(expected), expression))) == expected


def test_whole_number_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", "+1", "-1", " 1", "1\n", "1.0", "1e3", "１", "1" * 19, None]
    )
    assert_expression_results(
        spark, whole_number, {"007": 7, "9" * 18: 10**18 - 1, **invalid_cases}
    )


def test_amounts_beyond_64_bits_preserve_precision(spark):
    assert_expression_results(spark, wei, {"9" * 30: 10**30 - 1, "1" * 31: None})
    assert_expression_results(
        spark,
        is_positive,
        {"0" * 90 + "1": True, "000": False, "": False, "1\n": False},
    )
    assert_expression_results(
        spark, significant_digits, {"00" + "8" * 78: "8" * 78, "00": "", "": None}
    )


def test_is_address_requires_prefix_and_forty_hex_digits(spark):
    valid = address(1)
    invalid = [
        valid.upper(),
        valid[2:],
        valid[:-1],
        f"{valid}0",
        f"{valid}\n",
        f" {valid}",
    ]
    expected = {
        valid: True,
        f"0x{valid[2:].upper()}": True,
        **dict.fromkeys(invalid, False),
    }
    assert_expression_results(spark, is_address, expected)


def test_floor_div_is_exact_and_rounds_towards_negative_infinity(spark):
    numbers = [-61, -60, -1, 0, 59, 60, 2**62 + 1]
    assert_expression_results(
        spark, lambda n: floor_div(n, 60), {n: n // 60 for n in numbers}
    )


def test_day_of_epoch_uses_utc(spark):
    expected = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    assert_expression_results(spark, day_of_epoch, expected)


def test_timestamps_are_parsed_and_formatted_in_utc(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-30 00:00:00", "2023-10-10 24:00:00", "2023-10-10", ""]
    )
    assert_expression_results(
        spark, parse_clock, {"2023-10-10 00:00:01.5": at(1.5), **invalid_cases}
    )
    assert_expression_results(
        spark, format_clock, {at(1.5): "2023-10-10 00:00:01.500000"}
    )
