"""Validation and parsing of addresses and numbers in string columns.

Patterns end in ``\\z`` because ``$`` would also accept a trailing newline. Casts are guarded by
a pattern because Spark's own cast accepts signs and surrounding whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_like,
    when,
)

WEI = "decimal(38,0)"

# Allows summing 100 million maximum-length amounts without overflowing ``WEI``.
_WEI_DIGITS = 30


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A{pattern}\z"))


def is_address(text: Column | str) -> Column:
    """Check whether the string is exactly ``0x`` followed by 40 hex digits of either case."""
    return _matches(text, "0x[0-9a-fA-F]{40}")


def is_non_empty(text: Column | str) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return coalesce(octet_length(text), lit(0)) > 0


def lower_or_null(text: Column | str) -> Column:
    """Lowercase the string, returning null if it is empty."""
    return nullif(lower(text), lit(""))


def is_positive(text: Column | str) -> Column:
    """Check whether the string is a positive integer of any length."""
    return _matches(text, "0*+[1-9][0-9]*+")


def whole_number(
    text: Column | str, max_digits: int = 18, kind: str = "bigint"
) -> Column:
    """Cast a string of 1 to ``max_digits`` ASCII digits to type ``kind``; otherwise return null."""
    text = col(text) if isinstance(text, str) else text
    return when(_matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast(kind))


def wei(text: Column | str) -> Column:
    """Parse an exact wei amount, returning null unless the string is 1 to 30 digits."""
    return whole_number(text, _WEI_DIGITS, WEI)


def significant_digits(text: Column | str) -> Column:
    """Strip leading zeros from any digit string. Zero becomes empty; other input becomes null."""
    return when(_matches(text, "[0-9]++"), ltrim(text, lit("0")))
