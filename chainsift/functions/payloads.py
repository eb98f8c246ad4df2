"""Strict parsing and serialization of the contract topic's JSON payloads."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from chainsift.schemas import (
    BOOLEAN,
    MESSAGE,
    MESSAGE_ENTRY,
    STRING,
    select_fields,
    build_struct,
)

# The message fields that hold transactions and internal transactions.
LIST_NAMES = ("tx", "itx")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# A random JSON key that producers can't guess, so it never collides with payload content.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Matches numbers with a fraction or an exponent, which Spark's parser would round or reformat.
_EXPONENT = "[eE][+-]?[0-9]++"
_FLOAT_PATTERN = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:{_EXPONENT})?|{_EXPONENT})"

# Group 1 captures the strings, other tokens and punctuation before the next float (group 2).
_NEXT_FLOAT_PATTERN = rf'\G((?:"(?:[^"\\]+|\\.)*+"|[^-+.\w"]+|(?!{_FLOAT_PATTERN})[-+.\w]+)*+)({_FLOAT_PATTERN})'


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object matching ``schema``, returning null for any other input.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel, which is parsed as the second element only if
    exactly one value precedes it.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    envelope_schema = build_struct(
        fault=STRING,
        **{_SENTINEL: ArrayType(build_struct(schema, **{_SENTINEL: BOOLEAN}))},
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_valid = parsed["fault"].isNull() & get(items, 1)[_SENTINEL]
        return when(is_valid, get(items, 0).dropFields(_SENTINEL))

    return _let(from_json(wrapped, envelope_schema, _STRICT_JSON), unwrap)


def _parse_permissive(text: Column, schema: StructType) -> Column:
    """Parse like ``_parse_strict``, but null out only the fields that don't match the schema."""
    is_object = _parse_strict(text, message_fields("address")).isNotNull()
    partial_result = when(is_object, from_json(text, schema, _STRICT_JSON))
    return coalesce(_parse_strict(text, schema), partial_result)


def _may_have_reformatted_float(message: Column, field: StructField) -> Column:
    """Check if a field may hold a float reformatted by the parser. Hex and integers never match."""
    text = message[field.name].cast("string")
    if isinstance(field.dataType, ArrayType):
        return text.contains(".") | text.contains("Infinity")
    return text.rlike(r'^(?:-?[0-9]+\.|"?-?Infinity|[\[{])')


def _parse_verbatim(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object into a struct, preserving the original text of its numbers.

    Floats are quoted and prefixed with the sentinel before parsing. The sentinel is removed
    afterwards, along with the quotes if the number is in an array or object kept as a string.
    """
    escaped = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    serialized = to_json(from_json(escaped, schema, _STRICT_JSON))
    return from_json(
        regexp_replace(serialized, rf'\\"{_SENTINEL}([^\\]*)\\"|{_SENTINEL}', "$1"),
        schema,
    )


def message_fields(
    *names: str, entry: Sequence[str] = tuple(MESSAGE_ENTRY.names)
) -> StructType:
    """Prune the message schema to the given fields, so the parser skips converting the rest."""
    array_types = dict.fromkeys(
        LIST_NAMES, ArrayType(select_fields(MESSAGE_ENTRY, entry))
    )
    return build_struct(
        **{name: array_types.get(name, MESSAGE[name].dataType) for name in names}
    )


def parse_message(payload: Column, schema: StructType = MESSAGE) -> Column:
    """Parse a payload into a struct, returning null unless it is one complete UTF-8 JSON object.

    Unknown keys are ignored, missing keys are null, and numbers in string fields keep their
    original text. An array that doesn't match the schema becomes null without affecting other
    fields. Only messages that have such a mismatch, are malformed or appear to contain a float are
    parsed more than once.
    """
    text = payload.cast("string")

    def restore_floats(message: Column) -> Column:
        needs_reparse = reduce(
            or_, (_may_have_reformatted_float(message, field) for field in schema)
        )
        return when(needs_reparse, _parse_verbatim(text, schema)).otherwise(message)

    return when(
        is_valid_utf8(text), _let(_parse_permissive(text, schema), restore_floats)
    )


def message_payload() -> Column:
    """Serialize a row's message columns as UTF-8 JSON, including null fields."""
    return to_json(struct(*MESSAGE.names), {"ignoreNullFields": "false"}).cast("binary")


def entries(list_name: str) -> Column:
    """Return a parsed message's ``tx`` or ``itx`` array, empty if it is missing or not an array."""
    return coalesce(list_name, array())


def list_lengths() -> list[Column]:
    return [
        size(entries("tx")).alias("num_transactions"),
        size(entries("itx")).alias("num_internal_transactions"),
    ]


def transaction_times() -> Column:
    """Return the raw timestamps of transactions, then internal transactions, as ``tx_list``."""
    return concat(entries("tx"), entries("itx"))["timeStamp"].alias("tx_list")
