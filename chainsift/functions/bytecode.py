"""Functions for decoding EVM bytecode and counting opcodes.

Valid bytecode is an optional lowercase ``0x`` prefix followed by zero or more hex digits of either
case. Digits are decoded in pairs from the left; a trailing unpaired digit becomes one byte with
that value.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    conv,
    decode,
    encode,
    inline,
    length,
    lit,
    overlay,
    regexp_replace,
    sha2,
    substr,
    unhex,
    when,
)

from chainsift.functions.kernels import byte_counts
from chainsift.schemas import INTS

# The EVM opcodes whose counts are the model's features, in feature order, with their byte values.
OPCODES = {
    "SSTORE": 0x55,
    "POP": 0x50,
    "MSTORE": 0x52,
    "SWAP1": 0x90,
    "STOP": 0x00,
    "DUP9": 0x88,
    "RETURN": 0xF3,
    "SWAP2": 0x91,
    "DUP12": 0x8B,
    "JUMP": 0x56,
}

# Matches PUSH1 (0x60) to PUSH32 (0x7f) and their 1 to 32 operand bytes, which may be truncated.
_PUSH = r"(?s)(?=[\x60-\x7f])(?:{})".format(
    "|".join(rf"\x{0x5F + width:02x}.{{0,{width}}}+" for width in range(1, 33))
)


def code_bytes(bytecode: Column) -> Column:
    """Decode hex bytecode to binary, returning null for null or invalid input."""
    # Slicing binary avoids the character scan that Spark needs for strings.
    raw = bytecode.cast("binary")
    digits = when(bytecode.startswith("0x"), substr(raw, lit(3))).otherwise(raw)
    # ``unhex`` would left-pad an odd number of digits, shifting every byte.
    padded = overlay(digits, lit(b"0"), length(digits), 0)
    return unhex(when(length(raw) % 2 == 0, digits).otherwise(padded).cast("string"))


def bytecode_error_reason(bytecode: Column, decoded: Column) -> Column:
    """Return ``missing_bytecode`` or ``bad_bytecode``, or null if the bytecode is valid.

    ``decoded`` is the result of ``code_bytes`` or any column derived from it.
    """
    return when(bytecode.isNull(), "missing_bytecode").when(
        decoded.isNull(), "bad_bytecode"
    )


def digest(code: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used to avoid shuffling the full bytecode."""
    return unhex(sha2(code, 256))


def instructions_only(code: Column) -> Column:
    """Return one byte per instruction, dropping operands and normalizing every push to PUSH1."""
    stripped = regexp_replace(decode(code, "ISO-8859-1"), _PUSH, "\x60")
    return encode(stripped, "ISO-8859-1")


def strip_metadata(code: Column) -> Column:
    """Strip trailing compiler metadata (a CBOR map and its two-byte length) from binary code."""
    size = length(code)
    start = size - 2 - conv(F.hex(substr(code, lit(-2))), 16, 10).try_cast("int")
    # The map has 1 to 7 entries, and its first key is a short string.
    has_map_header = F.hex(substr(code, start + 1, lit(2))).rlike("^A[1-7]6[1-9A-F]")
    return substr(
        code, lit(1), when((start >= 0) & has_map_header, start).otherwise(size)
    )


def extract_opcode_skeleton(code: Column) -> Column:
    """Extract the executable opcode sequence of binary code, independent of its constants.

    Trailing data is removed if it has the metadata format, or if it follows an INVALID instruction
    (0xfe) with no subsequent JUMPDEST (0x5b).
    """
    opcodes = decode(instructions_only(strip_metadata(code)), "ISO-8859-1")
    dead_code_pattern = r"((?:\A|\x5b)[^\x5b\xfe]*+)\xfe[^\x5b]*+\z"
    return encode(regexp_replace(opcodes, dead_code_pattern, "$1"), "ISO-8859-1")


def count_bytes(code: Column, values: Iterable[int]) -> Column:
    """Return an array with the number of occurrences of each byte value in binary code."""
    byte_values = list(values)

    @arrow_udf(INTS)
    def count_bytes_udf(codes: pa.Array) -> pa.Array:
        return byte_counts(codes, byte_values)

    return count_bytes_udf(code)


def opcode_counts(code: Column) -> Column:
    """Return the ten feature counts of binary code in ``OPCODES`` order, or null for null input."""
    return count_bytes(code, OPCODES.values())


def explode_by_opcode(**arrays: Column | str) -> Column:
    """Explode each row into ten, each with an ``opcode`` name and its element from every array."""
    array_cols = [
        (col(array) if isinstance(array, str) else array).alias(name)
        for name, array in arrays.items()
    ]
    return inline(arrays_zip(lit(list(OPCODES)).alias("opcode"), *array_cols))
