"""Reduce shuffle size for rows made up mostly of hex strings, such as hashes, addresses and code.

The default shuffle codec only compresses repeated sequences, so it can't shrink hex digits. Packing
them as binary halves their size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    startswith,
    substr,
    unhex,
    when,
)

# The first byte of a packed value is a tag that identifies the payload's encoding.
_TEXT, _HEX = b"\x00", b"\x01"


def _pack_text(text: Column) -> Column:
    is_hex = text.rlike(r"\A0x[0-9a-f]*+\z") & (octet_length(text) % 2 == 0)
    as_bytes = concat(lit(_HEX), unhex(substr(text, lit(3))))
    return when(is_hex, as_bytes).otherwise(concat(lit(_TEXT), text.cast("binary")))


def _unpack_text(packed: Column) -> Column:
    payload = substr(packed, lit(2))
    as_hex = concat(lit("0x"), lower(F.hex(payload)))
    return when(startswith(packed, lit(_HEX)), as_hex).otherwise(payload.cast("string"))


def _shuffle_packed(
    rows: DataFrame, key: str, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != key
    ]

    def map_string_cols(convert: Callable[[Column], Column]) -> dict[str, Column]:
        return {name: convert(col(name)) for name in string_cols}

    return shuffle(rows.withColumns(map_string_cols(_pack_text))).withColumns(
        map_string_cols(_unpack_text)
    )


def repartition_packed(
    rows: DataFrame, key: str, partitions: int | None = None, by_id: bool = False
) -> DataFrame:
    """Repartition by ``key``, packing lowercase hex strings as binary during the shuffle.

    Downstream aggregations, windows and joins that include ``key`` need no additional shuffle.
    There is no map-side combine, so each key should have a bounded number of rows. With ``by_id``,
    ``key`` is an int column holding each row's target partition ID, out of ``partitions``.
    """

    def shuffle(packed: DataFrame) -> DataFrame:
        if by_id:
            return packed.repartitionById(partitions, key)
        return (
            packed.repartition(partitions, key)
            if partitions
            else packed.repartition(key)
        )

    return _shuffle_packed(rows, key, shuffle)


def join_packed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join to a ``table`` partitioned by ``key``, packing ``rows`` during the shuffle."""
    return _shuffle_packed(
        rows, key, lambda packed: packed.join(table.hint("merge"), key, "left")
    )


def aggregate_max_packed(
    rows: DataFrame, keys: Sequence[str], text: str, *other_aggs: Column
) -> DataFrame:
    """Compute ``other_aggs`` and the maximum ``text`` per key, packing ``text`` for the shuffle.

    Packing preserves sort order among hex strings and among other strings, but not between the two.
    So the maximum is computed per encoding, map-side first, and the two are compared as strings.
    """
    by_encoding = (when(startswith(text, lit(tag)), col(text)) for tag in (_TEXT, _HEX))
    max_text = greatest(*(_unpack_text(F.max(packed)) for packed in by_encoding)).alias(
        text
    )
    return (
        rows.withColumn(text, _pack_text(col(text)))
        .groupBy(*keys)
        .agg(*other_aggs, max_text)
    )
