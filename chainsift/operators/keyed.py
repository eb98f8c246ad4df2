"""Skew-tolerant joins and per-key row selection, for data where one key may hold many rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

# Number of salt buckets that each key's rows are split into before ranking.
_NUM_SALTS = 256

# Bloom filter size in 64-bit words. Keeps false positives low for up to a few million keys.
_BLOOM_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a table with one row per key. Key types must match.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions of
    ``rows``. However, it only splits a join whose partitioning no other operator relies on, and a
    table with unique keys usually comes straight from an aggregation on those keys. Adding their
    hash as a join key gives the join its own partitioning, so it can always be split.

    Semi and anti joins need this even after an aggregation. Spark pushes them below the aggregation
    when it expects to broadcast the table. If the table turns out to be too large, a plain join
    would shuffle all the rows by key.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def apply_bloom_filter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``filter_keys``, plus a few false positives.

    Key types must match. The rows aren't shuffled: the Bloom filter is small enough to broadcast
    regardless of the number of keys. A subsequent exact join shuffles only the rows that pass.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48, 56)
    )
    bits = (call_function("shiftleft", one, offset) for offset in offsets)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def with_membership_flag(
    rows: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match ``members`` on all of its columns."""
    flagged = members.distinct().withColumn(flag_col, lit(True))
    return lookup(rows, flagged, members.columns).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_picked")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order``. Each map task emits one row per key."""
    return _select_one_per_key(rows, keys, order, max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, but return the row with the smallest ``order``."""
    return _select_one_per_key(rows, keys, order, min_by)


def top_per_bounded_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Like ``top_per_key``, but in a single shuffle, for keys known to have few rows."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key by a total ``order``, ranked from 1 in ``rank_col``.

    Intended for ``n`` up to 1,000, where each map task emits only its local top ``n``. These are
    ranked within salt buckets, so the final stage's input is bounded regardless of the task count.
    """
    salted = rows.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    candidates = top_per_bounded_key(salted, [*keys, "_salt"], order, n, rank_col).drop(
        "_salt"
    )
    return top_per_bounded_key(candidates, keys, order, n, rank_col)
