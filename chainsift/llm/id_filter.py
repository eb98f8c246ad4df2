"""Bloom pre-filtering to avoid shuffling text in joins that match only some documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

# Maximum filter size in 64-bit words, which caps the broadcast at tens of megabytes.
_BLOOM_FILTER_WORDS = 1 << 21


def _bloom_word_and_mask() -> tuple[Column, Column]:
    id_hash = xxhash64(col("doc_id").cast("bigint"))
    one = lit(1).cast("bigint")
    word = when(col("doc_id").isNotNull(), pmod(id_hash, lit(_BLOOM_FILTER_WORDS)))
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(id_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 50)
    )
    return word.alias("word"), first_bit.bitwiseOR(second_bit).alias("bits")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and rows with null or absent ids.

    Uses a bounded-size Bloom filter, so neither output is shuffled. False positives increase as the
    filter saturates (beyond roughly ten million ids), so the first output needs an exact join.
    """
    bloom = (
        ids.select(*_bloom_word_and_mask())
        .groupBy("word")
        .agg(bit_or("bits").alias("filled"))
    )
    probes = docs.select(struct("*").alias("document"), *_bloom_word_and_mask())
    joined = probes.join(broadcast(bloom), "word", "left")
    is_hit = col("filled").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return joined.filter(is_hit).select("document.*"), joined.filter(~is_hit).select(
        "document.*"
    )
