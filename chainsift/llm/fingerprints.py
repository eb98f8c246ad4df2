"""Homomorphic fingerprints of a text's paragraphs, from built-in functions alone.

Every paragraph, a line that isn't empty, is hashed to a vector of 64 lanes. A fingerprint is the
sum of those vectors modulo 2^32 in each lane (Bellare and Micciancio, 1997). So it doesn't depend
on the order of the paragraphs, and one is inserted or deleted without reading the others.

A paragraph's lanes are small signed numbers. That makes a fingerprint a random projection of its
paragraphs as well, from which the likeness of two texts can be estimated. It guards against
accidents, not against someone who searches for a collision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    substr,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from chainsift.llm.corpus import sanitize_text

NUM_LANES = 64

_LANE_BITS, _PARAGRAPH_BITS = 32, 16


def _wrap_to_int32(lane: Column) -> Column:
    """A 64-bit number modulo 2^32, as a signed 32-bit one."""
    return shiftright(shiftleft(lane, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def _add_paragraph_hash(sums: Column, digest: Column) -> Column:
    return transform(
        sums,
        lambda total, lane: total
        + shiftright(xxhash64(lane, digest), 64 - _PARAGRAPH_BITS),
    )


def fingerprint(text: Column) -> Column:
    """The lanes of a text. They are all 0 if it is null or has no paragraph."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("bigint"), NUM_LANES)
    return transform(aggregate(digests, zeros, _add_paragraph_hash), _wrap_to_int32)


def _combined(lanes: Column, text: Column, sign: int) -> Column:
    return zip_with(
        lanes,
        fingerprint(text),
        lambda own, other: _wrap_to_int32(own + sign * other.cast("bigint")),
    )


def insert_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs of a text are added, anywhere."""
    return _combined(lanes, paragraphs, 1)


def delete(lanes: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs of a text are taken out."""
    return _combined(lanes, paragraphs, -1)


def replace_suffix(lanes: Column, text: Column, kept: Column, ending: Column) -> Column:
    """The fingerprint once all but ``kept`` code points of its ``text`` give way to ``ending``.

    The paragraphs before the one that is cut aren't hashed again. Nulls are empty.
    """
    stump = substring_index(F.left(text, kept), "\n", -1)
    without = delete(lanes, concat_ws("", stump, substr(text, kept + 1)))
    return insert_paragraphs(without, concat_ws("", stump, ending))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda one, other: one.cast("double") * other)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def estimate_similarity(left: Column, right: Column) -> Column:
    """From 0 to 1, an estimate within about 0.1 of the Jaccard similarity of the paragraphs.

    It is 1 for equal fingerprints, also for those of two empty texts.
    """
    ratio = try_divide(_dot(left, left) + _dot(right, right), _dot(left, right))
    estimate = greatest(try_divide(lit(1), ratio - 1), lit(0.0))
    return when(left == right, 1.0).otherwise(least(estimate, lit(1.0)))


def to_hex(lanes: Column) -> Column:
    """A fingerprint as lower-case text, with eight digits per lane."""
    digits = transform(
        lanes, lambda lane: lpad(F.hex(lane.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(digits, ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every row with the ``fingerprint`` of its text, which replaces a column of that name.

    Null and empty texts get all zeros, and every paragraph of a very long one counts. Repeated rows
    stay, with equal fingerprints. No other column is read or changed, and no rows give no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(sanitize_text()))


def fingerprint_groups(fingerprinted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``fingerprint`` of all the paragraphs of each group, to compare snapshots of a corpus.

    Lanes are summed on the map side, so a group may be of any size.
    """
    totals = (
        F.sum(col("fingerprint")[lane].cast("decimal(20)")) for lane in range(NUM_LANES)
    )
    lanes = [
        _wrap_to_int32((zeroifnull(total) % 2**_LANE_BITS).cast("bigint"))
        for total in totals
    ]
    return fingerprinted.groupBy(*keys).agg(array(*lanes).alias("fingerprint"))
