"""Collect the first ``n`` distinct rows per key into a list, for large ``n`` and wide rows.

``leading_rows`` caps the rows per key, then ``collect_first_distinct`` builds lists in one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    pmod,
    some,
    sort_array,
    struct,
    xxhash64,
)

from chainsift.operators.keyed import lookup, top_per_bounded_key
from chainsift.sources.folders import materialize


def _estimate_cutoffs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Estimate a ``_limit`` just past the ``n``-th row for keys with well over ``n`` distinct rows.

    Rows are hashed into ``3n`` buckets and the minimum of each is taken. The minimums are distinct,
    so at least ``n`` rows (typically about ``1.2n``) sort at or before the ``n``-th one. Duplicates
    share a bucket and are combined on the map side.
    """
    bucket = pmod(xxhash64(*order), 3 * n).alias("_bucket")
    bucket_mins = df.groupBy(bucket, *keys).agg(F.min(struct(*order)).alias("_limit"))
    ranked = top_per_bounded_key(bucket_mins, keys, ["_limit"], n, "_rank")
    return ranked.filter(col("_rank") == n).select(*keys, "_limit")


def leading_rows(
    df: DataFrame,
    filter_keys: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    bound_copies: bool = False,
) -> DataFrame:
    """Truncate each key to its first ``n`` rows, or up to twice that many.

    ``filter_keys``, if given, restricts the result to its values for a subset of ``keys``. The
    ``order`` columns must be non-null. Rows equal in ``keys`` and ``order`` are duplicates, which
    count once but are kept. With ``bound_copies``, keys with over ``2n`` rows are deduplicated.

    Per-key statistics are first computed over the narrow columns. They identify the few keys that
    need a cutoff and the relevant range of ``order``, so the wide-column scan can skip the rest.
    """
    sort_col = col(order[0])
    key_stats = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        F.min(sort_col).alias("_first"),
        F.max(sort_col).alias("_last"),
    )
    if filter_keys is not None:
        # Spark pushes this below the aggregation if ``filter_keys`` is small enough to broadcast.
        key_stats = lookup(key_stats, filter_keys, filter_keys.columns, "left_semi")
    key_stats = materialize(key_stats)
    is_hot_key = col("_rows") > 2 * n
    lower, upper, has_hot_keys = key_stats.agg(
        F.min("_first"), F.max("_last"), some(is_hot_key)
    ).first()
    df = df.filter(sort_col.between(lower, upper))
    if has_hot_keys:
        hot_keys = materialize(key_stats.filter(is_hot_key).select(*keys))
        hot_rows = lookup(df, hot_keys, keys, "left_semi")
        cutoffs = materialize(_estimate_cutoffs(hot_rows, keys, order, n))
        within_cutoff = col("_limit").isNull() | (struct(*order) <= col("_limit"))
        if bound_copies:
            truncated = (
                lookup(hot_rows, cutoffs, keys)
                .filter(within_cutoff)
                .drop("_limit")
                .distinct()
            )
            df = lookup(df, hot_keys, keys, "left_anti").unionByName(truncated)
        else:
            df = lookup(df, cutoffs, keys).filter(within_cutoff).drop("_limit")
    return (
        df
        if filter_keys is None
        else lookup(df, key_stats.select(*keys), keys, "inner")
    )


def collect_first_distinct(value: Column, n: int) -> Column:
    """Collect the ``n`` smallest distinct non-null values, sorted. Use after ``leading_rows``."""
    return F.slice(sort_array(collect_set(value)), 1, n)
