"""Compute how long rows stay in the top ``n`` of an append-only dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from chainsift.operators.keyed import top_per_bounded_key, top_per_key
from chainsift.sources.folders import materialize


def find_top_n_intervals(
    df: DataFrame, id_col: str, step_col: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return ``id_col``, ``first_step`` and ``last_step`` for each row that reaches the top ``n``.

    A row arrives at the integer step in ``step_col`` and is ranked by ``order`` against all rows
    from that step and earlier ones. Steps are counted up to the last one at which any row arrives.

    Only the top ``n`` of each step can qualify, so all further work is bounded by the number of
    steps. Replaying them one by one would be sequential, and ranking every prefix quadratic.
    Instead, the top ``n`` are computed for aligned blocks of 1, 2, 4, ... steps. A step's history
    is a union of at most one block per size, so each step ranks only ``n * log(steps)`` rows.
    """
    step_top_n = materialize(
        top_per_key(df, [step_col], order, n, "_rank").drop("_rank")
    )
    min_step, max_step = step_top_n.agg(
        zeroifnull(F.min(step_col)), zeroifnull(F.max(step_col))
    ).first()

    # Pair adjacent blocks of each size; the left block of a pair entirely precedes the right one.
    levels = explode(
        sequence(lit(0), lit(max((max_step - min_step).bit_length() - 1, 0)))
    )
    block_index = call_function("shiftright", col(step_col) - min_step, col("_size"))
    blocks = step_top_n.withColumn("_size", levels).withColumn(
        "_pair", shiftright(block_index, 1)
    )
    pair_keys = ["_size", "_pair"]
    left_top_n = top_per_bounded_key(
        blocks.filter(block_index % 2 == 0), pair_keys, order, n, "_rank"
    )
    right_steps = (
        blocks.filter(block_index % 2 == 1)
        .select(*pair_keys, col(step_col).alias("_now"))
        .distinct()
    )
    candidates = (
        left_top_n.join(right_steps, pair_keys)
        .select(*step_top_n.columns, "_now")
        .unionByName(step_top_n.withColumn("_now", col(step_col)))
    )

    # At most ``n`` rows arrive per step, so an evicted row still ranks within the top ``2n``.
    ranked = top_per_bounded_key(candidates, ["_now"], order, 2 * n, "_rank")
    eviction_step = F.min(when(col("_rank") > n, col("_now")))
    return (
        ranked.groupBy(id_col, col(step_col).alias("first_step"))
        .agg(coalesce(eviction_step - 1, lit(max_step)).alias("last_step"))
        .filter(col("first_step") <= col("last_step"))
    )
