"""As-of joins, run-length encoding and medians that never sort a whole key in one task.

A window partitioned only by key would do so. These operators instead range-partition each key into
slices, process the slices in parallel, and combine just one summary row per slice. The slice
``width`` affects performance but never results: a task processes either the distinct positions in
one slice of a key, or one row for each of the key's slices.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from chainsift.functions.times import floor_div
from chainsift.operators.keyed import lookup
from chainsift.sources.folders import materialize

Aggregate = Callable[[Column | str], Column]

_MAX_SLICES = 4_096


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_slice_window(keys: Sequence[str], position: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(position)


def _with_quantile_slices(df: DataFrame, position: str) -> DataFrame:
    """Add ``_slice`` by quantile bucketing, for a position that has no natural unit."""
    num_slices = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES
    )
    quantiles = df.approxQuantile(
        position, [i / num_slices for i in range(1, num_slices)], 0.5 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    sliced = Bucketizer(splits=splits, inputCol=position, outputCol="_slice").transform(
        df
    )
    return sliced.withColumn("_slice", col("_slice").cast("int"))


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    value: str,
    aggregate: Aggregate,
    width: int,
) -> DataFrame:
    """Add to each row the ``aggregate`` of ``value`` over its key's events as of the row's time.

    Both sides need a ``key`` column and an integer ``time`` column. The time bound is inclusive,
    and the result is null if no events match. ``aggregate`` must be ``F.max``, ``F.min`` or
    ``F.sum``, which can merge their own partial results. Rows are never joined to single events.
    """
    timeline = (
        events.select(key, time, value)
        .unionByName(df.select(key, time), allowMissingColumns=True)
        .dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(aggregate(value).alias(value))
        .withColumn("_slice", floor_div(time, width))
    )
    # Seed each slice with the aggregate of all earlier slices, as a null-time row that sorts first.
    prefix_aggregates = (
        timeline.groupBy(key, "_slice")
        .agg(aggregate(value).alias(value))
        .withColumn(value, aggregate(value).over(_preceding_slices_window([key])))
    )
    running_aggregates = (
        timeline.unionByName(prefix_aggregates, allowMissingColumns=True)
        .select(
            key,
            time,
            aggregate(value).over(_within_slice_window([key], time)).alias(value),
        )
        .dropna()
    )
    return lookup(df, running_aggregates, [key, time])


def runs(df: DataFrame, key: str, position: str, state: str, time: str) -> DataFrame:
    """Group each key's distinct rows into maximal consecutive runs of equal, non-null ``state``.

    ``position`` is a numeric sort column; rows with the same key and position are duplicates.
    Returns ``key``, ``run`` (1-based), ``state``, ``length``, ``starts`` (the first row's ``time``)
    and ``ends`` (the start of the next run, null for the last).
    """
    slice_window = _within_slice_window([key], position)
    state_changed = ~col(state).eqNullSafe(lag(state).over(slice_window))
    partial_runs = materialize(
        _with_quantile_slices(df.select(key, position, state, time), position)
        .distinct()
        .withColumn("_changed", state_changed)
        .withColumn("_piece", count_if("_changed").over(slice_window))
        .groupBy(key, "_slice", "_piece", state)
        .agg(count("*").alias("length"), min_by(time, position).alias("starts"))
    )

    key_window = Window.partitionBy(key).orderBy("_slice")
    continues_run = col("_first").eqNullSafe(lag("_last").over(key_window)).cast("int")
    cumulative_runs = F.sum(col("_pieces") - col("_continued")).over(key_window)
    offsets = (
        partial_runs.groupBy(key, "_slice")
        .agg(
            min_by(state, "_piece").alias("_first"),
            max_by(state, "_piece").alias("_last"),
            F.max("_piece").alias("_pieces"),
        )
        .withColumn("_continued", continues_run)
        .select(key, "_slice", (cumulative_runs - col("_pieces")).alias("_offset"))
    )

    # Emit each partial run for its own run and for the previous run, whose end time it may supply.
    is_own_run = col("_back") == 0
    return (
        partial_runs.join(offsets, [key, "_slice"])
        .withColumn("_back", explode(lit([0, 1])))
        .groupBy(key, (col("_offset") + col("_piece") - col("_back")).alias("run"))
        .agg(
            F.max(when(is_own_run, col(state))).alias(state),
            F.sum(when(is_own_run, col("length"))).alias("length"),
            min_by("starts", when(is_own_run, col("_slice"))).alias("starts"),
            min_by("starts", when(~is_own_run, col("_slice"))).alias("ends"),
        )
        .filter(col("run") > 0)
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value: str, frequency: str, width: int
) -> DataFrame:
    """Compute the exact ``median`` per key of integer values weighted by ``frequency``.

    ``histogram`` has one row per key and non-null ``value``; keys with only nulls are omitted.
    Spark's built-in ``median`` holds all distinct values of a key in one task's memory. Here,
    per-slice counts locate the one or two slices containing the median, and only those are sorted.
    """
    histogram = histogram.filter(col(value).isNotNull()).select(
        *keys,
        value,
        col(frequency).alias("_n"),
        floor_div(value, width).alias("_slice"),
    )
    slice_counts = (
        histogram.groupBy(*keys, "_slice")
        .agg(F.sum("_n").alias("_n"))
        .withColumn(
            "_before", zeroifnull(F.sum("_n").over(_preceding_slices_window(keys)))
        )
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys)))
    )
    # True for one group of rows, or for two if the midpoint falls exactly on their boundary.
    contains_median = col("_total").between(
        2 * col("_before"), 2 * (col("_before") + col("_n"))
    )
    count_before = (
        col("_before") + F.sum("_n").over(_within_slice_window(keys, value)) - col("_n")
    )
    return (
        histogram.join(
            slice_counts.filter(contains_median).drop("_n"), [*keys, "_slice"]
        )
        .withColumn("_before", count_before)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
