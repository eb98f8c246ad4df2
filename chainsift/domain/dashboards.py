"""Dashboard panels. Each reads a verdict index: one row per address, with its latest prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from chainsift.functions.text import significant_digits, whole_number
from chainsift.functions.times import day_of_epoch
from chainsift.functions.verdicts import prediction_to_verdict
from chainsift.operators.ordered import exact_median
from chainsift.sources.folders import materialize


def _verdict() -> Column:
    return prediction_to_verdict(col("prediction")).alias("verdict")


def build_summary_panel(index: DataFrame) -> DataFrame:
    """Per verdict: its contracts, their share of all, and their total and median transactions."""
    histogram = materialize(
        index.groupBy(_verdict(), "num_transactions").agg(
            count("*").alias("contracts"),
            F.sum("num_internal_transactions").alias("internal"),
        )
    )
    totals = histogram.groupBy("verdict").agg(
        F.sum("contracts").alias("contracts"),
        F.sum(zeroifnull("num_transactions") * col("contracts")).alias(
            "total_transactions"
        ),
        F.sum(zeroifnull("internal")).alias("total_internal_transactions"),
    )
    # There are three verdicts, so the list that carries the rows past their sum stays that short.
    with_sum = totals.agg(
        collect_list(struct("*")).alias("rows"),
        F.sum("contracts").alias("all_contracts"),
    ).select(inline("rows"), "all_contracts")
    medians = exact_median(
        histogram, ["verdict"], "num_transactions", "contracts", width=2**16
    )
    return with_sum.join(medians, "verdict", "left").select(
        "verdict",
        "contracts",
        (col("contracts") / col("all_contracts")).alias("contract_share"),
        "total_transactions",
        "total_internal_transactions",
        col("median").alias("median_transactions"),
    )


def build_supply_panel(index: DataFrame) -> DataFrame:
    """Per verdict and number of digits of the token supply: the contracts and the largest supply.

    Zero has 0 digits, and a supply that is no number has -1. Supplies pass any numeric type, but
    among equally long numbers the largest is the greatest text.
    """
    digits = coalesce(length("number"), lit(-1)).alias("supply_digits")
    largest = when(F.max("number") == "", "0").otherwise(F.max("number"))
    return (
        index.select(_verdict(), significant_digits("supply").alias("number"))
        .groupBy("verdict", digits)
        .agg(count("*").alias("contracts"), largest.alias("largest_supply"))
    )


def build_activity_panel(index: DataFrame) -> DataFrame:
    """Per verdict and UTC day: the transactions in the stored lists, and the contracts with any."""
    day = day_of_epoch(whole_number("time", max_digits=10)).alias("activity_day")
    return (
        index.select("address", _verdict(), explode("tx_list").alias("time"))
        .groupBy("verdict", day)
        .agg(count("*").alias("tx_count"), count_distinct("address").alias("contracts"))
        .filter(col("activity_day").isNotNull())
    )


def _unpivot_panel(
    panel: DataFrame, name: str, bucket: Column, metrics: Sequence[str]
) -> DataFrame:
    labels = [
        lit(name).alias("panel"),
        "verdict",
        bucket.cast("string").alias("bucket"),
    ]
    wide = panel.select(*labels, *[col(metric).cast("double") for metric in metrics])
    return wide.unpivot(
        ["panel", "verdict", "bucket"], list(metrics), "metric", "value"
    )


def feeds(index: DataFrame) -> dict[str, DataFrame]:
    """The feeds of the ``verdicts`` and ``activity`` dashboards, by name.

    Both have the shape that charting tools take: one ``value`` per ``panel``, ``verdict`` (the
    series), ``bucket`` (the position on the axis) and ``metric``.
    """
    summary = build_summary_panel(index)
    overview = _unpivot_panel(
        summary, "overview", lit("all"), summary.drop("verdict").columns
    )
    supply = _unpivot_panel(
        build_supply_panel(index), "supply_digits", col("supply_digits"), ["contracts"]
    )
    days = build_activity_panel(index)
    daily = _unpivot_panel(
        days, "daily", col("activity_day"), ["tx_count", "contracts"]
    )
    return {"verdicts": overview.unionByName(supply), "activity": daily}
