"""Validate the operators against brute-force implementations on random data with key skew."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha1, struct, when

from chainsift.operators.keyed import latest_per_key, lookup, top_per_key
from chainsift.operators.leaderboard import find_top_n_intervals
from chainsift.operators.lists import collect_first_distinct, leading_rows
from chainsift.operators.ordered import exact_median, join_as_of, runs
from tests.support import get_final_plan, settings, collect_sorted_tuples

KEYS = ["hot"] * 5 + list("abcdefghij")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture
def skewed(spark):
    """Yield skewed rows (a third share one key) and a lookup table, with scaled-down AQE limits."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000).alias("key")
    df = spark.range(30_000, numPartitions=6).select(
        key, sha1(F.hex("id")).alias("load")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        yield df, spark.range(900).select(key).groupBy("key").count()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_allows_skew_join_optimization(spark, skewed, how):
    aggregated_df = lookup(*skewed, ["key"], how).groupBy("key").agg(F.sum(F.hash("*")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_handles_skew_when_table_exceeds_broadcast_threshold(spark, skewed, how):
    def has_unhandled_skew(joined_df) -> bool:
        plan = get_final_plan(joined_df)
        return "SortMergeJoin" in plan and "skew=true" not in plan

    df, lookup_df = skewed
    aggregated_df = df.groupBy("key").agg(F.max("load"))
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1"}):
        assert has_unhandled_skew(aggregated_df.join(lookup_df, "key", how))
        assert not has_unhandled_skew(lookup(aggregated_df, lookup_df, ["key"], how))


def test_latest_per_key_preserves_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 3, None),
        ("a", 3, None),
        ("a", 2, "newer"),
        ("b", 0, "only"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, ["key", "n", "text"]), ["key"], ["n"]
    )
    assert collect_sorted_tuples(latest_df) == [("a", 3, None), ("b", 0, "only")]


def test_top_per_key(spark, draw):
    rows = [(draw.choice(KEYS), score) for score in draw.sample(range(1_000), 120)]
    top_df = top_per_key(
        spark.createDataFrame(rows, ["key", "score"]), ["key"], ["score"], 7, "rank"
    )
    assert collect_sorted_tuples(top_df) == [
        (*row, rank)
        for _, group in groupby(sorted(rows), lambda row: row[0])
        for rank, row in enumerate(list(group)[:7], start=1)
    ]


@pytest.mark.parametrize("n", [1, 60, 5_000])
def test_collects_first_n_distinct_rows_per_key(spark, draw, n):
    rows = [
        (draw.choice(KEYS), draw.randrange(4), f"{draw.random():.4f}")
        for _ in range(3_000)
    ]
    rows += [("copied", 0, "first")] * 1_500 + [
        ("copied", 9, "last"),
        ("few", -5, "only"),
    ]
    requested_keys = ["hot", "a", "copied", "few", "absent"]
    leading_df = leading_rows(
        spark.createDataFrame(rows, ["key", "block", "hash"]),
        spark.createDataFrame(zip(requested_keys), ["key"]),
        keys=["key"],
        order=["block", "hash"],
        n=n,
    )
    lists_df = leading_df.groupBy("key").agg(collect_first_distinct(struct("*"), n))
    by_key = groupby(sorted(set(rows)), lambda row: row[0])
    assert dict(lists_df.collect()) == {
        key: list(group)[:n] for key, group in by_key if key in requested_keys
    }
    assert leading_df.filter(col("key") == "hot").distinct().count() <= 1.5 * n


@pytest.mark.parametrize(
    ("aggregate", "by_hand", "width"),
    [(F.max, max, 1), (F.min, min, 7), (F.sum, sum, 1_000)],
)
def test_join_as_of(spark, draw, aggregate, by_hand, width):
    events = [
        (draw.choice(KEYS), draw.randint(-30, 30), draw.randrange(99))
        for _ in range(100)
    ]
    probes = [
        (i, draw.choice([*KEYS, "new", None]), draw.randint(-35, 35))
        for i in range(200)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(probes, ["id", "key", "time"]),
        spark.createDataFrame(events, ["key", "time", "value"]),
        "key",
        "time",
        "value",
        aggregate,
        width,
    )
    as_of_values = [
        [v for k, t, v in events if k == key and t <= time] for _, key, time in probes
    ]
    expected = [
        (i, by_hand(values) if values else None)
        for i, values in enumerate(as_of_values)
    ]
    assert collect_sorted_tuples(joined_df.select("id", "value")) == expected


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_runs_are_merged_across_partitions(spark, draw, partitions):
    rows = sorted(
        (draw.choice(KEYS), position**7, draw.choice("xxxy"), draw.randrange(99))
        for position in draw.sample(range(-200, 200), 250)
    )
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        state_runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        starts = [run[0][3] for run in state_runs] + [None]
        for i, run in enumerate(state_runs):
            expected.append((key, i + 1, run[0][2], len(run), starts[i], starts[i + 1]))
    columns = ["key", "position", "state", "time"]
    with_duplicates_df = spark.createDataFrame(rows + rows[::3], columns)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert collect_sorted_tuples(runs(with_duplicates_df, *columns)) == expected


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_exact_median(spark, draw, width):
    rows = [(draw.choice(KEYS), draw.randint(-40, 40)) for _ in range(150)]
    rows += [("far apart", 1), ("far apart", 900), ("single", 5)]
    histogram = [(*row, n) for row, n in Counter(rows).items()] + [("hot", None, 99)]
    medians_df = exact_median(
        spark.createDataFrame(histogram, list("kvn")), ["k"], "v", "n", width
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(value for _, value in group)
        for key, group in groupby(sorted(rows), lambda row: row[0])
    }


@pytest.mark.parametrize("n", [1, 5])
def test_top_n_intervals_match_brute_force(spark, draw, n):
    steps = [draw.choice([20, draw.randint(-9, 60)]) for _ in range(150)]
    rows = [(i, step, step + draw.uniform(-15, 15)) for i, step in enumerate(steps)]
    top_steps_by_id = {}
    for current_step in range(min(steps), max(steps) + 1):
        for i, _, _ in sorted(
            (row for row in rows if row[1] <= current_step), key=lambda row: -row[2]
        )[:n]:
            top_steps_by_id.setdefault(i, []).append(current_step)
    df = spark.createDataFrame(rows, ["id", "step", "score"])
    intervals_df = find_top_n_intervals(df, "id", "step", [desc("score")], n)
    assert collect_sorted_tuples(intervals_df) == sorted(
        (i, times[0], times[-1]) for i, times in top_steps_by_id.items()
    )
