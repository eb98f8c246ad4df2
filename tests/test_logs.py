import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, sha2, udf

from chainsift.schemas import BIGINT, STRING, build_struct
from chainsift.sources.folders import Folder
from chainsift.sources.literals import literal_table
from chainsift.sources.logs import BatchLog, KeyedTable
from tests.support import collect_sorted_tuples

SCHEMA = build_struct(key=STRING, time=BIGINT)


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_table(spark, rows, SCHEMA)


def test_append_is_idempotent_per_batch_id(folder, frame):
    log = BatchLog(folder, SCHEMA)
    log.append(frame(("a", 1)), 0)
    assert collect_sorted_tuples(log.append(frame(("a", 99)), 0)) == [("a", 1)]
    log.append(frame(("b", 2)), 1)
    assert collect_sorted_tuples(log.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(log.read(before=1)) == [("a", 1)]


def test_append_unseen_drops_arbitrarily_late_duplicates(folder, frame):
    log = BatchLog(folder, SCHEMA, time="time", fold_every=2)
    batches = [[("a", 1)], [("b", 10**9)], [], [("a", 1), ("c", 1), ("b", 10**9)]]
    for batch_id, rows in enumerate(batches):
        appended_df = log.append_unseen(frame(*rows), batch_id, ["key"])
    assert collect_sorted_tuples(appended_df) == [("c", 1)]
    assert collect_sorted_tuples(log.read()) == [("a", 1), ("b", 10**9), ("c", 1)]


def test_partial_batch_is_ignored_and_replay_writes_all_rows(folder, frame):
    log = BatchLog(folder, SCHEMA)
    rows = [("a", time) for time in range(10)]
    frame(*rows[:3]).write.parquet(f"{folder.path}/g0/batch0")
    assert (log.last_batch(), collect_sorted_tuples(log.read())) == (None, [])
    assert (
        collect_sorted_tuples(log.append(frame(*rows), 0))
        == collect_sorted_tuples(log.read())
        == rows
    )


def test_failed_compaction_is_ignored_and_can_be_retried(folder, frame, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("storage is down")

    log = BatchLog(folder, SCHEMA, partition_by=["key"])
    rows = [("a", 0), ("a", 1), ("b", 2)]
    for batch_id, row in enumerate(rows):
        log.merge(frame(row), batch_id)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_text", raise_connection_error)
        log.compact()
    assert (collect_sorted_tuples(log.read()), len(log.read().inputFiles())) == (
        rows,
        3,
    )
    log.compact()
    assert (collect_sorted_tuples(log.read()), len(log.read().inputFiles())) == (
        rows,
        2,
    )
    assert collect_sorted_tuples(log.append(frame(("b", 99)), 2)) == rows[2:]


def test_listings_and_input_files_stay_bounded_as_batches_accumulate(
    folder, frame, monkeypatch
):
    log = BatchLog(folder / "log", SCHEMA, fold_every=3)
    table = KeyedTable(folder / "table", SCHEMA, ["key"], ["time"], fold_every=3)
    listings, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda self: listings.append(list_names(self)) or listings[-1]
    )
    for batch_id in range(20):
        for store in (log, table):
            store.merge(frame((str(batch_id % 7), batch_id)), batch_id)
            assert len(store.read().inputFiles()) <= 3
    assert max(map(len, listings)) <= 4
    assert sorted(
        time for _, time in collect_sorted_tuples(log.read(after=4, before=19))
    ) == [*range(5, 19)]
    assert sorted(time for _, time in collect_sorted_tuples(table.read())) == [
        *range(13, 20)
    ]


def test_large_batches_are_never_rewritten_and_are_pruned_by_time(
    folder, frame, monkeypatch
):
    monkeypatch.setattr(BatchLog, "_FILE_BYTES", 1)
    log = BatchLog(folder, SCHEMA, time="time", fold_every=2)
    batch_files = [log.append(frame(("a", n)), n).inputFiles()[0] for n in range(5)]
    assert sorted(log.read().inputFiles()) == batch_files
    recent_df = log.read(during=(3, 3))
    assert (sorted(recent_df.inputFiles()), collect_sorted_tuples(recent_df)) == (
        batch_files[3:],
        [("a", 3)],
    )


def test_partitioned_append_writes_incrementally_in_any_session(spark, tmp_path):
    @udf("string")
    def count_files_at_last_row(time):
        num_files = len(list(tmp_path.rglob("*.parquet"))) if time == 49_999 else 0
        # Pad the result to fill Python's output buffers, so the UDF can't run far ahead of the writer.
        return str(num_files).ljust(2_000)

    session = spark.newSession()
    df = session.range(0, 50_000, 1, 1).selectExpr("id time", "string(id % 2) key")
    df = df.withColumn("files", count_files_at_last_row("time").cast("int"))
    appended_df = BatchLog(Folder(session, tmp_path), df.schema, ["key"]).append(df, 0)
    assert collect_sorted_tuples(appended_df.agg(count("*"), F.max("files"))) == [
        (50_000, 2)
    ]


def test_upsert_keeps_latest_row_across_compactions_and_replays(folder, frame):
    table = KeyedTable(folder, SCHEMA, ["key"], ["time"], fold_every=2)
    table.seed(frame(("a", 5), ("b", 5)))
    table.seed(frame(("ignored", 0)))
    for batch_id, rows in enumerate(
        [[("a", 7)], [("b", 1), ("c", 1)], [("a", 6), ("c", 2)]]
    ):
        table.merge(frame(*rows), batch_id)
        table.merge(frame(*rows), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("b", 5), ("c", 2)]
    assert folder.numbers("g") == [0, 1, 2]


def test_key_lookup_prunes_buckets(spark, folder, frame):
    df = spark.range(200_000).select(
        sha2(F.hex("id"), 256).alias("key"), expr("id time")
    )
    table = KeyedTable(folder, SCHEMA, ["key"], ["time"])
    table.seed(df)
    single_key_df = df.filter("time = 7")
    many_keys_df = df.filter("time < 2000")
    table.merge(single_key_df.withColumn("time", lit(10**12)), 0)

    def get_input_buckets(result_df) -> set[str]:
        return set(re.findall(r"bucket=\d+", " ".join(result_df.inputFiles())))

    assert (
        len(get_input_buckets(table.read())) >= 8
        and len(get_input_buckets(table.read(wanted=single_key_df))) == 1
    )
    assert collect_sorted_tuples(table.read("time", wanted=single_key_df)) == [
        (10**12,)
    ]
    assert table.read(wanted=many_keys_df.union(many_keys_df)).count() == 2_000
    assert table.read(wanted=frame()).isEmpty()


def test_follow_consumes_each_batch_exactly_once(folder, frame):
    source = BatchLog(folder / "a", SCHEMA, fold_every=2)
    sink = BatchLog(folder / "b", SCHEMA)
    for batch_id in range(5):
        for _ in range(batch_id % 3):
            sink.follow(source, lambda df: df)
        source.merge(frame(("a", batch_id)), batch_id)
    assert collect_sorted_tuples(sink.read()) == [
        ("a", batch_id) for batch_id in range(4)
    ]
