from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from chainsift.errors import SetupError
from chainsift.schemas import BIGINT, DOUBLE, STRING, build_struct
from chainsift.session import run_concurrently
from chainsift.sources.folders import (
    IterationCheckpointer,
    find_last_sequence_number,
    create_scratch_folder,
    scratch_scope,
)
from chainsift.sources.formats import FILE_FORMATS
from chainsift.sources.literals import literal_table
from chainsift.sources.sinks import Dataset, replace_table
from tests import awkward
from tests.support import collect_sorted_tuples

SCHEMA = build_struct(key=STRING, time=BIGINT)


@pytest.fixture
def frame(spark):
    return lambda *rows: literal_table(spark, rows, SCHEMA)


@pytest.mark.parametrize("name", FILE_FORMATS)
def test_values_round_trip_through_file_format(spark, folder, name):
    numbers = [1e-300, 0.1 + 0.2, 1e308, float("inf"), None]
    rows = [
        ("0x1", text, number)
        for text in [*awkward.NAMES, "#", "\\"]
        for number in numbers
    ]
    input_df = literal_table(
        spark, rows, build_struct(chain_id=STRING, text=STRING, number=DOUBLE)
    )
    stored_df = replace_table(
        input_df, folder, FILE_FORMATS[name], partition_by=["chain_id"]
    )
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(input_df)


def test_replacing_dataset_does_not_affect_existing_readers(folder, frame):
    dataset = Dataset(folder, SCHEMA)
    assert collect_sorted_tuples(dataset.read()) == []
    previous_df = dataset.replace(frame(("a", 1)))
    dataset.replace(frame(("b", 2)))
    assert (
        collect_sorted_tuples(previous_df),
        collect_sorted_tuples(dataset.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_failed_write_preserves_previous_version(folder, frame):
    dataset = Dataset(folder, SCHEMA)
    stored_df = dataset.replace(frame(("a", 1), ("b", 2)))
    failing_expr = when(col("key") == "b", raise_error(lit("lost"))).otherwise(
        col("time")
    )
    with pytest.raises(PySparkException):
        dataset.replace(stored_df.withColumn("time", failing_expr))
    assert (dataset.version(), collect_sorted_tuples(dataset.read())) == (
        1,
        [("a", 1), ("b", 2)],
    )


def test_version_without_commit_marker_is_ignored_and_overwritten(folder, frame):
    dataset = Dataset(folder, SCHEMA)
    dataset.replace(frame(("a", 1)))
    frame(("half", 2)).write.parquet(f"{folder.path}/v2")
    assert (dataset.version(), collect_sorted_tuples(dataset.read())) == (1, [("a", 1)])
    dataset.replace(frame(("b", 2)))
    assert (dataset.version(), collect_sorted_tuples(dataset.read())) == (2, [("b", 2)])


def test_last_sequence_number_is_found_in_logarithmic_probes():
    for length in (0, 1, 2, 3, 1_000, 1_024):
        probes = []
        assert (
            find_last_sequence_number(lambda n: probes.append(n) or n <= length)
            == length
        )
        assert len(probes) <= 22


def test_checkpointer_keeps_only_latest_checkpoint(frame):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(frame(("a", 1)))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert collect_sorted_tuples(checkpointer.advance(first_df)) == [("a", 1)]
    assert not any(file.exists() for file in files)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
    assert unscoped_folder.exists() and not any(
        scratch.exists() for scratch in scoped_folders
    )


def test_scratch_folder_is_created_in_configured_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert Path(create_scratch_folder(spark).path).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
