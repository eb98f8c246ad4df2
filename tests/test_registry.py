from dataclasses import replace
from pathlib import Path

import pytest

from chainsift.defaults import CUTOFF
from chainsift.domain.messages import get_decoded_messages
from chainsift.errors import SetupError
from chainsift.functions.times import SECONDS_PER_DAY
from chainsift.jobs.training import Trainer, load_landed_points, build_nightly_points
from chainsift.models.clusters import ClusterModel
from chainsift.models.registry import ModelRegistry
from chainsift.schemas import TABLES, TOPIC_RECORD
from chainsift.sources.folders import materialize
from chainsift.sources.tables import Source
from chainsift.store import Store
from chainsift.streaming.landing import start_landing
from tests import awkward
from tests.support import create_dataframe, make_topic_record, write_rows

MODEL = ClusterModel([0.1 + 0.2] * 10, [[1 / 3] * 10, [1e-9] * 10], ["SAFE", "RISKY"])


@pytest.fixture
def points(spark):
    """Build training points from five messages on each of the first, second and fourth days."""
    records = [
        make_topic_record(
            day * 10 + n, day * SECONDS_PER_DAY + n, bytecode="55" * n + "50" * day
        )
        for day in (0, 1, 3)
        for n in range(5)
    ]
    return materialize(
        build_nightly_points(
            get_decoded_messages(create_dataframe(spark, records, TOPIC_RECORD))
        )
    )


def test_loading_from_empty_registry_raises_setup_error(folder):
    assert ModelRegistry(folder).last_saved() is None
    with pytest.raises(SetupError, match="no model"):
        ModelRegistry(folder).newest()


def test_saved_model_round_trips_and_becomes_latest(spark, folder):
    existing_models_df = create_dataframe(
        spark, awkward.saved_models(), TABLES["saved_models"]
    )
    registry = ModelRegistry(folder, lambda: existing_models_df)
    new_versions = [registry.save(MODEL).version for _ in range(2)]
    assert [model.version for model in registry.all()] == [2, 5, 7, 9, *new_versions]
    assert replace(registry.newest(), version=None, saved_at=None) == MODEL


def test_nightly_rerun_overwrites_only_its_own_version(folder, points):
    registry = ModelRegistry(folder)
    trainer = Trainer(points, registry)
    nightly_models = [fit.model for fit in trainer.train_nights(trainer.nights())]
    registry.save(replace(MODEL, version=nightly_models[1].version))
    trainer.train_nights([nightly_models[1].version])
    assert [model.geometry for model in registry.all()] == [
        model.geometry for model in nightly_models
    ]


def test_labels_determine_which_cluster_is_risky(spark, folder, points):
    labelled_rows = [("", False), ("55" * 4 + "50" * 3, True), ("", None)]
    contracts_df = spark.createDataFrame(labelled_rows, ["bytecode", "is_malicious"])
    registry = ModelRegistry(folder)
    registry.use_labels(lambda: contracts_df)
    trainer = Trainer(points, registry)
    models = [
        trainer.train(),
        *(fit.model for fit in trainer.train_nights(trainer.nights())),
    ]
    assert [model.verdicts for model in models] == [["SAFE", "RISKY"]] * 4
    assert trainer.warm_start().model.verdicts == ["SAFE", "RISKY"]


def test_nightly_training_runs_only_for_complete_days_with_messages(folder, points):
    def train_as_of(day: float) -> list[int]:
        fits = Trainer(points, ModelRegistry(folder)).train_due_nights(
            CUTOFF + day * SECONDS_PER_DAY
        )
        return [(fit.model.version - CUTOFF) // SECONDS_PER_DAY for fit in fits]

    assert [train_as_of(day) for day in (0.9, 2, 3.5, 30, 31)] == [
        [],
        [1, 2],
        [],
        [4],
        [],
    ]


def test_large_registry_loads_only_versions_active_in_time_range(folder):
    registry = ModelRegistry(folder)
    registry.save_all(
        [replace(MODEL, version=n, saved_at=10 * n) for n in range(1, 12_000)]
    )
    time_ranges = [(0, 5), (55, 70), (10**9, 10**9)]
    loaded_versions = [
        [model.version for model in registry.in_force(*time_range)]
        for time_range in time_ranges
    ]
    assert (
        loaded_versions == [[1], [5, 6, 7], [11_999]] and len(registry.all()) == 11_999
    )


def test_partially_written_model_is_ignored(spark, folder):
    registry = ModelRegistry(folder)
    first_model = registry.save(MODEL)
    spark.range(1).selectExpr(f"{2**40} model_version").write.parquet(
        f"{folder.path}/g0/batch2"
    )
    assert registry.newest() == first_model
    assert registry.save(MODEL) == registry.newest() != first_model


def test_nightly_training_decodes_only_newly_landed_records(spark, folder, tmp_path):
    store = Store(folder)
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    training_sizes = []
    for night, days in enumerate([[0, 0], [1, 0]], start=1):
        for processed_file in Path(folder.path).glob("arrivals/**/*.parquet"):
            # Corrupt the file so that any attempt to read it again fails.
            processed_file.write_bytes(b"spoilt")
        records = [
            make_topic_record(10 * night + n, day * SECONDS_PER_DAY)
            for n, day in enumerate(days)
        ]
        write_rows(topic_dir / f"{night}.parquet", "contract_messages", records)
        start_landing(
            Source(str(topic_dir)).stream(spark, TOPIC_RECORD), store
        ).awaitTermination()
        (fit,) = Trainer(load_landed_points(store), store.models).train_due_nights(
            CUTOFF + night * SECONDS_PER_DAY
        )
        training_sizes.append(fit.sizes.sum())
    assert training_sizes == [2, 4]
