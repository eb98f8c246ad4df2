"""Recovery drills: interrupt a streaming job on real data and return its stored output after recovery.

Run these against any new storage backend before deploying the service on it.
"""

from contextlib import suppress
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
)

from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.messages import get_decoded_messages
from chainsift.functions.payloads import message_fields
from chainsift.functions.times import utc_day
from chainsift.functions.verdicts import PREDICTION_BY_VERDICT
from chainsift.models.clusters import FEATURE_INDICES
from chainsift.operators.keyed import with_membership_flag
from chainsift.operators.unions import union_allow_missing
from chainsift.session import run_concurrently
from chainsift.sources.folders import (
    Folder,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from chainsift.sources.logs import BatchLog
from chainsift.sources.replay import Replay
from chainsift.sources.tables import Data, resolve_tables
from chainsift.sources.topics import FolderTopic
from chainsift.store import Store
from chainsift.streaming.discovery import start_discovery
from chainsift.streaming.landing import start_landing
from chainsift.streaming.scoring import start_scoring


class _FailOnceIndex:
    """An index that fails on its first write, simulating an outage right after the log write."""

    MESSAGE = "index outage staged by the recovery drill"

    def __init__(self):
        self._over = False

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        if not self._over:
            self._over = True
            raise ConnectionError(self.MESSAGE)


def stream_land_restart(spark: SparkSession, data: Data) -> DataFrame:
    """Stop the landing job halfway, add the remaining input and restart twice to check exactly-once writes."""
    store = Store(create_scratch_folder(spark))
    replay = Replay(resolve_tables(spark, data)["contract_messages"], "record_offset")
    for _ in replay:
        start_landing(replay.stream, store).awaitTermination()
    start_landing(replay.stream, store).awaitTermination()
    return store.arrivals.read().select("record_offset", "outcome", "address")


def stream_score_restart(spark: SparkSession, data: Data) -> DataFrame:
    """Fail scoring between the log and index writes, restart it, and compare the index with the log."""
    tables = resolve_tables(spark, data)
    store = Store(create_scratch_folder(spark), tables)
    replay = Replay(tables["contract_messages"], "record_offset")
    model = store.models.newest()
    failing_index = _FailOnceIndex()

    def run_scoring() -> None:
        start_scoring(
            replay.stream, store, model, indexes=[failing_index]
        ).awaitTermination()

    for _ in replay:
        try:
            run_scoring()
        except StreamingQueryException as exc:
            if _FailOnceIndex.MESSAGE not in str(exc):
                raise
            run_scoring()

    log = normalize_addresses(store.predictions.read())
    log_counts = log.groupBy("address").agg(count("*").alias("log_rows"))
    index = store.index.read("address", "origin_id", "prediction")
    return index.withColumnRenamed("origin_id", "record_offset").join(
        log_counts, "address", "left"
    )


def stream_discover_rescore(spark: SparkSession, data: Data) -> DataFrame:
    """Run discovery and scoring on half of the registry, then restart with the other half added.

    Returns the index, with the length of the bytecode behind each verdict and whether the verdict
    differs from the one for empty bytecode.
    """
    tables = resolve_tables(spark, data)
    root = create_scratch_folder(spark)
    store = Store(root, tables)
    topic = FolderTopic(root / "topic")
    model = store.models.newest()
    registry_replay = Replay(
        tables["smart_contracts"].withColumn("lot", F.hash("contract_id")), "lot"
    )
    replay_tables = tables.with_sources(smart_contracts=[registry_replay.source])

    def discover_and_score() -> None:
        start_discovery(replay_tables, topic, store).awaitTermination()
        start_scoring(topic.stream(), store, model).awaitTermination()

    for _ in registry_replay:
        discover_and_score()

    published = get_decoded_messages(topic.read(), message_fields("bytecode")).select(
        col("record_offset").alias("origin_id"),
        length("bytecode").alias("bytecode_length"),
    )
    empty_code_result = model.assign(
        spark.range(1).select(lit([0] * len(FEATURE_INDICES)).alias("counts"))
    ).first()
    differs_from_empty = (
        col("prediction") != PREDICTION_BY_VERDICT[empty_code_result.verdict]
    ).alias("differs_from_empty")
    index = store.index.read("address", "origin_id", "prediction", "supply").join(
        published, "origin_id"
    )
    return index.select(
        "address", "bytecode_length", "prediction", differs_from_empty, "supply"
    )


class _PartialWriteLog(BatchLog):
    """A batch log that fails after writing about half of a batch."""

    def _write_batch(self, rows: DataFrame, batch_id: int, target: Folder) -> None:
        super()._write_batch(
            rows.filter(monotonically_increasing_id() % 2 == 0), batch_id, target
        )
        raise InterruptedError("failure staged by the recovery drill")


def _replay_and_compact(
    root: Folder, dataset: str, rows: DataFrame, key: str, time: str
) -> DataFrame:
    rows, folder = materialize(rows), root / dataset
    is_latest_day = utc_day(time) == rows.agg(F.max(utc_day(time))).first()[0]
    log = BatchLog(folder, rows.schema)
    for batch_id in (0, 1):
        log.merge(
            rows.filter(~is_latest_day & (pmod(key, lit(2)) == batch_id)), batch_id
        )
    with suppress(InterruptedError):
        _PartialWriteLog(folder, rows.schema).merge(rows.filter(is_latest_day), 2)
    keys_after_failure = log.read().select(key)
    log.merge(rows.filter(is_latest_day), 2)
    log.compact()
    stored_rows = with_membership_flag(
        log.read(), keys_after_failure, "seen_after_failure"
    )
    return stored_rows.withColumns({"dataset": lit(dataset), "item_id": col(key)})


def object_store_upkeep(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write messages, predictions and models; fail the last day's batch, replay it, and compact.

    Returns the final stored rows and whether each was visible to readers right after the failure.
    """
    tables = resolve_tables(spark, data)
    root = resolve_output_folder(spark, output)
    datasets = [
        (
            "landed",
            get_decoded_messages(tables["contract_messages"]),
            "record_offset",
            "arrived_at",
        ),
        ("predictions", tables["prediction_log"].distinct(), "log_id", "scored_at"),
        ("models", tables["saved_models"], "model_version", "saved_at"),
    ]
    stored_rows = union_allow_missing(
        run_concurrently(
            spark, [partial(_replay_and_compact, root, *spec) for spec in datasets]
        )
    )
    output_columns = (
        "dataset",
        "item_id",
        "seen_after_failure",
        "address",
        "supply",
        "prediction",
    )
    return stored_rows.select(*output_columns)
