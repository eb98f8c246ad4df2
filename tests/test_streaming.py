"""Check that streaming jobs match batch results across micro-batches, restarts and replays."""

import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, length, zeroifnull

from chainsift.domain.addresses import get_distinct_addresses
from chainsift.domain.enrichment import build_messages
from chainsift.domain.wallets import active_wallets
from chainsift.functions.times import SECONDS_PER_DAY
from chainsift.models.clusters import ClusterModel
from chainsift.plans import messages_sql, streams_sql
from chainsift.schemas import PREDICTION
from chainsift.sources.sinks import ExternalIndex
from chainsift.sources.tables import Source, Tables
from chainsift.sources.topics import FolderTopic, KafkaTopic, from_kafka
from chainsift.store import Store
from chainsift.streaming import monitors, requests, transactions
from chainsift.streaming.addresses import refresh_address_book
from chainsift.streaming.discovery import start_discovery
from chainsift.streaming.landing import start_landing
from chainsift.streaming.runner import LIVE_TRIGGER, await_all
from chainsift.streaming.scoring import start_consumers, start_scoring
from tests import by_hand
from tests.support import (
    address,
    assert_same_rows,
    at,
    make_contract_creation,
    run_sql,
    make_topic_record,
    make_transaction,
    collect_sorted_tuples,
    write_rows,
)

# This model classifies empty bytecode as risky and bytecode with many SSTOREs as safe.
MODEL = ClusterModel([1.0] * 10, [[0.0] * 10, [4.0] + [0.0] * 9])


class FileStreamSource:
    """File-based streaming source that backdates each file's mtime to a month before the last."""

    def __init__(self, spark, folder: Path, table_name: str):
        self._folder = folder / table_name
        self._table = table_name
        self._folder.mkdir()
        self.sources = [Source(str(self._folder))]
        self.stream = Tables(spark, sources={table_name: self.sources}).stream(
            table_name
        )

    def deliver(self, rows: list[dict]) -> None:
        # Write to a hidden file and rename it so a running query never reads a partial file.
        staging_path = self._folder / "_draft"
        write_rows(staging_path, self._table, rows)
        file_number = len(list(self._folder.iterdir()))
        os.utime(staging_path, (time.time() - file_number * 30 * SECONDS_PER_DAY,) * 2)
        staging_path.rename(self._folder / f"{file_number}.parquet")


def split_into_thirds(
    rows: list[dict], order_by: str | None = None
) -> list[list[dict]]:
    rows = sorted(rows, key=lambda row: row[order_by]) if order_by else rows
    return [rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)]


@pytest.fixture
def tables(spark, awkward_data) -> Tables:
    return Tables(spark, awkward_data)


@pytest.fixture
def store(folder, tables) -> Store:
    return Store(folder, tables)


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "contract_messages")


@pytest.fixture
def run_roughly(spark, awkward_data, tmp_path, store):
    """Return a runner that streams a table in three batches and replays the last as if it crashed."""

    def run(
        start_query, table_name: str, order_by: str | None = None, step: int = 1
    ) -> None:
        source = FileStreamSource(spark, tmp_path, table_name)
        for rows in split_into_thirds(
            by_hand.table(awkward_data, table_name), order_by
        )[::step]:
            source.deliver(rows)
            start_query(source.stream).awaitTermination()
        (commits_dir,) = Path(store.root.path).glob("checkpoints/*/commits")
        for commit_file in ("2", ".2.crc"):
            (commits_dir / commit_file).unlink()
        restarted_query = start_query(source.stream)
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0]["batchId"] == 2

    return run


def test_landing(run_roughly, store, awkward_data):
    run_roughly(
        lambda records_df: start_landing(records_df, store), "contract_messages"
    )
    landed_df = store.landed().drop("arrived_at")
    assert_same_rows(landed_df, run_sql(streams_sql.STREAM_LAND, awkward_data))
    assert collect_sorted_tuples(store.unreadable().drop("reason")) == sorted(
        tuple(record.values())
        for record in by_hand.table(awkward_data, "contract_messages")
        if by_hand.message_of(record["payload"]) is None
    )


def test_scoring(run_roughly, store, tables, awkward_data):
    store.adopt_log(tables["prediction_log"])
    model = store.models.newest()
    run_roughly(
        lambda records_df: start_scoring(records_df, store, model), "contract_messages"
    )

    predictions_df = store.predictions.read().select("record_offset", *PREDICTION.names)
    assert_same_rows(predictions_df, run_sql(streams_sql.STREAM_SCORE, awkward_data))
    expected_index = run_sql(streams_sql.VERDICT_INDEX_UPSERT, awkward_data)
    assert_same_rows(store.index.read(*expected_index.column_names), expected_index)
    payload_size = zeroifnull(length("payload"))
    quarantine_df = (
        store.unscorable.read()
        .withColumn("payload_bytes", payload_size)
        .drop("payload")
    )
    assert_same_rows(
        quarantine_df, run_sql(messages_sql.MESSAGE_QUARANTINE, awkward_data)
    )


@pytest.mark.parametrize("step", [1, -1])
def test_daily_dedup(run_roughly, store, awkward_data, step):
    def start_query(records_df):
        return monitors.start_daily_dedup(records_df, store)

    run_roughly(start_query, "contract_messages", "record_offset", step)
    deduplicated_df = monitors.daily_firsts(store).read()
    assert_same_rows(deduplicated_df, run_sql(streams_sql.STREAM_DEDUP, awkward_data))


def test_verdict_counts(run_roughly, store, awkward_data):
    def start_query(records_df):
        return monitors.start_verdict_counts(records_df, store, store.models.newest())

    run_roughly(start_query, "contract_messages")
    counts_df = monitors.hourly_counts(store).read().drop("records")
    assert_same_rows(
        counts_df, run_sql(streams_sql.STREAM_VERDICT_COUNTS, awkward_data)
    )


@pytest.mark.parametrize("step", [1, -1])
def test_request_queue(run_roughly, store, tables, awkward_data, step):
    def start_query(requests_df):
        return requests.start_request_queue(
            requests_df, store, get_distinct_addresses(tables["prediction_log"])
        )

    run_roughly(start_query, "score_requests", "request_id", step)
    outcomes_df = requests.request_outcomes(store)
    assert_same_rows(
        outcomes_df, run_sql(streams_sql.STREAM_REQUEST_QUEUE, awkward_data)
    )
    queued_df = outcomes_df.filter(col("outcome") == "queued").drop("outcome")
    assert collect_sorted_tuples(
        requests.work_queue(store).read(*queued_df.columns)
    ) == collect_sorted_tuples(queued_df)


def test_payment_alerts(run_roughly, store, tables, awkward_data):
    def start_query(transactions_df):
        return transactions.start_payment_alerts(
            transactions_df, store, tables["prediction_log"]
        )

    run_roughly(start_query, "chain_transactions")
    alerts_df = transactions.alerts(store).read()
    assert_same_rows(
        alerts_df, run_sql(streams_sql.STREAM_RISKY_TX_ALERTS, awkward_data)
    )


def test_transaction_extract(run_roughly, store, tables, awkward_data):
    def start_query(transactions_df):
        senders_df = get_distinct_addresses(active_wallets(tables["wallets"]))
        return transactions.start_transaction_extract(
            transactions_df, store, senders_df
        )

    run_roughly(start_query, "chain_transactions")
    extracted_df = transactions.extracted_transactions(store).read()
    assert_same_rows(extracted_df, run_sql(streams_sql.STREAM_TX_EXTRACT, awkward_data))


def test_requests_and_messages_match_in_any_order(
    spark, topic, store, awkward_data, tmp_path
):
    request_source = FileStreamSource(spark, tmp_path, "score_requests")
    batches = zip(
        split_into_thirds(
            by_hand.table(awkward_data, "score_requests"), "requested_at"
        ),
        reversed(
            split_into_thirds(
                by_hand.table(awkward_data, "contract_messages"), "arrived_at"
            )
        ),
    )
    for request_batch, record_batch in batches:
        for source, rows in ((request_source, request_batch), (topic, record_batch)):
            source.deliver(rows)
            requests.start_request_matching(
                request_source.stream, topic.stream, store
            ).awaitTermination()
    matches_df = requests.request_matches(store).read().drop("revision")
    assert_same_rows(
        matches_df, run_sql(streams_sql.STREAM_REQUEST_MATCH, awkward_data)
    )


def test_running_scoring_query_loads_new_model(topic, folder):
    def save_model(version: int, seconds: int, verdicts: list[str]) -> None:
        saved_at = int(at(seconds).timestamp()) * 10**6
        centres = [[0.0] * 10, [9.0] * 10]
        store.models.save(
            ClusterModel([1.0] * 10, centres, verdicts, version, saved_at)
        )

    store = Store(folder)
    save_model(1, 10, ["RISKY", "SAFE"])
    scoring_query = start_scoring(topic.stream, store, trigger=LIVE_TRIGGER)
    try:
        topic.deliver([make_topic_record(0, seconds=5)])
        scoring_query.processAllAvailable()
        save_model(2, 100, ["SAFE", "RISKY"])
        topic.deliver(
            [make_topic_record(1, seconds=99), make_topic_record(2, seconds=100)]
        )
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()
    predictions_df = store.predictions.read().select(
        "record_offset", "model_version", "prediction"
    )
    assert collect_sorted_tuples(predictions_df) == [
        (0, 1, "0"),
        (1, 1, "0"),
        (2, 2, "1"),
    ]


def test_index_failure_stops_only_scoring_and_recovers_on_restart(
    spark, topic, store, tmp_path
):
    topic.deliver(
        [make_topic_record(0, supply="old"), make_topic_record(1, supply="new")]
    )
    with pytest.raises(StreamingQueryException):
        await_all(
            start_consumers(topic.stream, store, indexes=[ExternalIndex("unreachable")])
        )
    assert (store.landed().count(), store.index.read().count()) == (2, 0)

    search_index = ExternalIndex("json", {"path": str(tmp_path / "search")})
    await_all(start_consumers(topic.stream, store, indexes=[search_index]))
    assert (store.landed().count(), store.predictions.read().count()) == (2, 2)
    documents_df = spark.read.json(str(tmp_path / "search"))
    assert collect_sorted_tuples(
        documents_df.select("supply")
    ) == collect_sorted_tuples(store.index.read("supply"))
    assert collect_sorted_tuples(documents_df.select("supply")) == [("new",)]


def test_index_keeps_latest_record_across_kafka_partitions(
    spark, topic, store, tmp_path
):
    search_index = ExternalIndex("json", {"path": f"{tmp_path}/es"})
    ordered_by_time = KafkaTopic.ordered_by_time
    for offset, partition, seconds, supply in [(5, 1, 60, "new"), (900, 0, 0, "old")]:
        row = (
            offset,
            partition,
            at(seconds),
            make_topic_record(0, supply=supply)["payload"],
        )
        kafka_df = spark.createDataFrame(
            [row], ["offset", "partition", "timestamp", "value"]
        )
        topic.deliver(from_kafka(kafka_df).toArrow().to_pylist())
        await_all(
            [
                start_scoring(
                    topic.stream,
                    store,
                    MODEL,
                    [search_index],
                    ordered_by_time=ordered_by_time,
                )
            ]
        )
    assert collect_sorted_tuples(store.index.read("supply")) == [("new",)]
    assert set(
        collect_sorted_tuples(spark.read.json(f"{tmp_path}/es").select("supply"))
    ) == {("new",)}


def test_running_alert_query_uses_new_verdicts(spark, topic, store, tmp_path):
    tx_source = FileStreamSource(spark, tmp_path, "chain_transactions")
    future_timestamp = int(time.time()) + SECONDS_PER_DAY
    payment = {"to_address": address(1), "value_wei": "5", "receipt_status": 1}
    alert_query = transactions.start_payment_alerts(
        tx_source.stream, store, None, LIVE_TRIGGER
    )
    try:
        for block, code in enumerate(["0x" + "55" * 4, "0x"]):
            topic.deliver([make_topic_record(block, bytecode=code)])
            start_scoring(topic.stream, store, MODEL).awaitTermination()
            tx_source.deliver(
                [
                    make_transaction(block, 0, **payment)
                    | {"block_timestamp": future_timestamp}
                ]
            )
            alert_query.processAllAvailable()
    finally:
        alert_query.stop()
    assert collect_sorted_tuples(transactions.alerts(store).read().select("hash")) == [
        ("1.0",)
    ]


def test_incremental_address_book_messages_match_full_scan(
    spark, tables, store, tmp_path
):
    table_names = (
        "chain_transactions",
        "internal_transactions",
        "smart_contracts",
        "tokens",
    )
    sources = {name: FileStreamSource(spark, tmp_path, name) for name in table_names}
    streamed_tables = Tables(
        spark, sources={name: source.sources for name, source in sources.items()}
    )
    for batch_index in (2, 0, 1, 0):
        for name, source in sources.items():
            source.deliver(
                split_into_thirds(tables[name].toArrow().to_pylist())[batch_index]
            )
        address_book = refresh_address_book(streamed_tables, store)
    contracts_df = spark.createDataFrame(
        [(address(n).upper(),) for n in range(400)], ["address"]
    )
    expected = collect_sorted_tuples(
        build_messages(contracts_df, tables).drop("timestamp")
    )
    assert (
        collect_sorted_tuples(address_book.messages(contracts_df).drop("timestamp"))
        == expected
    )
    address_book.facts.compact()
    assert (
        collect_sorted_tuples(address_book.messages(contracts_df).drop("timestamp"))
        == expected
    )


def published(topic: FolderTopic) -> list[tuple[str, str]]:
    messages = (
        json.loads(row.payload)
        for row in topic.read().orderBy("record_offset").collect()
    )
    return [(message["address"], message["bytecode"]) for message in messages]


@pytest.mark.parametrize("batches", [1, 2])
def test_discovery_publishes_every_creation_in_high_volume_hour(
    spark, empty_data, folder, tmp_path, batches
):
    tx_source = FileStreamSource(spark, tmp_path, "chain_transactions")
    topic = FolderTopic(folder / "topic")
    tables = Tables(spark, empty_data, {"chain_transactions": tx_source.sources})
    for batch_index in range(batches):
        tx_source.deliver(
            [
                make_contract_creation(n, 0, n)
                for n in [0, *range(batch_index, 160, batches)]
            ]
        )
        start_discovery(tables, topic, Store(folder)).awaitTermination()
    assert sorted(published(topic)) == [
        (address(number), "0x") for number in range(160)
    ]


def test_contract_is_republished_only_when_bytecode_changes(
    spark, empty_data, folder, tmp_path
):
    table_names = "chain_transactions", "score_requests", "smart_contracts"
    tx_source, request_source, contract_source = sources = [
        FileStreamSource(spark, tmp_path, name) for name in table_names
    ]
    tables = Tables(
        spark,
        empty_data,
        {name: source.sources for name, source in zip(table_names, sources)},
    )
    topic = FolderTopic(folder / "topic")
    store = Store(folder)
    request_source.deliver(
        [{"request_id": 1, "endpoint": "predict", "address": address(2)}]
    )
    requests.start_request_desk(tables, topic, store).awaitTermination()
    tx_source.deliver([make_contract_creation(1, 0, 1)])
    for bytecodes in [
        {},
        {1: "0x55", 3: "0x55"},
        {1: "0x50", 2: "not code"},
        {2: "0x56"},
    ]:
        contracts = [
            {"address": address(n), "bytecode": code} for n, code in bytecodes.items()
        ]
        contract_source.deliver(
            [contract | {"chain_id": "0x38"} for contract in contracts]
        )
        start_discovery(tables, topic, store).awaitTermination()
    expected = [(2, "0x"), (1, "0x"), (1, "0x55"), (2, "0x56")]
    assert published(topic) == [(address(number), code) for number, code in expected]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[0], [3], [1], [2]]])
def test_request_handling_is_independent_of_batching(
    spark, empty_data, folder, tmp_path, batches
):
    request_source = FileStreamSource(spark, tmp_path, "score_requests")
    topic = FolderTopic(folder / "topic")
    tables = Tables(spark, empty_data, {"score_requests": request_source.sources})
    store = Store(folder)
    store.models.save(MODEL)
    for request_ids in batches:
        rows = [
            {"request_id": n, "endpoint": "predict" if n % 2 else "result"}
            for n in request_ids
        ]
        request_source.deliver([row | {"address": address(1)} for row in rows])
        requests.start_request_desk(tables, topic, store).awaitTermination()
    responses = collect_sorted_tuples(requests.answers(store).read().drop("address"))
    assert responses == [(0, "Not Found", None), (2, "Completed", "RISKY")]
    outcomes = collect_sorted_tuples(requests.request_outcomes(store).drop("address"))
    assert (
        outcomes == [(1, "queued"), (3, "already_queued")]
        and len(published(topic)) == 1
    )
