import json

import pytest

from chainsift.domain.messages import get_decoded_messages
from chainsift.errors import SetupError
from chainsift.schemas import MESSAGE, TABLES, TOPIC_RECORD
from chainsift.sources.folders import Folder
from chainsift.sources.replay import Replay
from chainsift.sources.tables import Source, Tables
from chainsift.sources.topics import FolderTopic, from_kafka, to_kafka
from tests.support import (
    at,
    create_dataframe,
    collect_rows,
    make_topic_record,
    collect_sorted_tuples,
    write_rows,
)


def read_new_rows(stream_df, checkpoint_dir) -> list:
    """Return the rows added to the stream since the last call with this checkpoint."""
    rows = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint_dir)
    ).awaitTermination()
    return rows


def test_per_chain_sources_are_unioned_into_one_table(spark, tmp_path):
    (tmp_path / "first.json").write_text(
        '{"address": "a", "name": "One", "unknown": 1}\n'
    )
    write_rows(
        tmp_path / "second.parquet", "tokens", [{"address": "b", "token_name": "Two"}]
    )
    sources = [
        Source(
            str(tmp_path / "first.json"),
            "json",
            chain_id="0x1",
            fields={"token_name": "name"},
        ),
        Source(str(tmp_path / "second.parquet"), chain_id="0x89"),
    ]
    tokens_df = Tables(spark, sources={"tokens": sources})["tokens"]
    assert tokens_df.schema.simpleString() == TABLES["tokens"].simpleString()
    assert [row[:3] for row in collect_sorted_tuples(tokens_df)] == [
        ("0x1", "a", "One"),
        ("0x89", "b", "Two"),
    ]


def test_json_source_supports_camel_case_fields_and_arbitrary_map_keys(spark, tmp_path):
    documents = [
        {"_id": f"w{day}", "balanceInUSD": 1.5, "dailyAllTransactions": {day: 1}}
        for day in (7, 8)
    ]
    (tmp_path / "wallets.json").write_text("\n".join(map(json.dumps, documents)))
    source = Source(str(tmp_path), "json", fields={"wallet_id": "_id"}, camel_case=True)
    wallets_df = Tables(spark, sources={"wallets": [source]})["wallets"]
    assert wallets_df.select(
        "wallet_id", "balance_in_usd", "daily_all_transactions"
    ).collect() == [
        ("w7", 1.5, {"7": 1}),
        ("w8", 1.5, {"8": 1}),
    ]


def test_table_without_source_raises_setup_error(spark):
    assert "wallets" not in Tables(spark)
    with pytest.raises(SetupError, match="wallets"):
        Tables(spark).sources("wallets")


def test_file_stream_reads_only_new_files(spark, tmp_path):
    table_dir = tmp_path / "contract_messages.parquet"
    table_dir.mkdir()
    for offset in (1, 2):
        write_rows(
            table_dir / f"{offset}.parquet",
            "contract_messages",
            [make_topic_record(offset)],
        )
        stream_df = Tables(spark, str(tmp_path)).stream("contract_messages")
        assert [
            row.record_offset for row in read_new_rows(stream_df, tmp_path / "position")
        ] == [offset]


def test_replay_emits_batches_in_consecutive_ranges(spark, tmp_path):
    replay = Replay(spark.range(90).repartition(4), "id", deliveries=3)
    batches = [
        sorted(row.id for row in read_new_rows(replay.stream, tmp_path)) for _ in replay
    ]
    assert len(batches) == 3 and sum(batches, []) == list(range(90))


def test_publish_is_idempotent_and_appends_in_order_after_archive(
    spark, folder, tmp_path
):
    write_rows(
        tmp_path / "old.parquet",
        "contract_messages",
        [make_topic_record(70, address="old")],
    )
    archive = [Source(str(tmp_path / "old.parquet"))]
    for idempotency_key, addresses in [
        ("1", ["a"]),
        ("1", ["again"]),
        ("2", []),
        (None, ["b", "b"]),
    ]:
        messages_df = create_dataframe(
            spark, [{"address": address} for address in addresses], MESSAGE
        )
        FolderTopic(folder, archive).publish(messages_df, idempotency_key)
    records_df = get_decoded_messages(FolderTopic(folder, archive).read())
    address_by_offset = dict(
        collect_sorted_tuples(records_df.select("record_offset", "address"))
    )
    assert list(address_by_offset.values()) == ["old", "a", "b", "b"]


def test_retry_completes_partial_publish_without_duplicates(spark, folder, monkeypatch):
    def fail_after_first_move(file: Folder, target: Folder) -> None:
        if not topic.read().isEmpty():
            raise ConnectionError("storage is down")
        original_move(file, target)

    topic = FolderTopic(folder)
    original_move = Folder.move_to
    messages_df = create_dataframe(
        spark, [{"address": str(n)} for n in range(9)], MESSAGE
    ).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", fail_after_first_move)
        topic.publish(messages_df, "delivery")
    assert 0 < topic.read().count() < 9
    topic.publish(messages_df, "delivery")
    published_df = get_decoded_messages(topic.read()).select("address")
    assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
        messages_df.select("address")
    )


def test_kafka_offsets_stay_unique_and_ordered_within_a_partition(spark):
    rows = [
        (offset, partition, at(0), b"{}")
        for offset in (0, 1, 2**40)
        for partition in (0, 5)
    ]
    records_df = from_kafka(
        spark.createDataFrame(rows, ["offset", "partition", "timestamp", "value"])
    )
    offsets = [row.record_offset for row in records_df.collect()]
    assert records_df.schema == TOPIC_RECORD and offsets == sorted(set(offsets))


def test_kafka_records_are_keyed_by_contract_address(spark):
    (record,) = collect_rows(
        to_kafka(create_dataframe(spark, [{"address": "0xAB"}], MESSAGE))
    )
    assert (record["key"], json.loads(record["value"])["address"]) == ("0xab", "0xAB")
