import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2

from chainsift.address_book import AddressBook, extract_address_facts
from chainsift.domain.enrichment import build_messages
from chainsift.jobs.publishing import (
    newest_creations,
    publish_newest,
    publish_requested,
)
from chainsift.sources.tables import Tables
from chainsift.sources.topics import FolderTopic
from tests.support import (
    address,
    make_contract_creation,
    collect_rows,
    make_transaction,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    creations = [
        make_contract_creation(5, 0, 1),
        make_contract_creation(4, 1, 2),
        make_contract_creation(4, 0, 3),
        make_contract_creation(9, 0, 1, "0x1"),
    ]
    calls = [
        make_transaction(block, 2, to_address=address(1).upper())
        for block in range(40, 8, -1)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        chain_transactions=(creations + calls) * 2,
        internal_transactions=[
            make_transaction(7, 0, trace_index=0, from_address=address(1))
        ],
        smart_contracts=[
            {"chain_id": "0x38", "address": address(1), "bytecode": "0x55"}
        ],
        tokens=[{"chain_id": "0x38", "address": address(1), "total_supply": "8" * 78}],
    )
    return Tables(spark, data_dir)


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(folder / "topic")


def published(topic: FolderTopic) -> dict[str, dict]:
    messages = [json.loads(record["payload"]) for record in collect_rows(topic.read())]
    return {message["address"]: message for message in messages}


def test_discovery_publishes_newest_contracts_with_capped_lists(tables, topic):
    started_at = datetime.now(UTC)
    publish_newest(tables, topic, contracts=2, list_cap=3)
    messages = published(topic)
    enriched = messages.pop(address(1))
    unenriched = messages.pop(address(3))
    assert not messages
    assert [entry["blockNumber"] for entry in enriched["tx"]] == ["9", "10", "11"]
    assert (enriched["bytecode"], enriched["supply"], len(enriched["itx"])) == (
        "0x55",
        "8" * 78,
        1,
    )
    assert [unenriched[name] for name in ("bytecode", "supply", "tx", "itx")] == [
        "0x",
        "0",
        [],
        [],
    ]
    assert (
        started_at
        <= datetime.fromisoformat(f"{enriched['timestamp']}Z")
        <= datetime.now(UTC)
    )


def test_discovery_skips_blocks_with_false_positive_creation_receipts(spark, tmp_path):
    payments = [
        make_contract_creation(block, 0, block) | {"input_data": "0x"}
        for block in range(10, 20)
    ]
    data_dir = write_tables(
        tmp_path, chain_transactions=[make_contract_creation(1, 0, 1), *payments]
    )
    creations_df = newest_creations(Tables(spark, data_dir), contracts=1)
    assert collect_sorted_tuples(creations_df.select("address")) == [(address(1),)]


def test_other_chains_are_not_enriched_with_scored_chain_data(tables, topic):
    publish_newest(tables, topic, chain="0x1")
    (message,) = published(topic).values()
    assert [message[name] for name in ("bytecode", "supply", "tx", "itx")] == [
        "0x",
        "0",
        [],
        [],
    ]


def test_requests_are_published_once_or_rejected_with_a_reason(
    spark, tables, topic, folder
):
    uppercase_address = "0x" + address(1)[2:].upper()
    addresses = [uppercase_address, address(1), address(2), "", None, "0x12"]
    request_rows = [
        (request_id, "predict", raw_address)
        for request_id, raw_address in enumerate(addresses)
    ]
    requests_df = spark.createDataFrame(
        request_rows, ["request_id", "endpoint", "address"]
    )
    scored_df = spark.createDataFrame([(address(2),)], ["address"])
    publish_requested(requests_df, scored_df, folder / "rejects", tables, topic)
    assert (topic.read().count(), list(published(topic))) == (1, [uppercase_address])
    rejects_df = spark.read.parquet(f"{folder.path}/rejects/v1").select(
        "request_id", "reason"
    )
    assert dict(collect_sorted_tuples(rejects_df)) == {
        3: "missing_address",
        4: "missing_address",
        5: "malformed_address",
    }


def test_late_entry_is_inserted_in_order_into_capped_list(spark, tables, folder):
    address_book = AddressBook(folder, cap=3)
    facts_df = extract_address_facts(lambda name: tables[name])
    address_book.merge(facts_df.filter("NOT block_number <=> 10"), 0)
    address_book.facts.compact()
    address_book.merge(facts_df.filter("block_number = 10"), 1)
    (message,) = collect_rows(
        address_book.messages(spark.createDataFrame([(address(1),)], ["address"]))
    )
    assert [entry["blockNumber"] for entry in message["tx"]] == ["9", "10", "11"]


def test_address_book_reads_one_bucket_for_single_message(spark, tables, folder):
    other_facts_df = spark.range(200_000).select(
        sha2(F.hex("id"), 256).alias("address"), lit("bytecode").alias("list_name")
    )
    address_book = AddressBook(folder)
    facts_df = extract_address_facts(lambda name: tables[name])
    address_book.merge(
        facts_df.unionByName(other_facts_df, allowMissingColumns=True), 0
    )
    contract_df = spark.createDataFrame([(address(1),)], ["address"])
    message_df = address_book.messages(contract_df).drop("timestamp")
    assert (
        len(message_df.inputFiles()) == 1 and len(address_book.read().inputFiles()) >= 8
    )
    assert collect_sorted_tuples(message_df) == collect_sorted_tuples(
        build_messages(contract_df, tables).drop("timestamp")
    )
