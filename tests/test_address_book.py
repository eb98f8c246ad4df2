"""Tests for address book write and shuffle volume. All hashes and addresses are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    sequence,
    size,
    transform,
)

from chainsift.address_book import AddressBook
from chainsift.operators.lists import leading_rows
from chainsift.operators.packing import aggregate_max_packed, repartition_packed
from chainsift.plans.streams import stream_address_store
from chainsift.sources.folders import Folder
from chainsift.sources.logs import KeyedTable, WideLog
from tests.support import (
    address,
    get_final_plan,
    collect_rows,
    settings,
    measure_shuffle_bytes,
    make_transaction,
    collect_sorted_tuples,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def build_hex_hash_sql(sql_expr: str) -> str:
    return f"concat('0x', sha2(string({sql_expr}), 256))"


@pytest.fixture
def facts(spark):
    """Generate three transactions for each of 20,000 addresses, enough to span several buckets."""
    return spark.range(60_000).selectExpr(
        f"{build_hex_hash_sql('id % 20000')} address",
        "'tx' list_name",
        "string(null) text",
        "id block_number",
        "0 transaction_index",
        f"{build_hex_hash_sql('-id')} hash",
        "0 trace_index",
        "id block_timestamp",
        f"{build_hex_hash_sql('id % 20000')} from_address",
        f"{build_hex_hash_sql('id + 100000')} to_address",
        "'1' value_wei",
        f"{build_hex_hash_sql('id + 200000')} input_data",
    )


def get_block_numbers(book: AddressBook, facts) -> list[str]:
    (message,) = collect_rows(
        book.messages(facts.filter("block_number = 0").select("address"))
    )
    return [entry["blockNumber"] for entry in message["tx"]]


def test_large_batch_merge_is_idempotent(facts, folder):
    book = AddressBook(folder)
    for _ in range(2):
        book.merge(facts, 0)
    parquet_files = list(Path(folder.path).rglob("*.parquet"))
    assert len(parquet_files) == len(book.read().inputFiles()) >= 8
    assert book.facts.read().count() == 60_000


def test_failed_large_batch_merges_with_previous_batches_on_retry(
    facts, folder, monkeypatch
):
    def raise_storage_error(*_):
        raise ConnectionError("storage is down")

    book = AddressBook(folder, cap=2)
    book.merge(facts.filter("block_number IN (20000, 40000)"), 0)
    late_df = facts.union(facts).filter("block_number != 20000")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_text", raise_storage_error)
        book.merge(late_df, 1)
    assert get_block_numbers(book, facts) == ["20000", "40000"]
    book.merge(late_df, 1)
    assert get_block_numbers(book, facts) == ["0", "20000"]
    assert book.facts.read().count() == 40_000


def test_building_messages_for_many_contracts_avoids_full_shuffle(spark, facts, folder):
    book = AddressBook(folder)
    book.merge(facts, 0)
    contracts_df = facts.filter("block_number < 1100").selectExpr(
        "address", "'0x55' bytecode"
    )
    with settings(spark, NO_BROADCAST):
        messages_df = book.messages_with_code(contracts_df)
        assert (
            measure_shuffle_bytes(messages_df)
            < measure_shuffle_bytes(book.facts.read()) / 5
        )
    actual_df = messages_df.select("address", "bytecode", size("tx"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        contracts_df.withColumn("entries", lit(3))
    )


def test_bulk_lookup_avoids_full_shuffle_of_address_book_and_index(
    spark, facts, folder
):
    book = AddressBook(folder / "book")
    index = KeyedTable(folder / "index", facts.schema, ["address"], ["block_number"])
    for table in (book, index):
        table.merge(facts, 0)
    lookup_keys_df = facts.filter("block_number < 1100").select("address")
    full_shuffle_bytes = measure_shuffle_bytes(facts.repartition("address"))
    with settings(spark, NO_BROADCAST):
        for result_df in (
            book.messages(lookup_keys_df),
            index.read(wanted=lookup_keys_df),
        ):
            assert measure_shuffle_bytes(result_df) < full_shuffle_bytes / 8
            assert collect_sorted_tuples(
                result_df.select("address")
            ) == collect_sorted_tuples(lookup_keys_df)


@pytest.mark.parametrize("partitions", ["2", "200"])
def test_message_partition_count_depends_on_address_book_size(
    spark, facts, folder, monkeypatch, partitions
):
    book = AddressBook(folder)
    book.merge(facts, 0)
    contracts_df = facts.filter("block_number < 15000").selectExpr(
        "address", "hash bytecode"
    )
    baseline_df = book.messages_with_code(contracts_df).drop("timestamp")
    baseline_shuffle_bytes = measure_shuffle_bytes(baseline_df)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(WideLog, "_TASK_BYTES", folder.size() // num_tasks)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        messages_df = book.messages_with_code(contracts_df).drop("timestamp")
        assert measure_shuffle_bytes(messages_df) < 1.5 * baseline_shuffle_bytes
        assert messages_df.rdd.getNumPartitions() in (num_tasks - 1, num_tasks)
        assert collect_sorted_tuples(messages_df) == collect_sorted_tuples(baseline_df)


def test_listing_hashes_prunes_input_data_column(spark, tmp_path):
    transactions = [
        make_transaction(block, 0, to_address=address(1), input_data="0x60")
        for block in (2, 1, 2)
    ]
    result_df = stream_address_store(
        spark, write_tables(tmp_path, chain_transactions=transactions)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "input_data" not in get_final_plan(result_df)
    assert collect_sorted_tuples(result_df) == [
        (address(1), ["1.0", "2.0"], [], 2, "0")
    ]


def test_leading_rows_limits_heavily_duplicated_input(spark):
    df = spark.range(1_000).selectExpr("id < 998 key", "id % 2 place")
    result_df = leading_rows(df, None, ["key"], ["place"], 3, bound_copies=True)
    assert collect_sorted_tuples(result_df) == [
        (False, 0),
        (False, 1),
        (True, 0),
        (True, 1),
    ]


def test_packed_repartition_is_lossless(spark):
    # Deliberately malformed inputs, including invalid UTF-8.
    texts = [None, b"", b"0x", b"0x0", b"0x00ff", b"0x00FF", b"0X00"]
    texts += [b"0x0\n", b"\x01ab", b"0x\xff\xfe"]
    raw_df = spark.createDataFrame(list(enumerate(texts)), "key int, text binary")
    repartitioned_df = repartition_packed(
        raw_df.withColumn("text", col("text").cast("string")), "key"
    )
    assert collect_sorted_tuples(
        repartitioned_df.withColumn("text", col("text").cast("binary"))
    ) == collect_sorted_tuples(raw_df)


def test_packed_repartition_reduces_shuffle_bytes_for_hex_strings(facts):
    packed_df = repartition_packed(facts, "block_number")
    baseline_df = facts.repartition("block_number")
    assert measure_shuffle_bytes(packed_df) < 0.7 * measure_shuffle_bytes(baseline_df)


def test_packed_max_matches_builtin_max(spark):
    # Deliberately include malformed strings that sort before, between and after valid hex strings.
    texts = [
        None,
        "",
        "0x",
        "0x0",
        "0x00",
        "0x00ff",
        "0x0a",
        "0x0A",
        "0x7f",
        "0x80",
        "0xf",
        "55",
    ]
    rows = [(n, text) for n, pair in enumerate(product(texts, texts)) for text in pair]
    df = spark.createDataFrame(rows, "key int, text string")
    expected_df = df.groupBy("key").agg(count("*"), F.max("text"))
    assert collect_sorted_tuples(
        aggregate_max_packed(df, ["key"], "text", count("*"))
    ) == collect_sorted_tuples(expected_df)


def test_packed_max_reduces_shuffle_bytes_for_bytecode(spark):
    hex_chunks = transform(
        sequence(lit(1), lit(20)), lambda n: md5(concat_ws(".", "id", n))
    )
    bytecode = concat(lit("0x"), array_join(hex_chunks, ""))
    df = spark.range(2_000).select(expr("id % 1900 key"), bytecode.alias("code"))
    baseline_df = df.groupBy("key").agg(F.max("code"))
    assert measure_shuffle_bytes(
        aggregate_max_packed(df, ["key"], "code")
    ) < 0.6 * measure_shuffle_bytes(baseline_df)
