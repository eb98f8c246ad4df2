"""Check query plans for excess reads and repeated costly expressions, which small results hide."""

import re

import pytest

from chainsift.domain.chain import extract_successful_transactions
from chainsift.domain.enrichment import build_messages
from chainsift.domain.messages import extract_record_features
from chainsift.jobs.publishing import newest_creations
from chainsift.plans.clusters import centre_outliers
from chainsift.plans.requests import result_lookup
from chainsift.sources.tables import Source, Tables
from tests.support import get_final_plan, settings


@pytest.fixture
def tables(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Tables(spark, sample_data)


def find_table_scans(df, table_name: str) -> list[str]:
    return re.findall(
        rf"FileScan parquet .*/{table_name}\.parquet.*", get_final_plan(df)
    )


def test_extract_pushes_down_filters_and_prunes_input_data_column(tables):
    (scan,) = find_table_scans(
        extract_successful_transactions(tables["chain_transactions"]),
        "chain_transactions",
    )
    assert (
        "GreaterThanOrEqual(block_timestamp," in scan
        and "EqualTo(receipt_status,1)" in scan
    )
    assert "input_data" not in scan


def test_sources_for_other_chains_are_pruned(spark, tables):
    (base_source,) = tables.sources("chain_transactions")
    sources = [Source(base_source.path, chain_id=chain) for chain in ("0x1", "0x38")]
    transactions_df = Tables(spark, sources={"chain_transactions": sources})[
        "chain_transactions"
    ]
    assert (
        len(
            find_table_scans(
                extract_successful_transactions(transactions_df, ["0x1"]),
                "chain_transactions",
            )
        )
        == 1
    )


def test_build_messages_scans_only_recent_blocks_for_new_contracts(tables):
    creations_df = newest_creations(tables, contracts=5)
    (scan,) = find_table_scans(
        build_messages(creations_df, tables), "chain_transactions"
    )
    min_block = int(re.search(r"GreaterThanOrEqual\(block_number,(\d+)\)", scan)[1])
    transactions_df = tables["chain_transactions"].filter("chain_id = '0x38'")
    assert (
        transactions_df.filter(f"block_number >= {min_block}").count()
        < transactions_df.count() / 5
    )


def test_result_lookup_prunes_tx_list_column(spark, tables):
    (scan,) = find_table_scans(result_lookup(spark, tables), "prediction_log")
    assert "tx_list" not in scan


def test_payload_and_bytecode_are_each_decoded_once(tables):
    plan = get_final_plan(extract_record_features(tables["contract_messages"]))
    assert [plan.count(step) for step in ("isValid", "unhex(", "ArrowEvalPython")] == [
        1,
        1,
        1,
    ]
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_ranking_applies_group_limit_before_first_shuffle(spark, tables):
    map_side_plan = get_final_plan(centre_outliers(spark, tables)).rpartition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in map_side_plan
