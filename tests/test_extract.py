import json
from pathlib import Path

import pytest

from chainsift.defaults import CUTOFF
from chainsift.domain.wallets import active_multichain_wallets, active_wallets
from chainsift.jobs.extract import Extract
from chainsift.plans import extract_sql
from chainsift.plans.extract import extract_all
from chainsift.sources.formats import PARQUET
from chainsift.sources.tables import Source, Tables
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables


def read_first_line(folder: Path) -> str:
    return next(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


def test_rerun_after_partial_failure_creates_no_duplicates(
    spark, sample_data, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("source is down")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Extract, "token_transfers", raise_connection_error)
        extract_all(spark, sample_data, str(tmp_path))
    counts_df = extract_all(spark, sample_data, str(tmp_path))
    assert_same_rows(counts_df, run_sql(extract_sql.EXTRACT_ALL, sample_data))


def test_output_is_partitioned_by_chain(spark, sample_data, tmp_path):
    extract_all(spark, sample_data, str(tmp_path))
    for name in ("chain_transactions", "lending_events", "tokens", "token_transfers"):
        partitions = sorted(
            path.name for path in (tmp_path / name / "v1").glob("chain_id=*")
        )
        assert partitions == ["chain_id=0x1", "chain_id=0x38", "chain_id=0x89"]
    assert read_first_line(tmp_path / "token_transfers/v1/chain_id=0x1") == (
        "transaction_hash,log_index,block_number,contract_address,from_address,to_address,amount"
    )
    transaction = json.loads(
        read_first_line(tmp_path / "chain_transactions/v1/chain_id=0x1")
    )
    assert "hash" in transaction and "input_data" not in transaction
    assert list(json.loads(read_first_line(tmp_path / "wallet_addresses/v1"))) == [
        "address"
    ]


@pytest.mark.parametrize(
    ("name", "active", "fields"),
    [
        ("wallets", active_wallets, 23),
        ("multichain_wallets", active_multichain_wallets, 24),
    ],
)
def test_wallet_exports_preserve_map_columns(
    spark, sample_data, folder, name, active, fields
):
    tables = Tables(spark, sample_data)
    output_df = getattr(Extract(tables, folder), name)()
    assert len(output_df.columns) == fields
    assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
        active(tables[name]).drop("last_updated_at")
    )


def test_chains_cutoff_and_format_are_configurable(spark, folder, tmp_path):
    wallet = {
        "address": "0xAB",
        "chain_id": "0xa",
        "balance_change_logs": {},
        "daily_all_transactions": {"100": 1},
    }
    base_tx = {"from_address": "0xaB", "receipt_status": 1}
    transactions = [
        base_tx | {"hash": "kept", "chain_id": "0xa", "block_timestamp": 100},
        base_tx | {"hash": "early", "chain_id": "0xa", "block_timestamp": 99},
        base_tx | {"hash": "elsewhere", "chain_id": "0x1", "block_timestamp": CUTOFF},
    ]
    data_dir = write_tables(
        tmp_path / "data", wallets=[wallet], chain_transactions=transactions
    )
    job = Extract(Tables(spark, data_dir), folder, ["0xa"], 100, PARQUET)
    job.chain_transactions(job.wallet_addresses())
    output_df = spark.read.parquet(f"{folder.path}/chain_transactions/v1")
    assert collect_sorted_tuples(output_df.select("hash", "from_address")) == [
        ("kept", "0xaB")
    ]


def test_exports_fields_present_in_only_some_sources_or_records(
    spark, folder, tmp_path
):
    def write_json_source(name: str, chain: str | None, *records: dict) -> Source:
        (tmp_path / name).write_text("\n".join(map(json.dumps, records)))
        return Source(str(tmp_path / name), "json", chain_id=chain)

    contract = {"chain_id": "0x1", "address": "a"}
    transfer = {"contract_address": "A"}
    sources = {
        "smart_contracts": [
            write_json_source("c", None, contract, contract | {"audit": {"by": ["x"]}})
        ],
        "tokens": [write_json_source("t", "0x38", {"address": "a", "holders": 7})],
        "token_transfers": [
            write_json_source("first", "0x1", transfer),
            write_json_source("second", "0x89", transfer | {"route": [1, 2]}),
        ],
    }
    outputs = Extract(Tables(spark, sources=sources), folder).whole_records()
    assert collect_sorted_tuples(outputs["smart_contracts"].select("audit.by")) == [
        (["x"],),
        (None,),
    ]
    assert collect_sorted_tuples(outputs["tokens"].select("holders")) == [(7,)]
    routes = collect_sorted_tuples(
        outputs["token_transfers"].select("chain_id", "route")
    )
    assert routes == [("0x1", None), ("0x89", "[1,2]")]
    output_dir = Path(folder.path) / "token_transfers/v1"
    assert read_first_line(output_dir / "chain_id=0x1") + ",route" == read_first_line(
        output_dir / "chain_id=0x89"
    )
