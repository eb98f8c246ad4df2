"""Test reports against small synthetic datasets with hand-computed expected results."""

from datetime import date

from chainsift.defaults import CUTOFF
from chainsift.functions.times import SECONDS_PER_DAY
from chainsift.plans.audit import source_audit
from chainsift.plans.discovery import discovery_latency
from chainsift.plans.lookalikes import code_families
from chainsift.plans.risk import deployer_payouts
from chainsift.plans.traffic import token_holder_balances
from chainsift.plans.wallets import wallet_position_history
from tests.support import (
    address,
    at,
    make_contract_creation,
    make_topic_record,
    make_transaction,
    collect_sorted_tuples,
    write_tables,
)


def test_audit_distinguishes_duplicate_rows_from_duplicate_addresses(spark, tmp_path):
    raw_addresses = [
        address(1),
        "0x" + address(1)[2:].upper(),
        address(2),
        None,
        "",
        "0x12",
    ]
    data = write_tables(
        tmp_path,
        multichain_wallets=[
            {"wallet_id": str(n), "address": a} for n, a in enumerate(raw_addresses)
        ],
        tokens=[{"chain_id": "56", "address": addr} for addr in raw_addresses[:2] * 2],
        chain_transactions=[
            make_transaction(n, 0, from_address=address(1)) for n in (1, 1, 2)
        ],
    )
    assert collect_sorted_tuples(source_audit(spark, data)) == [
        ("chain_transactions", "0x38", 3, 1, None, 0, 0),
        ("multichain_wallets", "all", 6, 0, 1, 2, 1),
        ("tokens", "56", 4, 2, 1, 0, 0),
    ]


def test_latency_includes_contracts_scored_before_first_topic_record(spark, tmp_path):
    creations = [
        make_contract_creation(n, 0, n) | {"block_timestamp": CUTOFF + 100 * n}
        for n in (1, 2, 3)
    ]
    data = write_tables(
        tmp_path,
        chain_transactions=creations,
        prediction_log=[
            {"log_id": 1, "address": address(1).upper(), "scored_at": at(130)}
        ],
        contract_messages=[
            make_topic_record(n, 6 * SECONDS_PER_DAY, address=address(n))
            for n in (1, 2)
        ],
    )
    topic_latency = 6 * SECONDS_PER_DAY - 200
    expected = date(2023, 10, 10), 3, 2, topic_latency, (30 + topic_latency) / 2
    assert collect_sorted_tuples(discovery_latency(spark, data)) == [expected]


def test_code_families_ignore_owner_and_metadata_differences(spark, tmp_path):
    def make_bytecode(owner: str, source_hash: str, body: str = "55") -> str:
        return f"0x73{owner * 20}{body}fe" + f"a164697066735822{source_hash * 34}002a"

    bytecodes = {
        "known": make_bytecode("11", "5b"),
        "again": make_bytecode("22", "01"),
        "unsigned": f"0x73{'33' * 20}55fe0102",
        "other": make_bytecode("11", "5b", body="50"),
        "goes on": f"0x73{'11' * 20}55fe5b00",
    }
    contracts = [
        {"contract_id": name, "bytecode": code} for name, code in bytecodes.items()
    ]
    contracts[0]["is_malicious"] = True
    families_df = code_families(
        spark, write_tables(tmp_path, smart_contracts=contracts)
    )
    assert collect_sorted_tuples(
        families_df.select("contract_id", "contracts", "variants", "malicious")
    ) == [(name, 3, 3, 1) for name in ("again", "known", "unsigned")]


def test_payouts_include_backfilled_traces_and_exclude_deployer_deposits(
    spark, tmp_path
):
    def make_payment(
        block: int, sender: int, receiver: int, wei: int, **fields
    ) -> dict:
        addresses = {"from_address": address(sender), "to_address": address(receiver)}
        return make_transaction(
            block, 0, value_wei=str(wei), trace_index=0, **addresses, **fields
        )

    deposits = [
        make_payment(2, 5, 1, 60, receipt_status=1),
        make_payment(3, 6, 1, 40, receipt_status=1),
    ]
    excluded = [
        make_payment(4, 9, 1, 500, receipt_status=1),
        make_payment(5, 6, 1, 7, receipt_status=0),
    ]
    creation = make_contract_creation(1, 0, 1) | {"from_address": address(9)}
    data = write_tables(
        tmp_path,
        chain_transactions=[creation, *deposits * 2, *excluded],
        internal_transactions=[make_payment(6, 1, 9, 30, is_error=False)],
        backfilled_traces=[
            make_payment(n, 1, 9, 45, is_error=n == 8) for n in (7, 7, 8)
        ],
        prediction_log=[{"log_id": 1, "address": address(1), "prediction": "0"}],
    )
    expected = address(1), address(9), 100, 75, 0.75, "RISKY"
    assert collect_sorted_tuples(deployer_payouts(spark, data)) == [expected]


def test_holder_shares_use_only_positive_balances(spark, tmp_path):
    transfers = [
        (None, "a", 8),
        ("A", "b", 2),
        ("c", "b", 2),
        ("b", "B", 9),
        ("a", "b", float("nan")),
    ]
    fields = ("from_address", "to_address", "amount")
    token = {"chain_id": "0x1"}
    data = write_tables(
        tmp_path,
        smart_contracts=[{"chain_id": "0x89", "address": "T"}],
        token_transfers=[
            token | dict(zip(fields, transfer), contract_address="t")
            for transfer in transfers
        ],
    )
    balances_df = token_holder_balances(spark, data).select(
        "holder", "balance", "holder_share"
    )
    assert collect_sorted_tuples(balances_df) == [
        ("a", 6, 0.6),
        ("b", 4, 0.4),
        ("c", -2, 0),
    ]


def test_position_history_forward_fills_each_change_log(spark, tmp_path):
    wallet = {
        "wallet_id": "w",
        "chain_id": "0x1",
        "daily_all_transactions": {str(CUTOFF): 1},
        "balance_change_logs": {
            "30": 3.0,
            "10": 1.0,
            "010": 9.0,
            "total": 9.0,
            "40": None,
        },
        "borrow_change_logs": {"20": 2.0},
    }
    history_df = wallet_position_history(
        spark, write_tables(tmp_path, wallets=[wallet])
    )
    assert collect_sorted_tuples(
        history_df.drop("wallet_id", "address", "chain_id")
    ) == [
        (10, 20, 1.0, None, None),
        (20, 30, 1.0, None, 2.0),
        (30, None, 3.0, None, 2.0),
    ]
