"""Validate the approximate queries against exact counts."""

import random
from collections import Counter, defaultdict

import pytest

from chainsift.functions.bytecode import OPCODES
from chainsift.plans.features import approx_opcode_quantiles
from chainsift.plans.traffic import approx_contract_callers, approx_hot_addresses
from tests import by_hand
from tests.support import address, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory) -> str:
    """Write a dataset whose cardinality is too high for the sketches to be exact."""
    rng = random.Random(8)
    receivers = [1] * 40_000 + [2] * 1_200 + [3] * 599 + list(range(4, 78_205))
    rng.shuffle(receivers)
    transactions = [
        {
            "chain_id": "0x1",
            "block_timestamp": timestamp,
            "from_address": address(rng.randrange(50_000)),
            "to_address": address(receiver),
        }
        for timestamp, receiver in enumerate(receivers)
    ]
    contracts = [
        {
            "chain_id": "0x1",
            "address": address(n),
            "bytecode": "55" * int(rng.expovariate(0.01)),
        }
        for n in range(30_000)
    ]
    data_dir = tmp_path_factory.mktemp("busy")
    return write_tables(
        data_dir, chain_transactions=transactions, smart_contracts=contracts
    )


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data", "busy_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def group_calls_by_receiver(data_dir: str) -> dict[tuple, list[dict]]:
    calls = defaultdict(list)
    for row in by_hand.table(data_dir, "chain_transactions"):
        if row["to_address"] is not None:
            calls[row["chain_id"], row["to_address"].lower()].append(row)
    return calls


def test_approx_caller_counts_are_within_five_percent(spark, data):
    calls = group_calls_by_receiver(data)
    contracts = by_hand.table(data, "smart_contracts")
    contract_keys = {
        (c["chain_id"], c["address"].lower())
        for c in contracts
        if c["address"] is not None
    }
    estimates = collect_sorted_tuples(approx_contract_callers(spark, data))
    assert [row[:2] for row in estimates] == sorted(contract_keys & calls.keys())
    for chain, contract, last_called_at, estimate in estimates:
        contract_calls = calls[chain, contract]
        callers = {
            row["from_address"].lower()
            for row in contract_calls
            if row["from_address"] is not None
        }
        assert last_called_at == max(row["block_timestamp"] for row in contract_calls)
        assert estimate == pytest.approx(len(callers), rel=0.05)


def test_approx_hot_addresses_finds_all_heavy_hitters_within_tolerance(spark, data):
    call_counts = {
        key: len(rows) for key, rows in group_calls_by_receiver(data).items()
    }
    chain_totals = Counter()
    for (chain, _), call_count in call_counts.items():
        chain_totals[chain] += call_count
    estimates = collect_sorted_tuples(approx_hot_addresses(spark, data))
    hot_keys = {
        key
        for key, call_count in call_counts.items()
        if 100 * call_count >= chain_totals[key[0]]
    }
    assert hot_keys <= {row[:2] for row in estimates}
    for chain, receiver, estimate, chain_rows in estimates:
        assert chain_rows == chain_totals[chain] <= 200 * call_counts[chain, receiver]
        assert estimate == pytest.approx(
            call_counts[chain, receiver], abs=0.005 * chain_rows
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    counts_by_opcode = dict(
        zip(OPCODES, by_hand.build_count_matrix(by_hand.read_valid_contracts(data)).T)
    )
    quantiles = collect_sorted_tuples(approx_opcode_quantiles(spark, data))
    percentiles = [25, 50, 75, 90, 99] if len(counts_by_opcode["POP"]) else []
    assert [row[:2] for row in quantiles] == [
        (name, p) for name in sorted(OPCODES) for p in percentiles
    ]
    for opcode, percentile, num_contracts, estimate in quantiles:
        counts = counts_by_opcode[opcode]
        assert num_contracts == len(counts) and estimate in counts
        assert (counts <= estimate).sum() >= (
            percentile / 100 - 0.005
        ) * num_contracts - 1
        assert (counts < estimate).sum() <= (
            percentile / 100 + 0.005
        ) * num_contracts + 1
