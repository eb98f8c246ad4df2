"""Generate small source tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text. Values are sampled from short
lists to produce frequent key collisions, timestamp ties and boundary values.
"""

import json
import random

from chainsift.defaults import CUTOFF
from tests.support import address, at

CHAINS = ["0x38"] * 6 + ["0x1", "0x89", "56"]
SECONDS = [
    -86_401,
    -1,
    0,
    1,
    59,
    60,
    61,
    599,
    600,
    3_599,
    3_600,
    7_200,
    86_399,
    86_400,
    200_000,
]
AMOUNTS = ["1", "1", "7", "007", "5" * 20, "9" * 30]
AMOUNTS += ["1" * 31, "0", "000", "", "-4", " 5", "6\n", None]
NUMBERS = [0.0, 1.5, -2.25, 1e-7, 12_345.125, None]
NAMES = [
    "plain",
    "",
    " padded ",
    'a "quoted", name',
    "two\r\nlines\n",
    "Ünï \u2028 😀",
    "\\N",
    None,
]
TIME_KEYS = [str(CUTOFF + offset) for offset in (-86_400, -1, 0, 86_400)]
TIME_KEYS += [
    f"0{CUTOFF}",
    "999999999",
    "9" * 18,
    "9" * 19,
    "total",
    "",
    f" {CUTOFF}",
    "-5",
    "１２",
]
CODES = ["0x", "", "0x0", "0x6", "0x556", "0x5506", "5550", "0x5550", "0xF3f3", "f3F3"]
CODES += ["0x60556055", "0x60aa61aa", "0x" + "5650" * 9, "0x" + "528b9190" * 5]
CODES += ["0XF3", "0xzz", "0x55\n", " 0x55", "0x0x55", "0x5５", None]
EVENT_TYPES = ["DEPOSIT", "Withdraw", "borrow", "REPAY", "liquidate", " REPAY", None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"12",
    b'"text"',
    b"ping",
    b'{"address": "0x1", "bytecode": "0x',
    b'[{"address": "0x1", "bytecode": "0x"}]',
    b'{"address": "0x1", "bytecode": "0x"} tail',
    b'{"address": "0x1", "bytecode": "0x"}{}',
    b'{"address": "\xff", "bytecode": "0x"}',
    b"{'address': '0x1', 'bytecode': '0x'}",
]
TIMESTAMP_STRINGS = [
    "2023-10-10 00:00:00",
    "2023-10-10 00:00:59.999999",
    "2023-10-10 01:00:00.5",
    "2023-02-30 00:00:00",
    "2023-10-10 24:00:00",
    "2023-10-10T00:00:00",
    "2023-10-10 00:00:00.1234567",
    "unknown",
    5,
    None,
]


class _RandomDataGenerator(random.Random):
    def address(self):
        if self.random() < 0.12:
            return self.choice(
                [None, None, "", "free text", f" {address(1)}", f"{address(1)}\n"]
            )
        return self.spelling(address(self.choice([1, 1, 1, 1, 1, *range(24)])))

    def spelling(self, text):
        return self.choice([text, text, text, "0x" + text[2:].upper(), text.upper()])

    def instant(self):
        return at(self.choice(SECONDS) + self.choice([0, 0, 0.000001, 0.5]))

    def mapping(self, keys, value_factory):
        if self.random() < 0.15:
            return None
        return {
            key: value_factory()
            for key in self.sample(keys, self.randrange(min(len(keys), 5)))
        }

    def counts(self):
        return self.mapping(TIME_KEYS, lambda: self.choice([0, 0, 1, -1, 3, None]))

    def amounts(self):
        return self.mapping(TIME_KEYS, lambda: self.choice(NUMBERS))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows


def _generate_call(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "hash": f"0x{index:04x}",
        "block_number": rng.randrange(8, 14),
        "transaction_index": rng.randrange(3),
        "block_timestamp": CUTOFF + rng.choice(SECONDS),
        "from_address": rng.address(),
        "to_address": rng.address(),
        "value_wei": rng.choice(AMOUNTS),
        "input_data": rng.choice(["0x", "0x60", "0x6080", "", "0X", None]),
    }


def _generate_transaction(rng: _RandomDataGenerator, index: int, chain: str) -> dict:
    row = _generate_call(rng, index) | {
        "chain_id": chain,
        "gas": rng.choice([21_000, None]),
        "gas_price": rng.choice(["3", "9" * 18, "1" * 19, "", None]),
        "receipt_status": rng.choice([1, 1, 1, 1, 0, None]),
        "receipt_gas_used": rng.choice([21_000, 2**40, None]),
    }
    if rng.random() < 0.55:
        contract_address = rng.choice([rng.address(), address(100 + index)])
        row |= {"to_address": None, "receipt_contract_address": contract_address}
    return row


def _generate_wallet(rng: _RandomDataGenerator, index: int) -> dict:
    chains = ["0x1", "0x38", "0x89", "0xa", "0X1"]
    return {
        "wallet_id": f"w{index}",
        "address": rng.address(),
        "chain_id": rng.choice([*CHAINS, None]),
        "balance_in_usd": rng.choice([*NUMBERS, float("inf"), float("nan")]),
        "balance_change_logs": rng.amounts(),
        "daily_all_transactions": rng.counts(),
        "daily_number_of_transactions": rng.counts(),
        "daily_transaction_amounts": rng.amounts(),
        "token_change_logs": rng.mapping(NAMES[:-1], rng.amounts),
        "daily_number_of_transactions_in_each_chain": rng.mapping(chains, rng.counts),
        "frequency_of_dapp_transactions_in_each_chain": rng.mapping(chains, rng.counts),
    }


def _generate_entries(rng: _RandomDataGenerator):
    def generate_entry():
        fields = {
            "blockNumber": rng.choice(["9", 10, "pending", "9" * 19, None]),
            "timeStamp": rng.choice([*TIME_KEYS, CUTOFF, None]),
            "hash": rng.choice(["0xa", "0xA", "0xb", "", None]),
            "from": rng.address(),
            "to": rng.address(),
            "value": rng.choice(AMOUNTS),
            "input": "0x",
            "gas": {"unknown": [1]},
        }
        return dict(rng.sample(list(fields.items()), rng.randrange(5, 9)))

    if rng.random() < 0.45:
        return rng.choice(
            [
                [],
                [],
                None,
                "busy",
                7,
                generate_entry(),
                [generate_entry(), 1],
                [[generate_entry()], generate_entry()],
            ]
        )
    return [
        rng.choice([generate_entry(), generate_entry(), generate_entry(), None])
        for _ in range(rng.randrange(1, 4))
    ]


def _generate_payload(rng: _RandomDataGenerator) -> bytes:
    fields = {
        "address": rng.choice([rng.address()] * 9 + [12345]),
        "bytecode": rng.choice([*CODES, 5550]),
        "timestamp": rng.choice(TIMESTAMP_STRINGS),
        "tx": _generate_entries(rng),
        "itx": _generate_entries(rng),
        "supply": rng.choice([0, "12", "é", None]),
        "Address": "an unknown key",
    }
    sampled_fields = rng.sample(list(fields.items()), rng.choice([6, 7, 7]))
    return json.dumps(dict(sampled_fields), ensure_ascii=False).encode()


def saved_models() -> list[dict]:
    """Return models with out-of-order versions, a zero standard deviation and tied centroids."""

    def build_model(version, seconds, centre_0, centre_1):
        return {
            "model_version": version,
            "saved_at": at(seconds),
            "feature_std": [1.0, 2.0, 1.0, 0.0, 1.0, 1.0, 0.5, 1.0, 1.0, 2.0],
            "centre_0": [float(value) for value in (centre_0 + [0] * 10)[:10]],
            "centre_1": [float(value) for value in (centre_1 + [0] * 10)[:10]],
        }

    return [
        build_model(7, 60, [1, 1], [1, 1]),
        build_model(9, 86_400, [0], [2, 1]),
        build_model(2, 0, [2], [0]),
        build_model(5, 7_200, [0, 4], [0]),
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    transactions = [
        _generate_transaction(rng, index, chain)
        for index in range(330)
        for chain in sorted(set(rng.sample(CHAINS, 2)))
    ]
    internal_transactions = [
        _generate_call(rng, index // 3)
        | {"trace_index": index % 3, "is_error": rng.choice([False, False, True, None])}
        for index in range(60)
    ]
    transfers = [
        {
            "transaction_hash": f"0x{index // 2:x}",
            "log_index": index % 2,
            "chain_id": rng.choice(CHAINS),
            "block_number": index,
            "contract_address": rng.address() or "",
            "from_address": rng.address(),
            "to_address": rng.choice([rng.address(), rng.address(), rng.choice(NAMES)]),
            "amount": rng.choice(NUMBERS),
        }
        for index in range(120)
    ]
    lending_events = [
        {
            "transaction_hash": f"0x{index // 2:x}",
            "log_index": index % 2,
            "chain_id": rng.choice([*CHAINS, "0xa"]),
            "block_timestamp": rng.choice(
                [None, *(CUTOFF + seconds for seconds in SECONDS)]
            ),
            "event_type": rng.choice(EVENT_TYPES),
            "reserve": rng.choice([rng.spelling(address(1)), "", None]),
            "wallet": rng.address(),
            "amount": rng.choice(NUMBERS),
        }
        for index in range(120)
    ]
    token_keys = {(rng.address() or "", rng.choice(CHAINS)) for _ in range(40)}
    tokens = [
        {
            "address": token_address,
            "chain_id": chain,
            "token_name": rng.choice(NAMES),
            "symbol": rng.choice(NAMES),
            "total_supply": rng.choice([*AMOUNTS, "8" * 78]),
        }
        for token_address, chain in sorted(token_keys)
    ]
    contracts = [
        {
            "contract_id": f"c{index}",
            "address": rng.address() if index < 30 else address(100 + index),
            "chain_id": rng.choice([*CHAINS, None]),
            "contract_name": rng.choice(NAMES),
            "tags": rng.choice([None, [], rng.sample(NAMES, 3)]),
            "bytecode": rng.choice(CODES),
            "is_malicious": rng.choice([True, False, False, None, None]),
        }
        for index in range(260)
    ]
    payloads = MALFORMED_PAYLOADS + [_generate_payload(rng) for _ in range(170)]
    rng.shuffle(payloads)
    records = [
        {"record_offset": index * 3, "arrived_at": rng.instant(), "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": rng.instant(),
            "endpoint": rng.choice(["predict", "result"]),
            "address": rng.address(),
        }
        for request_id in rng.sample(range(1_000), 300)
    ]
    prediction_log = [
        {
            "log_id": index * 700_001,
            "batch_id": index // 5,
            "scored_at": rng.instant(),
            "address": rng.address(),
            "supply": rng.choice([*AMOUNTS, "8" * 78]),
            "tx_list": rng.choice(
                [None, [], *[rng.choices([*TIME_KEYS, None], k=6)] * 3]
            ),
            "prediction": rng.choice(["0", "0", "0", "1", "1", "2", "00", None]),
            "num_transactions": rng.choice([0, 1, 4, 2**31 - 1, None]),
            "num_internal_transactions": rng.choice([0, 2, None]),
        }
        for index in range(50)
    ]
    return {
        "chain_transactions": rng.with_copies(transactions),
        "internal_transactions": rng.with_copies(internal_transactions),
        "token_transfers": transfers,
        "lending_events": rng.with_copies(lending_events),
        "tokens": rng.with_copies(tokens),
        "smart_contracts": contracts,
        "wallets": [_generate_wallet(rng, index) for index in range(70)],
        "multichain_wallets": [_generate_wallet(rng, index) for index in range(70)],
        "contract_messages": rng.sample(records, len(records)),
        "score_requests": requests,
        "prediction_log": rng.with_copies(prediction_log),
        "saved_models": saved_models(),
    }
