"""Explicit schemas for the source tables and the contract message.

Only the extra fields that the extract passes through are inferred. Schema inference requires a
pass over the data, and turns a document keyed by time or address into a struct with a field per key.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
INTS = ArrayType(INT)
DOUBLES = ArrayType(DOUBLE)

_COUNTS = MapType(STRING, BIGINT)
_AMOUNTS = MapType(STRING, DOUBLE)
_NESTED_COUNTS = MapType(STRING, _COUNTS)
_NESTED_AMOUNTS = MapType(STRING, _AMOUNTS)


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a struct of the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# JSON message schema for the contract topic. All scalar values are serialized as strings.
MESSAGE_ENTRY = build_struct(
    **dict.fromkeys(
        ("blockNumber", "timeStamp", "hash", "from", "to", "value", "input"), STRING
    )
)
MESSAGE = build_struct(
    address=STRING,
    bytecode=STRING,
    timestamp=STRING,
    tx=ArrayType(MESSAGE_ENTRY),
    itx=ArrayType(MESSAGE_ENTRY),
    supply=STRING,
)

RECORD_POSITION = build_struct(record_offset=BIGINT, arrived_at=TIMESTAMP)
TOPIC_RECORD = build_struct(RECORD_POSITION, payload=BINARY)

# The record stored each time a contract is scored.
PREDICTION = build_struct(
    address=STRING,
    supply=STRING,
    tx_list=STRINGS,
    prediction=STRING,
    num_transactions=INT,
    num_internal_transactions=INT,
)

_WALLET_METRICS = build_struct(
    balance_in_usd=DOUBLE,
    deposit_in_usd=DOUBLE,
    borrow_in_usd=DOUBLE,
    total_value_of_liquidation=DOUBLE,
    number_of_liquidation=BIGINT,
    last_updated_at=BIGINT,
    daily_number_of_transactions=_COUNTS,
    frequency_of_dapp_transactions=_COUNTS,
    daily_transaction_amounts=_AMOUNTS,
    balance_change_logs=_AMOUNTS,
    deposit_change_logs=_AMOUNTS,
    borrow_change_logs=_AMOUNTS,
    tokens=_AMOUNTS,
    deposit_tokens=_AMOUNTS,
    borrow_tokens=_AMOUNTS,
    lendings=_AMOUNTS,
    token_change_logs=_NESTED_AMOUNTS,
    deposit_token_change_logs=_NESTED_AMOUNTS,
    borrow_token_change_logs=_NESTED_AMOUNTS,
    liquidation_logs=_NESTED_AMOUNTS,
)

TABLES = {
    "chain_transactions": build_struct(
        hash=STRING,
        chain_id=STRING,
        block_number=BIGINT,
        transaction_index=INT,
        block_timestamp=BIGINT,
        from_address=STRING,
        to_address=STRING,
        value_wei=STRING,
        gas=BIGINT,
        gas_price=STRING,
        input_data=STRING,
        receipt_status=INT,
        receipt_gas_used=BIGINT,
        receipt_contract_address=STRING,
    ),
    "internal_transactions": build_struct(
        hash=STRING,
        trace_index=INT,
        block_number=BIGINT,
        transaction_index=INT,
        block_timestamp=BIGINT,
        from_address=STRING,
        to_address=STRING,
        value_wei=STRING,
        input_data=STRING,
        is_error=BOOLEAN,
    ),
    "token_transfers": build_struct(
        chain_id=STRING,
        transaction_hash=STRING,
        log_index=INT,
        block_number=BIGINT,
        contract_address=STRING,
        from_address=STRING,
        to_address=STRING,
        amount=DOUBLE,
    ),
    "lending_events": build_struct(
        transaction_hash=STRING,
        chain_id=STRING,
        log_index=INT,
        block_number=BIGINT,
        block_timestamp=BIGINT,
        record_type=STRING,
        event_type=STRING,
        contract_address=STRING,
        reserve=STRING,
        wallet=STRING,
        user_address=STRING,
        on_behalf_of=STRING,
        amount=DOUBLE,
    ),
    "tokens": build_struct(
        chain_id=STRING,
        address=STRING,
        token_name=STRING,
        symbol=STRING,
        decimals=INT,
        total_supply=STRING,
    ),
    "smart_contracts": build_struct(
        contract_id=STRING,
        address=STRING,
        chain_id=STRING,
        contract_name=STRING,
        tags=STRINGS,
        is_verified=BOOLEAN,
        bytecode=STRING,
        is_malicious=BOOLEAN,
    ),
    "wallets": build_struct(
        build_struct(
            wallet_id=STRING,
            address=STRING,
            chain_id=STRING,
            daily_all_transactions=_COUNTS,
        ),
        _WALLET_METRICS,
    ),
    "multichain_wallets": build_struct(
        build_struct(wallet_id=STRING, address=STRING),
        _WALLET_METRICS,
        daily_number_of_transactions_in_each_chain=_NESTED_COUNTS,
        daily_transaction_amounts_in_each_chain=_NESTED_AMOUNTS,
        frequency_of_dapp_transactions_in_each_chain=_NESTED_COUNTS,
    ),
    "contract_messages": TOPIC_RECORD,
    "score_requests": build_struct(
        request_id=BIGINT, requested_at=TIMESTAMP, endpoint=STRING, address=STRING
    ),
    "prediction_log": build_struct(
        build_struct(log_id=BIGINT, batch_id=BIGINT, scored_at=TIMESTAMP), PREDICTION
    ),
    "saved_models": build_struct(
        model_version=BIGINT,
        saved_at=TIMESTAMP,
        feature_std=DOUBLES,
        centre_0=DOUBLES,
        centre_1=DOUBLES,
    ),
}

# Internal transactions missed by the initial crawl. They are not included in messages.
TABLES["backfilled_traces"] = build_struct(
    build_struct(trace_id=BIGINT), TABLES["internal_transactions"]
)
