"""Common table expressions shared by the reference SQL queries.

Constants and rules are deliberately redefined, so that a bug in the library isn't reproduced here.
"""

IS_LISTED_CHAIN = "chain_id IN ('0x1', '0x38', '0x89')"
IS_SINCE_CUTOFF = "block_timestamp >= 1696896000"
IS_VALID_CODE = "regexp_full_match(bytecode, '(0x)?[0-9a-fA-F]*')"
IS_VALID_ADDRESS = "regexp_full_match(address, '0x[0-9a-fA-F]{40}')"
HAS_POSITIVE_VALUE = "regexp_full_match(value_wei, '0*[1-9][0-9]*')"
WEI_OR_ZERO = (
    "IF(regexp_full_match(value_wei, '[0-9]{1,30}'), TRY_CAST(value_wei AS HUGEINT), 0)"
)
VERDICT_EXPR = (
    "CASE prediction WHEN '0' THEN 'RISKY' WHEN '1' THEN 'SAFE' ELSE 'UNKNOWN' END"
)
IS_CREATION = (
    "to_address IS NULL AND input_data <> '0x' AND receipt_contract_address IS NOT NULL"
)


def number(expr: str, max_digits: int = 18) -> str:
    return f"IF(regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}'), TRY_CAST({expr} AS BIGINT), NULL)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def epoch_to_date(seconds: str) -> str:
    return f"make_timestamp({seconds} * 1000000)::DATE"


ACTIVE_WALLETS_CTE = f"""
dated_wallets AS (
    SELECT *, list_max([{number("k")} FOR k IN map_keys(daily_all_transactions)]) AS last_active
    FROM wallets),
active_wallets AS (
    FROM dated_wallets
    WHERE {IS_LISTED_CHAIN} AND balance_change_logs IS NOT NULL AND last_active >= 1696896000),
active AS (SELECT DISTINCT lower(address) AS address FROM active_wallets WHERE address IS NOT NULL)
"""

EXTRACTED_TRANSACTIONS_CTE = f"""
{ACTIVE_WALLETS_CTE},
extracted AS (
    SELECT chain_id, hash, block_number, block_timestamp, from_address, to_address, value_wei, gas,
           gas_price, receipt_gas_used
    FROM chain_transactions
    WHERE {IS_LISTED_CHAIN} AND receipt_status = 1 AND {IS_SINCE_CUTOFF}
      AND lower(from_address) IN (FROM active))
"""

REGISTERED_CTE = f"""
registered AS (
    SELECT DISTINCT lower(address) AS address
    FROM smart_contracts WHERE {IS_LISTED_CHAIN} AND address IS NOT NULL)
"""

CHAIN_CTE = f"""
tx AS (
    SELECT DISTINCT *, lower(from_address) AS sender, lower(to_address) AS receiver
    FROM chain_transactions WHERE chain_id = '0x38'),
itx AS (
    SELECT DISTINCT *, lower(from_address) AS sender, lower(to_address) AS receiver
    FROM internal_transactions),
creations AS (SELECT *, lower(receipt_contract_address) AS address FROM tx WHERE {IS_CREATION}),
payments AS (
    FROM (SELECT sender, receiver, value_wei FROM tx WHERE receipt_status = 1
          UNION ALL SELECT sender, receiver, value_wei FROM itx WHERE NOT is_error)
    WHERE sender IS NOT NULL AND receiver IS NOT NULL AND {HAS_POSITIVE_VALUE})
"""

# Must follow CHAIN_CTE and a ``wanted`` table of distinct lowercase addresses.
ENRICHED_CTE = """
entries AS (
    SELECT *, row_number() OVER (
               PARTITION BY address, list_name
               ORDER BY block_number, transaction_index, hash, trace_index)::INT AS list_position,
           {'blockNumber': block_number::VARCHAR, 'timeStamp': block_timestamp::VARCHAR,
            'hash': hash, 'from': from_address, 'to': to_address, 'value': value_wei,
            'input': input_data} AS entry
    FROM wanted
    JOIN (SELECT *, 'tx' AS list_name FROM tx
          UNION ALL BY NAME SELECT *, 'itx' AS list_name FROM itx) ON address IN (sender, receiver)
    QUALIFY list_position <= 10000),
enriched AS (
    SELECT w.address,
           coalesce((SELECT max(bytecode) FROM smart_contracts c
                     WHERE chain_id = '0x38' AND lower(c.address) = w.address), '0x') AS bytecode,
           coalesce((SELECT max(total_supply) FROM tokens t
                     WHERE chain_id = '0x38' AND lower(t.address) = w.address), '0') AS supply,
           coalesce((SELECT list(entry ORDER BY list_position) FROM entries e
                     WHERE list_name = 'tx' AND e.address = w.address), []) AS tx,
           coalesce((SELECT list(entry ORDER BY list_position) FROM entries e
                     WHERE list_name = 'itx' AND e.address = w.address), []) AS itx
    FROM wanted w)
"""

PREDICTION_LOG_CTE = f"""
log AS (
    SELECT DISTINCT * REPLACE (lower(address) AS address), {VERDICT_EXPR} AS verdict
    FROM prediction_log WHERE address IS NOT NULL),
latest AS (FROM log QUALIFY log_id = max(log_id) OVER (PARTITION BY address)),
risky AS (SELECT address FROM latest WHERE verdict = 'RISKY')
"""


def _parse_entry_list(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') = 'ARRAY'
        AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.{name}[*]'))
        THEN from_json(doc -> '$.{name}', '[{{"blockNumber": "VARCHAR", "timeStamp": "VARCHAR",
            "hash": "VARCHAR", "from": "VARCHAR", "to": "VARCHAR", "value": "VARCHAR",
            "input": "VARCHAR"}}]') END AS {name}"""


MESSAGES_CTE = f"""
documents AS MATERIALIZED (
    SELECT record_offset, arrived_at, TRY_CAST(TRY(decode(payload)) AS JSON) AS doc
    FROM contract_messages),
messages AS (
    SELECT record_offset, arrived_at, doc ->> '$.address' AS address,
           doc ->> '$.bytecode' AS bytecode, doc ->> '$.timestamp' AS "timestamp",
           {_parse_entry_list("tx")}, {_parse_entry_list("itx")}, doc ->> '$.supply' AS supply
    FROM documents WHERE json_type(doc) = 'OBJECT'),
usable AS (FROM messages WHERE address <> '' AND {IS_VALID_CODE})
"""

LIST_LENGTHS = """coalesce(len(tx), 0)::INT AS num_transactions,
    coalesce(len(itx), 0)::INT AS num_internal_transactions"""

TIME_LIST = "[e.timeStamp FOR e IN coalesce(tx, []) || coalesce(itx, [])] AS tx_list"

# The names and byte values of the model's opcodes, in feature order.
OPCODE_NAMES = "SSTORE POP MSTORE SWAP1 STOP DUP9 RETURN SWAP2 DUP12 JUMP".split()
OPCODE_BYTES = [0x55, 0x50, 0x52, 0x90, 0x00, 0x88, 0xF3, 0x91, 0x8B, 0x56]

UNNEST_OPCODES = f"unnest({OPCODE_NAMES}) AS opcode"


def build_features_cte(table: str) -> str:
    counts = ", ".join(
        f"len([b FOR b IN bytes IF b = {value}])" for value in OPCODE_BYTES
    )
    return f"""
decoded AS (
    SELECT *, [TRY_CAST('0x' || pair AS INT)
               FOR pair IN regexp_extract_all(regexp_replace(bytecode, '^0x', ''), '..?')] AS bytes
    FROM {table} WHERE {IS_VALID_CODE}),
features AS (SELECT *, [{counts}]::INT[] AS counts FROM decoded)"""


_PUSH_WITH_DATA = "|".join(
    f"{0x5F + width:x}.{{0,{2 * width}}}" for width in range(1, 33)
)


def parse_instructions(hex_expr: str) -> str:
    """Build SQL that parses hex bytecode into opcodes, normalizing PUSH1-PUSH32 to PUSH1."""
    return f"""[IF(step SIMILAR TO '[67].+', '60', lpad(step, 2, '0'))
        FOR step IN regexp_extract_all({hex_expr}, '{_PUSH_WITH_DATA}|..?')]"""


# Valid bytecode from the contract registry, as hex digits and as disassembled instructions.
BYTECODE_CTE = f"""
codes AS (
    SELECT *, lower(regexp_replace(bytecode, '^0x', '')) AS digits
    FROM smart_contracts WHERE {IS_VALID_CODE}),
disassembled AS (SELECT *, {parse_instructions("digits")} AS instructions FROM codes)
"""

CONTRACT_FEATURES_CTE = build_features_cte("smart_contracts")
MESSAGE_FEATURES_CTE = f"{MESSAGES_CTE}, {build_features_cte('usable')}"

# Must follow either features CTE. Assigns clusters per model; ``newest`` keeps the latest model's.
CLUSTER_ASSIGNMENTS_CTE = """
measured AS (
    SELECT features.* EXCLUDE (bytes, bytecode), model_version, saved_at,
           [IF(feature_std[i] = 0, 0, counts[i] / feature_std[i]) FOR i IN range(1, 11)] AS scaled,
           list_distance(scaled, centre_0) AS to_0, list_distance(scaled, centre_1) AS to_1
    FROM features, saved_models),
assigned AS (SELECT *, (to_1 < to_0)::INT AS cluster, least(to_0, to_1) AS distance FROM measured),
newest AS (FROM assigned WHERE model_version = (SELECT max(model_version) FROM saved_models))
"""
