"""Expected results of the message reports, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import (
    CHAIN_CTE,
    LIST_LENGTHS,
    MESSAGES_CTE,
    IS_VALID_CODE,
    number,
)

MESSAGE_TRANSACTIONS = f"""
WITH {MESSAGES_CTE},
lists AS (
    SELECT record_offset, address, 'tx' AS list_name, tx AS entries FROM messages
    UNION ALL SELECT record_offset, address, 'itx', itx FROM messages)
SELECT record_offset, list_name, list_position, nullif(lower(address), '') AS address, e.hash,
       {number("e.blockNumber")} AS block_number, {number("e.timeStamp")} AS block_timestamp,
       nullif(lower(e."from"), '') AS from_address, nullif(lower(e."to"), '') AS to_address,
       e.value AS value_wei
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS e,
             generate_subscripts(entries, 1)::INT AS list_position FROM lists)
"""

MESSAGE_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT r.record_offset, r.arrived_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty_payload'
            WHEN m.record_offset IS NULL THEN 'not_json_object'
            WHEN coalesce(address, '') = '' THEN 'missing_address'
            WHEN bytecode IS NULL THEN 'missing_bytecode'
            WHEN NOT {IS_VALID_CODE} THEN 'bad_bytecode' END AS reason,
       coalesce(octet_length(payload), 0)::INT AS payload_bytes
FROM contract_messages r LEFT JOIN messages m ON r.record_offset = m.record_offset
WHERE reason IS NOT NULL
"""

CONTRACT_ACTIVITY = f"""
WITH {MESSAGES_CTE},
named AS (SELECT * REPLACE (lower(address) AS address) FROM messages WHERE address <> ''),
last AS (
    SELECT address, count(*) OVER contract AS messages, record_offset AS last_offset, {LIST_LENGTHS}
    FROM named WINDOW contract AS (PARTITION BY address)
    QUALIFY record_offset = max(record_offset) OVER contract),
history AS (
    SELECT address, count(DISTINCT e.hash) AS hashes, min({number("e.timeStamp")}) AS first_seen,
           max({number("e.timeStamp")}) AS last_seen
    FROM (SELECT address, unnest(list_concat(tx, itx)) AS e FROM named) GROUP BY address)
SELECT last.*, coalesce(hashes, 0) AS known_hashes, first_seen, last_seen
FROM last LEFT JOIN history USING (address)
"""

THROTTLED_MESSAGES = rf"""
WITH {MESSAGES_CTE}, {CHAIN_CTE},
suspects AS (
    SELECT record_offset, lower(address) AS address,
           IF(regexp_full_match("timestamp",
                                '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?'),
              TRY_CAST("timestamp" AS TIMESTAMP), NULL) AS clock,
           floor(coalesce(epoch(clock), epoch(arrived_at)))::BIGINT AS sent_at
    FROM messages m WHERE address <> '' AND coalesce(len(m.tx), 0) = 0)
SELECT record_offset, address, sent_at, count(*) AS missed_transactions
FROM suspects JOIN tx ON address IN (sender, receiver) AND block_timestamp <= sent_at GROUP BY ALL
"""
