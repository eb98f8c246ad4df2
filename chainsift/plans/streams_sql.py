"""Reference DuckDB SQL for the final results of the streaming queries."""

from chainsift.plans.shared_sql import (
    HAS_POSITIVE_VALUE,
    CLUSTER_ASSIGNMENTS_CTE,
    CHAIN_CTE,
    ENRICHED_CTE,
    EXTRACTED_TRANSACTIONS_CTE,
    LIST_LENGTHS,
    PREDICTION_LOG_CTE,
    MESSAGE_FEATURES_CTE,
    MESSAGES_CTE,
    IS_VALID_ADDRESS,
    TIME_LIST,
    to_utc,
)

_SCORED = f"WITH {MESSAGE_FEATURES_CTE}, {CLUSTER_ASSIGNMENTS_CTE}"

STREAM_LAND = f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (arrived_at) FROM messages"

STREAM_SCORE = f"""
{_SCORED}
SELECT record_offset, address, supply, {TIME_LIST}, cluster::VARCHAR AS prediction, {LIST_LENGTHS}
FROM newest
"""

STREAM_SCORE_MODEL_REFRESH = f"""
{_SCORED}
SELECT record_offset, address, model_version, cluster::VARCHAR AS prediction
FROM assigned a
WHERE model_version = coalesce(
    (SELECT max(m.model_version) FROM saved_models m WHERE m.saved_at <= a.arrived_at),
    (SELECT min(model_version) FROM saved_models))
"""

VERDICT_INDEX_UPSERT = f"""
{_SCORED}, {PREDICTION_LOG_CTE},
fresh AS (
    SELECT lower(n.address) AS address, cluster::VARCHAR AS prediction, supply, {LIST_LENGTHS},
           'topic' AS origin, record_offset AS origin_id
    FROM newest n QUALIFY record_offset = max(record_offset) OVER (PARTITION BY lower(n.address)))
FROM fresh
UNION ALL
SELECT address, prediction, supply, num_transactions, num_internal_transactions, 'log', log_id
FROM latest ANTI JOIN fresh USING (address)
"""

STREAM_TWO_CONSUMERS = f"""
{_SCORED}
SELECT {to_utc("r.arrived_at")}::DATE AS arrival_day, count(*) AS records,
       count(m.arrived_at) AS landed, count(cluster) AS scored,
       count(*) FILTER (cluster = 0) AS risky
FROM contract_messages r LEFT JOIN messages m USING (record_offset)
LEFT JOIN newest USING (record_offset) GROUP BY 1
"""

STREAM_DEDUP = f"""
WITH {MESSAGES_CTE}
SELECT lower(u.address) AS address, {to_utc("arrived_at")}::DATE AS arrival_day, record_offset,
       arrived_at, supply
FROM usable u
QUALIFY record_offset = min(record_offset) OVER (PARTITION BY lower(u.address), arrival_day)
"""

STREAM_VERDICT_COUNTS = f"""
{_SCORED}
SELECT to_timestamp(floor(epoch(r.arrived_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (cluster = 0) AS risky, count(*) FILTER (cluster = 1) AS safe,
       count(*) FILTER (cluster IS NULL) AS rejected
FROM contract_messages r LEFT JOIN newest USING (record_offset) GROUP BY 1
"""

STREAM_REQUEST_QUEUE = f"""
WITH {PREDICTION_LOG_CTE}
SELECT request_id, address,
       CASE WHEN proper IS NOT TRUE THEN 'invalid'
            WHEN lower(address) IN (SELECT address FROM log) THEN 'already_scored'
            WHEN request_id = min(request_id) OVER (PARTITION BY proper, lower(address))
                THEN 'queued'
            ELSE 'already_queued' END AS outcome
FROM (SELECT *, {IS_VALID_ADDRESS} AS proper FROM score_requests WHERE endpoint = 'predict')
"""

STREAM_REQUEST_MATCH = f"""
WITH {MESSAGES_CTE}
SELECT request_id, lower(r.address) AS address, record_offset,
       (epoch_us(arrived_at) - epoch_us(requested_at)) // 1000 AS delay_ms
FROM score_requests r
LEFT JOIN usable m ON lower(m.address) = lower(r.address)
    AND epoch_us(arrived_at) - epoch_us(requested_at) BETWEEN 0 AND 60000000
WHERE endpoint = 'predict' AND r.address <> ''
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, record_offset) = 1
"""

STREAM_RISKY_TX_ALERTS = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE}
SELECT hash, sender, receiver AS contract_address, block_timestamp, value_wei, log_id
FROM tx JOIN log ON address = receiver AND epoch_us(scored_at) <= block_timestamp * 1000000
WHERE receipt_status = 1 AND {HAS_POSITIVE_VALUE}
QUALIFY log_id = max(log_id) OVER (PARTITION BY hash) AND prediction = '0'
"""

STREAM_TX_EXTRACT = (
    f"WITH {EXTRACTED_TRANSACTIONS_CTE} SELECT DISTINCT * FROM extracted"
)

STREAM_ADDRESS_STORE = f"""
WITH {CHAIN_CTE},
wanted AS (
    SELECT DISTINCT lower(address) AS address
    FROM (SELECT unnest([sender, receiver]) AS address FROM tx
          UNION SELECT unnest([sender, receiver]) FROM itx
          UNION SELECT address FROM smart_contracts WHERE chain_id = '0x38'
          UNION SELECT address FROM tokens WHERE chain_id = '0x38')
    WHERE address IS NOT NULL),
{ENRICHED_CTE}
SELECT address, [e.hash FOR e IN tx] AS tx_hashes, [e.hash FOR e IN itx] AS itx_hashes,
       length(bytecode)::INT AS bytecode_length, supply
FROM enriched
"""
