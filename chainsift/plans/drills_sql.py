"""Expected results of the recovery drills, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import (
    CLUSTER_ASSIGNMENTS_CTE,
    CHAIN_CTE,
    MESSAGE_FEATURES_CTE,
    MESSAGES_CTE,
    IS_VALID_CODE,
    build_features_cte,
    to_utc,
)

STREAM_LAND_RESTART = f"""
WITH {MESSAGES_CTE}
SELECT record_offset, IF(m.arrived_at IS NULL, 'quarantined', 'landed') AS outcome, address
FROM contract_messages LEFT JOIN messages m USING (record_offset)
"""

STREAM_SCORE_RESTART = f"""
WITH {MESSAGE_FEATURES_CTE}, {CLUSTER_ASSIGNMENTS_CTE}
SELECT lower(address) AS address, max(record_offset) AS record_offset,
       arg_max(cluster, record_offset)::VARCHAR AS prediction, count(*) AS log_rows
FROM newest GROUP BY 1
"""

STREAM_DISCOVER_RESCORE = f"""
WITH {CHAIN_CTE},
sent AS (
    SELECT address,
           coalesce((SELECT max(bytecode) FROM smart_contracts r WHERE chain_id = '0x38'
                     AND lower(r.address) = c.address AND {IS_VALID_CODE}), '0x') AS bytecode,
           coalesce((SELECT max(total_supply) FROM tokens t
                     WHERE chain_id = '0x38' AND lower(t.address) = c.address), '0') AS supply
    FROM (SELECT DISTINCT address FROM creations WHERE address <> '') c
    UNION ALL SELECT NULL, '0x', NULL),
{build_features_cte("sent")}, {CLUSTER_ASSIGNMENTS_CTE}
SELECT address, length(bytecode)::INT AS bytecode_length, cluster::VARCHAR AS prediction,
       cluster <> (SELECT cluster FROM newest WHERE address IS NULL) AS differs_from_empty,
       sent.supply
FROM newest JOIN sent USING (address)
"""

OBJECT_STORE_UPKEEP = f"""
WITH {MESSAGES_CTE},
items(dataset, item_id, dated, address, supply, prediction) AS (
    SELECT 'landed', record_offset, arrived_at, address, supply, NULL FROM messages
    UNION SELECT 'predictions', log_id, scored_at, address, supply, prediction FROM prediction_log
    UNION SELECT 'models', model_version, saved_at, NULL, NULL, NULL FROM saved_models),
days AS (SELECT *, {to_utc("dated")}::DATE AS item_day FROM items)
SELECT dataset, item_id, item_day < max(item_day) OVER (PARTITION BY dataset) AS seen_after_failure,
       address, supply, prediction
FROM days
"""
