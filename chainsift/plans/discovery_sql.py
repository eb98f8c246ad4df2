"""DuckDB reference SQL for the discovery queries."""

from chainsift.plans.shared_sql import (
    CHAIN_CTE,
    ENRICHED_CTE,
    LIST_LENGTHS,
    PREDICTION_LOG_CTE,
    MESSAGES_CTE,
    TIME_LIST,
    epoch_to_date,
)

_NEWEST_FIRST = "block_number DESC, transaction_index, hash"

_REGISTRY_CTE = """
wanted AS (
    SELECT DISTINCT lower(address) AS address
    FROM smart_contracts WHERE chain_id = '0x38' AND address IS NOT NULL)
"""

# The messages returned by ``discover_contracts``, excluding the publish timestamp.
NEWEST_CONTRACT_MESSAGES = f"""
WITH {CHAIN_CTE},
newest AS (SELECT address FROM creations ORDER BY {_NEWEST_FIRST} LIMIT 100),
wanted AS (SELECT DISTINCT address FROM newest), {ENRICHED_CTE}
FROM newest JOIN enriched USING (address)
"""

MESSAGE_BACKFILL = f"""
WITH {CHAIN_CTE}, {_REGISTRY_CTE}, {ENRICHED_CTE}
SELECT address, length(bytecode)::INT AS bytecode_length, supply, {LIST_LENGTHS}, {TIME_LIST}
FROM enriched
"""

TX_LISTS = f"""
WITH {CHAIN_CTE}, {_REGISTRY_CTE}, {ENRICHED_CTE}
SELECT address, list_name, list_position, hash, block_number, block_timestamp, value_wei,
       CASE WHEN sender = receiver THEN 'self' WHEN sender = address THEN 'out' ELSE 'in' END
           AS direction
FROM entries
"""

DISCOVER_HOURLY = f"""
WITH {CHAIN_CTE},
runs AS (
    SELECT 3600 * unnest(generate_series(floor(min(block_timestamp) / 3600)::BIGINT + 1,
                                         floor(max(block_timestamp) / 3600)::BIGINT + 1)) AS run
    FROM creations),
published AS (
    SELECT hash, run FROM runs JOIN creations ON block_timestamp < run
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY {_NEWEST_FIRST}) <= 100)
SELECT hash, address, count(run) AS times_published, to_timestamp(min(run)) AS first_run,
       to_timestamp(max(run)) AS last_run
FROM creations LEFT JOIN published USING (hash) GROUP BY ALL
"""

DISCOVERY_LATENCY = f"""
WITH {CHAIN_CTE}, {MESSAGES_CTE},
sent AS (
    SELECT address, arrived_at FROM usable UNION SELECT address, scored_at FROM prediction_log),
delays AS (
    SELECT min(block_timestamp) AS created_at,
           floor(epoch_us(min(arrived_at)) / 1e6)::BIGINT - min(block_timestamp) AS delay
    FROM creations c LEFT JOIN sent s ON lower(s.address) = c.address GROUP BY c.address)
SELECT {epoch_to_date("created_at")} AS creation_day, count(*) AS created, count(delay) AS published,
       max(delay) AS max_delay, median(delay)::DOUBLE AS median_delay
FROM delays GROUP BY creation_day
"""

DISCOVERY_GAPS = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE}, {MESSAGES_CTE}
SELECT address, min(block_timestamp) AS created_at,
       (SELECT count(*) FROM tx WHERE tx.receiver = c.address) AS calls
FROM creations c
WHERE address NOT IN (SELECT address FROM log UNION SELECT lower(address) FROM usable)
GROUP BY address
"""
