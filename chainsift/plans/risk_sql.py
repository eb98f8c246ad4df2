"""Reference DuckDB SQL for the risk reports."""

from chainsift.plans.shared_sql import (
    HAS_POSITIVE_VALUE,
    CHAIN_CTE,
    PREDICTION_LOG_CTE,
    WEI_OR_ZERO,
)

TOP_RISKY_CONTRACTS = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE}
SELECT row_number() OVER (ORDER BY callers DESC, calls DESC, address)::INT AS risk_rank, *
FROM (SELECT address, count(DISTINCT sender) AS callers, count(*) AS calls,
             sum({WEI_OR_ZERO})::DECIMAL(38, 0) AS received_wei
      FROM risky JOIN tx ON receiver = address WHERE receipt_status = 1 GROUP BY address)
QUALIFY risk_rank <= 100
"""

DEPLOYER_RISK = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE},
records AS (
    SELECT sender AS deployer, count(DISTINCT address) AS contracts,
           count(DISTINCT address) FILTER (verdict = 'RISKY') AS risky,
           count(DISTINCT address) FILTER (verdict = 'SAFE') AS safe,
           min(block_timestamp) AS first_created_at, max(block_timestamp) AS last_created_at
    FROM creations LEFT JOIN latest USING (address) WHERE sender IS NOT NULL GROUP BY sender)
SELECT deployer, contracts, risky, safe, contracts - risky - safe AS unrated,
       risky / nullif(risky + safe, 0) AS risky_share, first_created_at, last_created_at
FROM records
"""

_PAYMENT_PAIRS_CTE = f"""
pairs AS (
    SELECT sender, receiver, sum({WEI_OR_ZERO}) AS wei FROM payments
    WHERE sender <> receiver AND length(value_wei) <= 30 GROUP BY ALL)
"""

DEPLOYER_PAYOUTS = f"""
WITH internal_transactions AS (
    FROM main.internal_transactions
    UNION BY NAME SELECT * EXCLUDE (trace_id) FROM backfilled_traces),
{CHAIN_CTE}, {PREDICTION_LOG_CTE}, {_PAYMENT_PAIRS_CTE},
deployed AS (SELECT address, min(sender) AS deployer FROM creations GROUP BY address),
totals AS (
    SELECT address, deployer,
           sum(IF(receiver = address AND sender <> deployer, wei, 0))::DECIMAL(38, 0) AS taken_wei,
           sum(IF(sender = address AND receiver = deployer, wei, 0))::DECIMAL(38, 0) AS payout_wei
    FROM deployed JOIN pairs ON address IN (sender, receiver) GROUP BY ALL)
SELECT totals.*, payout_wei::DOUBLE / nullif(taken_wei, 0)::DOUBLE AS payout_share, verdict
FROM totals LEFT JOIN latest USING (address) WHERE deployer IS NOT NULL
"""

CONTRACT_FUND_FLOWS = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE}, {_PAYMENT_PAIRS_CTE}
SELECT address, verdict,
       sum(IF(receiver = address, wei, 0))::DECIMAL(38, 0) AS in_wei,
       sum(IF(sender = address, wei, 0))::DECIMAL(38, 0) AS out_wei,
       count(*) FILTER (receiver = address) AS payers, count(*) FILTER (sender = address) AS payees,
       first(receiver ORDER BY wei DESC, receiver) FILTER (sender = address) AS top_payee
FROM latest LEFT JOIN pairs ON address IN (sender, receiver) GROUP BY address, verdict
"""

RISKY_FUND_TRACING = f"""
WITH RECURSIVE {CHAIN_CTE},
reached(address, hops, nearest_source) USING KEY (address) AS (
    SELECT DISTINCT lower(address), 0, lower(address) FROM smart_contracts
    WHERE chain_id = '0x38' AND is_malicious AND address IS NOT NULL
    UNION ALL
    SELECT receiver, min(hops) + 1, min(nearest_source)
    FROM reached JOIN payments ON sender = address
    WHERE receiver NOT IN (SELECT address FROM recurring.reached) GROUP BY receiver)
FROM reached
"""

SCAM_RINGS = f"""
WITH RECURSIVE {CHAIN_CTE}, {PREDICTION_LOG_CTE},
links(a, b) AS (
    SELECT address, sender FROM risky JOIN creations USING (address) WHERE sender IS NOT NULL
    UNION
    SELECT address, receiver FROM risky JOIN itx ON sender = address
    WHERE NOT is_error AND receiver IS NOT NULL AND {HAS_POSITIVE_VALUE}),
linked(address, member) AS (
    SELECT address, address FROM risky
    UNION
    SELECT address, b FROM linked JOIN (FROM links UNION SELECT b, a FROM links) ON a = member)
SELECT linked.address, min(risky.address) AS ring_id, count(risky.address) AS ring_contracts,
       count(*) AS ring_addresses
FROM linked LEFT JOIN risky ON risky.address = member GROUP BY linked.address
"""
