"""Reference DuckDB SQL for the exact (non-approximate) traffic reports."""

from chainsift.plans.shared_sql import (
    IS_CREATION,
    IS_LISTED_CHAIN,
    PREDICTION_LOG_CTE,
    REGISTERED_CTE,
    epoch_to_date,
)

CHAIN_DAILY_ACTIVITY = f"""
SELECT chain_id, {epoch_to_date("block_timestamp")} AS activity_day, count(hash) AS tx_count,
       count(*) FILTER (receipt_status = 1) AS successful,
       count(*) FILTER ({IS_CREATION}) AS creations,
       count(DISTINCT lower(from_address)) AS senders, count(transaction_hash) AS lending_count
FROM (FROM chain_transactions UNION BY NAME FROM lending_events)
WHERE block_timestamp IS NOT NULL GROUP BY ALL
"""

CONTRACT_CREATIONS = """
SELECT DISTINCT chain_id, hash, block_number, transaction_index, block_timestamp,
       lower(from_address) AS deployer, lower(receipt_contract_address) AS contract_address,
       EXISTS (FROM smart_contracts c WHERE c.chain_id = t.chain_id
               AND lower(c.address) = lower(t.receipt_contract_address)) AS registered
FROM chain_transactions t WHERE to_address IS NULL AND input_data <> '0x'
"""

TOKEN_ACTIVITY = f"""
WITH {REGISTERED_CTE}, {PREDICTION_LOG_CTE},
activity AS (
    SELECT chain_id, lower(contract_address) AS token, count(*) AS transfers,
           coalesce(sum(amount), 0) AS total_amount,
           list_distinct(list(lower(from_address))) AS sending,
           list_distinct(list(lower(to_address))) AS receiving
    FROM token_transfers WHERE token IN (FROM registered) GROUP BY ALL)
SELECT chain_id, token AS contract_address,
       (SELECT max(symbol) FROM tokens t
        WHERE t.chain_id = a.chain_id AND lower(t.address) = token) AS symbol,
       (SELECT verdict FROM latest WHERE address = token AND a.chain_id = '0x38') AS verdict,
       transfers, total_amount, len(sending) AS senders, len(receiving) AS receivers,
       len([r FOR r IN receiving IF NOT list_contains(sending, r)]) AS receive_only
FROM activity a
"""

TOKEN_HOLDER_BALANCES = f"""
WITH {REGISTERED_CTE},
sides AS (
    SELECT chain_id, lower(contract_address) AS token, block_number,
           unnest([lower(to_address), lower(from_address)]) AS holder,
           unnest([amount, 0]) AS gained, unnest([0, amount]) AS lost
    FROM token_transfers
    WHERE {IS_LISTED_CHAIN} AND lower(contract_address) IN (FROM registered) AND isfinite(amount)
      AND amount > 0 AND lower(from_address) IS DISTINCT FROM lower(to_address)),
balances AS (
    SELECT chain_id, token AS contract_address, holder, sum(gained) AS received, sum(lost) AS sent,
           max(block_number) AS last_block, sum(gained) - sum(lost) AS balance
    FROM sides WHERE holder IS NOT NULL GROUP BY ALL)
SELECT *, IF(balance > 0, balance / sum(greatest(balance, 0)) OVER (
                 PARTITION BY chain_id, contract_address), 0) AS holder_share
FROM balances
"""
