"""DuckDB SQL equivalents of the wallet reports."""

from chainsift.plans.shared_sql import (
    ACTIVE_WALLETS_CTE,
    EXTRACTED_TRANSACTIONS_CTE,
    IS_LISTED_CHAIN,
    PREDICTION_LOG_CTE,
    IS_SINCE_CUTOFF,
    WEI_OR_ZERO,
    epoch_to_date,
    number,
)

WALLET_LAST_ACTIVE = f"""
WITH {ACTIVE_WALLETS_CTE}
SELECT wallet_id, address, chain_id, last_active,
       CASE WHEN ({IS_LISTED_CHAIN}) IS NOT TRUE THEN 'other_chain'
            WHEN balance_change_logs IS NULL THEN 'no_balance_log'
            WHEN last_active IS NULL THEN 'no_activity'
            WHEN last_active < 1696896000 THEN 'stale'
            ELSE 'kept' END AS outcome
FROM dated_wallets
"""

WALLET_DAILY_ACTIVITY = f"""
WITH cells AS (
    SELECT wallet_id, unnest(map_keys(daily_all_transactions)) AS day_key,
           unnest(map_values(daily_all_transactions)) AS all_transactions FROM wallets
    UNION ALL BY NAME
    SELECT wallet_id, unnest(map_keys(daily_number_of_transactions)) AS day_key,
           unnest(map_values(daily_number_of_transactions)) AS sent_transactions FROM wallets
    UNION ALL BY NAME
    SELECT wallet_id, unnest(map_keys(daily_transaction_amounts)) AS day_key,
           unnest(map_values(daily_transaction_amounts)) AS amount FROM wallets)
SELECT wallet_id, day_key, {epoch_to_date(number("day_key", 10))} AS activity_day,
       max(all_transactions) AS all_transactions, max(sent_transactions) AS sent_transactions,
       max(amount) AS amount
FROM cells WHERE activity_day IS NOT NULL GROUP BY ALL
"""

WALLET_POSITION_HISTORY = f"""
WITH {ACTIVE_WALLETS_CTE},
logs AS (
    SELECT wallet_id, unnest(['balance', 'deposit', 'borrow']) AS kind,
           unnest([balance_change_logs, deposit_change_logs, borrow_change_logs]) AS entries
    FROM active_wallets),
changes AS (
    SELECT *, {number("key")} AS changed_at
    FROM (SELECT wallet_id, kind, unnest(map_entries(entries), recursive := true) FROM logs)
    WHERE changed_at IS NOT NULL AND value IS NOT NULL),
times AS (SELECT DISTINCT wallet_id, changed_at AS valid_from FROM changes),
paired AS (SELECT *, IF(changed_at <= valid_from, kind, NULL) AS applies
           FROM times JOIN changes USING (wallet_id))
SELECT wallet_id, valid_from, min(changed_at) FILTER (applies IS NULL) AS valid_to, address,
       chain_id, last(value ORDER BY changed_at, key) FILTER (applies = 'balance') AS balance_usd,
       last(value ORDER BY changed_at, key) FILTER (applies = 'deposit') AS deposit_usd,
       last(value ORDER BY changed_at, key) FILTER (applies = 'borrow') AS borrow_usd
FROM paired JOIN active_wallets USING (wallet_id) GROUP BY ALL
"""

MULTICHAIN_RECONCILE = """
WITH cells AS (
    SELECT wallet_id, address, unnest(map_keys(daily_number_of_transactions)) AS day_key,
           unnest(map_values(daily_number_of_transactions)) AS stated FROM multichain_wallets
    UNION ALL BY NAME
    SELECT wallet_id, address, unnest(map_keys(m)) AS day_key, unnest(map_values(m)) AS on_chain
    FROM (SELECT *, unnest(map_values(daily_number_of_transactions_in_each_chain)) AS m
          FROM multichain_wallets))
SELECT wallet_id, day_key, address, coalesce(sum(stated), 0)::BIGINT AS stated_count,
       coalesce(sum(on_chain), 0)::BIGINT AS chain_count
FROM cells GROUP BY ALL HAVING stated_count <> chain_count
"""

WALLET_TX_PROFILE = f"""
WITH {EXTRACTED_TRANSACTIONS_CTE}
SELECT chain_id, lower(from_address) AS address, count(*) AS tx_count,
       count(DISTINCT block_timestamp // 86400) AS active_days,
       count(DISTINCT lower(to_address)) AS receivers,
       sum({WEI_OR_ZERO})::DECIMAL(38, 0) AS sent_wei,
       sum(coalesce({number("gas_price")}::HUGEINT * receipt_gas_used, 0))::DECIMAL(38, 0)
           AS fee_wei
FROM (SELECT DISTINCT * FROM extracted) GROUP BY ALL
"""

LENDING_TOTALS = f"""
WITH {ACTIVE_WALLETS_CTE},
totals AS (
    SELECT chain_id, lower(wallet) AS wallet, lower(reserve) AS reserve, count(*) AS event_count,
           coalesce(sum(amount) FILTER (upper(event_type) = 'DEPOSIT'), 0) AS deposited,
           coalesce(sum(amount) FILTER (upper(event_type) = 'WITHDRAW'), 0) AS withdrawn,
           coalesce(sum(amount) FILTER (upper(event_type) = 'BORROW'), 0) AS borrowed,
           coalesce(sum(amount) FILTER (upper(event_type) = 'REPAY'), 0) AS repaid,
           count(*) FILTER (upper(event_type) = 'LIQUIDATE') AS liquidations
    FROM (SELECT DISTINCT * FROM lending_events)
    WHERE {IS_SINCE_CUTOFF} AND wallet IS NOT NULL AND reserve IS NOT NULL GROUP BY ALL)
SELECT *, wallet IN (FROM active) AS is_active FROM totals
"""

WALLET_RISK_EXPOSURE = f"""
WITH {EXTRACTED_TRANSACTIONS_CTE}, {PREDICTION_LOG_CTE},
sent AS (
    SELECT DISTINCT *, lower(to_address) IN (FROM risky) AS to_risky
    FROM extracted WHERE chain_id = '0x38')
SELECT address, count(hash) AS sent_count, count(*) FILTER (to_risky) AS risky_count,
       count(DISTINCT lower(to_address)) FILTER (to_risky) AS risky_contracts,
       coalesce(sum({WEI_OR_ZERO}) FILTER (to_risky), 0)::DECIMAL(38, 0) AS risky_wei,
       max(block_timestamp) FILTER (to_risky) AS last_risky_at
FROM active LEFT JOIN sent ON address = lower(from_address) GROUP BY address
"""
