"""DuckDB reference SQL for the source audit."""

from chainsift.plans.shared_sql import IS_VALID_ADDRESS

SOURCE_AUDIT = f"""
WITH sources(source, chain_id, id, address) AS (
    SELECT 'wallets', chain_id, wallet_id, address FROM wallets
    UNION ALL SELECT 'multichain_wallets', 'all', wallet_id, address FROM multichain_wallets
    UNION ALL SELECT 'smart_contracts', chain_id, contract_id, address FROM smart_contracts
    UNION ALL SELECT 'chain_transactions', chain_id, hash, from_address FROM chain_transactions
    UNION ALL SELECT 'lending_events', chain_id, transaction_hash || ' ' || log_index, wallet
              FROM lending_events
    UNION ALL SELECT 'tokens', chain_id, address, address FROM tokens
    UNION ALL SELECT 'token_transfers', chain_id, transaction_hash || ' ' || log_index,
                     contract_address
              FROM token_transfers)
SELECT source, chain_id, count(*) AS row_count, count(*) - count(DISTINCT id) AS copies,
       IF(source IN ('wallets', 'multichain_wallets', 'smart_contracts', 'tokens'),
          count(DISTINCT id) FILTER (address <> '')
              - count(DISTINCT lower(address)) FILTER (address <> ''), NULL) AS repeated_address,
       count(*) FILTER (coalesce(address, '') = '') AS missing_address,
       count(*) FILTER (address <> '' AND NOT {IS_VALID_ADDRESS}) AS malformed_address
FROM sources GROUP BY source, chain_id
"""
