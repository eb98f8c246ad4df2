"""Expected results of the extract queries, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import (
    ACTIVE_WALLETS_CTE,
    EXTRACTED_TRANSACTIONS_CTE,
    IS_LISTED_CHAIN,
    REGISTERED_CTE,
    IS_SINCE_CUTOFF,
)

WALLET_EXTRACT = f"""
WITH {ACTIVE_WALLETS_CTE}
SELECT wallet_id, address, chain_id, balance_in_usd, deposit_in_usd, borrow_in_usd,
       number_of_liquidation, total_value_of_liquidation, last_active,
       cardinality(daily_all_transactions)::INT AS day_entries,
       coalesce(list_sum([cardinality(m) FOR m IN map_values(token_change_logs)]), 0)::INT
           AS token_log_entries
FROM active_wallets
"""

MULTI_WALLET_EXTRACT = """
SELECT wallet_id, address, balance_in_usd,
       list_sum(map_values(daily_number_of_transactions))::BIGINT AS total_transactions,
       array_to_string([c FOR c IN ['0x1', '0x38', '0x89']
                        IF map_contains(frequency_of_dapp_transactions_in_each_chain, c)], ',')
           AS listed_chains
FROM multichain_wallets
WHERE balance_change_logs IS NOT NULL AND total_transactions <> 0 AND listed_chains <> ''
"""

CONTRACT_EXTRACT = f"""
SELECT contract_id, address, chain_id, contract_name, tags, is_verified,
       length(bytecode)::INT AS bytecode_length
FROM smart_contracts WHERE {IS_LISTED_CHAIN}
"""

ADDRESS_LISTS = f"""
WITH {ACTIVE_WALLETS_CTE}, {REGISTERED_CTE}
SELECT 'wallet' AS list_name, address FROM active
UNION ALL SELECT 'contract', address FROM registered
"""

TX_EXTRACT = f"WITH {EXTRACTED_TRANSACTIONS_CTE} FROM extracted"

LENDING_EXTRACT = f"""
SELECT chain_id, record_type, amount, block_timestamp, transaction_hash, contract_address,
       event_type, on_behalf_of, user_address, wallet, reserve
FROM lending_events WHERE {IS_LISTED_CHAIN} AND {IS_SINCE_CUTOFF}
"""

TOKEN_EXTRACT = f"""
SELECT chain_id, address, token_name, symbol, decimals, total_supply
FROM tokens WHERE {IS_LISTED_CHAIN}
"""

TOKEN_TRANSFER_EXTRACT = f"""
WITH {REGISTERED_CTE}
SELECT chain_id, transaction_hash, log_index, block_number, contract_address, from_address,
       to_address, amount
FROM token_transfers WHERE {IS_LISTED_CHAIN} AND lower(contract_address) IN (FROM registered)
"""

EXTRACT_ALL = f"""
SELECT dataset, chain_id, count(*) AS row_count
FROM (SELECT 'wallets' AS dataset, chain_id FROM ({WALLET_EXTRACT})
      UNION ALL SELECT 'multichain_wallets', 'all' FROM ({MULTI_WALLET_EXTRACT})
      UNION ALL SELECT 'smart_contracts', chain_id FROM ({CONTRACT_EXTRACT})
      UNION ALL SELECT list_name || '_addresses', 'all' FROM ({ADDRESS_LISTS})
      UNION ALL SELECT 'chain_transactions', chain_id FROM ({TX_EXTRACT})
      UNION ALL SELECT 'lending_events', chain_id FROM ({LENDING_EXTRACT})
      UNION ALL SELECT 'tokens', chain_id FROM ({TOKEN_EXTRACT})
      UNION ALL SELECT 'token_transfers', chain_id FROM ({TOKEN_TRANSFER_EXTRACT}))
GROUP BY ALL
"""
