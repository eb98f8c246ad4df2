"""DuckDB SQL equivalents of the verdict reports."""

from chainsift.plans.shared_sql import PREDICTION_LOG_CTE, epoch_to_date, number

LATEST_PREDICTION = f"""
WITH {PREDICTION_LOG_CTE}
SELECT address, log_id, scored_at, supply, tx_list, prediction, num_transactions,
       num_internal_transactions,
       (SELECT count(*) FROM log WHERE log.address = latest.address) AS times_scored
FROM latest
"""

VERDICT_SUMMARY = f"""
WITH {PREDICTION_LOG_CTE}
SELECT verdict, count(*) AS contracts, count(*) / (SELECT count(*) FROM latest) AS contract_share,
       coalesce(sum(num_transactions), 0)::BIGINT AS total_transactions,
       coalesce(sum(num_internal_transactions), 0)::BIGINT AS total_internal_transactions,
       median(num_transactions) AS median_transactions
FROM latest GROUP BY verdict
"""

VERDICT_DAILY_ACTIVITY = f"""
WITH {PREDICTION_LOG_CTE}
SELECT verdict, {epoch_to_date(number("entry", 10))} AS activity_day, count(*) AS tx_count,
       count(DISTINCT address) AS contracts
FROM (SELECT address, verdict, unnest(tx_list) AS entry FROM latest)
WHERE activity_day IS NOT NULL GROUP BY ALL
"""

SUPPLY_BY_VERDICT = f"""
WITH {PREDICTION_LOG_CTE}
SELECT verdict, coalesce(length(digits), -1)::INT AS supply_digits, count(*) AS contracts,
       max(IF(digits = '', '0', digits)) AS largest_supply
FROM (SELECT verdict, IF(regexp_full_match(supply, '[0-9]+'), ltrim(supply, '0'), NULL) AS digits
      FROM latest)
GROUP BY ALL
"""

DASHBOARD_FEEDS = f"""
SELECT dashboard, panel, verdict, bucket, metric, value::DOUBLE AS value
FROM (SELECT 'verdicts' AS dashboard, 'overview' AS panel, 'all' AS bucket, *
      FROM ({VERDICT_SUMMARY}) UNPIVOT INCLUDE NULLS (value FOR metric IN (
          contracts, contract_share, total_transactions, total_internal_transactions,
          median_transactions))
      UNION ALL
      SELECT 'verdicts', 'supply_digits', supply_digits::VARCHAR, verdict, 'contracts', contracts
      FROM ({SUPPLY_BY_VERDICT})
      UNION ALL
      SELECT 'activity', 'daily', activity_day::VARCHAR, verdict, metric, value
      FROM ({VERDICT_DAILY_ACTIVITY}) UNPIVOT (value FOR metric IN (tx_count, contracts)))
"""

VERDICT_HISTORY = f"""
WITH {PREDICTION_LOG_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY log_id)
              - row_number() OVER (PARTITION BY address, verdict ORDER BY log_id) AS island
    FROM log),
periods AS (
    SELECT address, verdict, min(log_id) AS first_id, count(*) AS scorings,
           arg_min(scored_at, log_id) AS valid_from
    FROM numbered GROUP BY address, verdict, island)
SELECT address, (row_number() OVER in_order)::INT AS period_number, verdict, scorings, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM periods WINDOW in_order AS (PARTITION BY address ORDER BY first_id)
"""

VERDICT_ACCURACY = f"""
WITH {PREDICTION_LOG_CTE},
labels AS (
    SELECT lower(address) AS address, bool_or(is_malicious) AS is_malicious FROM smart_contracts
    WHERE chain_id = '0x38' AND address IS NOT NULL AND is_malicious IS NOT NULL GROUP BY 1)
SELECT is_malicious, coalesce(verdict, 'UNSCORED') AS verdict, count(*) AS contracts,
       count(*) / sum(count(*)) OVER (PARTITION BY is_malicious) AS label_share
FROM labels LEFT JOIN latest USING (address) GROUP BY 1, 2
"""
