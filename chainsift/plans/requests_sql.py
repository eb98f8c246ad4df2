"""Expected results of the request queries, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import (
    CHAIN_CTE,
    ENRICHED_CTE,
    LIST_LENGTHS,
    PREDICTION_LOG_CTE,
    IS_VALID_ADDRESS,
    to_utc,
)

_STATUS_EXPR = """CASE WHEN coalesce(r.address, '') = '' THEN 'Invalid'
    WHEN l.log_id IS NULL THEN 'Not Found'
    WHEN l.prediction IN ('0', '1') THEN 'Completed' ELSE 'Error' END AS status"""

REQUEST_INTAKE = f"""
WITH {CHAIN_CTE}, {PREDICTION_LOG_CTE},
firsts AS (
    SELECT min(request_id) AS request_id, arg_min(address, request_id) AS spelling
    FROM score_requests
    WHERE endpoint = 'predict' AND {IS_VALID_ADDRESS}
      AND lower(address) NOT IN (SELECT address FROM log)
    GROUP BY lower(address)),
wanted AS (SELECT lower(spelling) AS address FROM firsts), {ENRICHED_CTE}
SELECT request_id, spelling AS address, bytecode, supply, {LIST_LENGTHS}
FROM firsts JOIN enriched ON enriched.address = lower(spelling)
"""

RESULT_LOOKUP = f"""
WITH {PREDICTION_LOG_CTE}
SELECT request_id, r.address, {_STATUS_EXPR}, IF(status = 'Completed', l.verdict, NULL) AS verdict
FROM score_requests r LEFT JOIN latest l ON l.address = lower(r.address) WHERE endpoint = 'result'
"""

RESULT_LOOKUP_AS_OF = f"""
WITH {PREDICTION_LOG_CTE},
told AS (
    SELECT request_id, l.address, l.log_id, l.verdict, {_STATUS_EXPR}
    FROM score_requests r
    LEFT JOIN log l
        ON l.address = lower(r.address) AND r.address <> '' AND scored_at <= requested_at
    WHERE endpoint = 'result'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY l.log_id DESC) = 1)
SELECT request_id, status, told.log_id, IF(status = 'Completed', told.verdict, NULL) AS verdict,
       status = 'Completed' AND told.verdict <> latest.verdict AS changed_since
FROM told LEFT JOIN latest USING (address)
"""

SCORE_WORKLIST = f"""
WITH {PREDICTION_LOG_CTE}
SELECT address, count(*) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, {IS_VALID_ADDRESS} AS well_formed
FROM (SELECT * REPLACE (lower(address) AS address) FROM score_requests)
WHERE endpoint = 'predict' AND address <> '' AND address NOT IN (SELECT address FROM log)
GROUP BY address
"""

REQUEST_WAIT_TIMES = f"""
WITH {PREDICTION_LOG_CTE},
waits AS (
    SELECT {to_utc("requested_at")}::DATE AS request_day, coalesce(address, '') = '' AS unnamed,
           (SELECT (epoch_us(min(scored_at)) - epoch_us(r.requested_at)) / 1e6
            FROM log WHERE log.address = lower(r.address) AND log.address <> '') AS wait
    FROM score_requests r WHERE endpoint = 'predict')
SELECT request_day, count(*) FILTER (unnamed) AS invalid,
       count(*) FILTER (wait <= 0) AS already_scored, count(*) FILTER (wait > 0) AS scored_later,
       count(*) FILTER (wait IS NULL AND NOT unnamed) AS never_scored,
       median(wait) FILTER (wait > 0) AS median_wait_seconds,
       max(wait) FILTER (wait > 0) AS max_wait_seconds
FROM waits GROUP BY request_day
"""
