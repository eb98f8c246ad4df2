"""Expected results of the shared-bytecode queries, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import BYTECODE_CTE, parse_instructions

MALICIOUS_CODE_MATCHES = f"""
WITH {BYTECODE_CTE}
SELECT c.contract_id, c.address, c.chain_id,
       count(*) FILTER (twin.is_malicious) AS malicious_matches,
       count(*) FILTER (NOT twin.is_malicious) AS harmless_matches,
       min(twin.contract_id) FILTER (twin.is_malicious) AS example_id
FROM codes c JOIN codes twin USING (digits)
WHERE c.is_malicious IS NULL AND digits <> '' GROUP BY ALL HAVING malicious_matches > 0
"""

CODE_FAMILIES = f"""
WITH {BYTECODE_CTE},
trimmed AS (
    SELECT *, IF(length(digits) % 2, digits[:-2] || '0' || digits[-1], digits) AS pairs,
           length(pairs) - 4 - 2 * ('0x' || right(pairs, 4))::INT AS kept,
           IF(kept >= 0 AND substr(pairs, kept + 1, 4) SIMILAR TO 'a[1-7]6[1-9a-f]',
              left(pairs, kept), pairs) AS body
    FROM codes WHERE digits <> ''),
ended AS (
    SELECT *, {parse_instructions("body")} AS steps,
           coalesce(len(steps) + 1 - list_position(list_reverse(steps), '5b'), 0) AS landing
    FROM trimmed),
members AS (
    SELECT *, coalesce(landing + list_position(steps[landing + 1:], 'fe') - 1, len(steps)) AS live,
           sha256(unhex(array_to_string(steps[:live], ''))) AS family
    FROM ended)
SELECT family, contract_id, address, chain_id, is_malicious, count(*) OVER kin AS contracts,
       count(DISTINCT digits) OVER kin AS variants,
       count(*) FILTER (is_malicious) OVER kin AS malicious,
       count(*) FILTER (NOT is_malicious) OVER kin AS harmless
FROM members WINDOW kin AS (PARTITION BY family) QUALIFY contracts > 1
"""
