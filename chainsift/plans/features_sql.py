"""Expected results of the exact feature queries, in plain DuckDB SQL."""

from chainsift.plans.shared_sql import (
    BYTECODE_CTE,
    CONTRACT_FEATURES_CTE,
    UNNEST_OPCODES,
    MESSAGE_FEATURES_CTE,
    OPCODE_BYTES,
    OPCODE_NAMES,
    IS_VALID_CODE,
    to_utc,
)


def _format_per_opcode(template: str) -> str:
    indexed_names = enumerate(OPCODE_NAMES, start=1)
    return ", ".join(
        template.format(n=f"counts[{i}]", name=name.lower())
        for i, name in indexed_names
    )


OPCODE_FEATURES = f"""
WITH {CONTRACT_FEATURES_CTE}
SELECT contract_id, len(bytes)::INT AS code_bytes, {_format_per_opcode("{n} AS n_{name}")} FROM features
"""

OPCODE_FEATURES_SKIP_PUSH = f"""
WITH {BYTECODE_CTE},
counted AS (
    SELECT *, [len([i FOR i IN instructions IF i = printf('%02x', value)])
               FOR value IN {OPCODE_BYTES}]::INT[] AS counts
    FROM disassembled)
SELECT contract_id, len(instructions)::INT AS instructions, {_format_per_opcode("{n} AS n_{name}")}
FROM counted
"""

OPCODE_HISTOGRAM = f"""
WITH {CONTRACT_FEATURES_CTE}
SELECT contract_id, byte_value, count(*)::INT AS occurrences
FROM (SELECT contract_id, unnest(bytes) AS byte_value FROM decoded) GROUP BY ALL
"""

OPCODE_SIGNAL = f"""
WITH labels AS (SELECT contract_id, is_malicious FROM smart_contracts WHERE {IS_VALID_CODE})
SELECT byte_value::INT AS byte_value, count(*) FILTER (is_malicious) AS malicious_with,
       count(*) FILTER (NOT is_malicious) AS harmless_with,
       sum(IF(is_malicious, occurrences, 0))
           / (SELECT nullif(count(*), 0) FROM labels WHERE is_malicious) AS malicious_mean,
       sum(IF(NOT is_malicious, occurrences, 0))
           / (SELECT nullif(count(*), 0) FROM labels WHERE NOT is_malicious) AS harmless_mean,
       byte_value IN {OPCODE_BYTES} AS in_model
FROM range(256) AS every(byte_value)
LEFT JOIN ({OPCODE_HISTOGRAM}) USING (byte_value) LEFT JOIN labels USING (contract_id)
GROUP BY byte_value
"""

SCALER_STATS = f"""
WITH {MESSAGE_FEATURES_CTE}
SELECT opcode, count(n) AS training_rows, avg(n) AS mean_count,
       coalesce(stddev_samp(n), 0) AS feature_std, min(n) AS min_count, max(n) AS max_count
FROM (SELECT {UNNEST_OPCODES})
LEFT JOIN (SELECT {UNNEST_OPCODES}, unnest(counts) AS n FROM features) USING (opcode) GROUP BY opcode
"""

SCALED_FEATURES = f"""
WITH {CONTRACT_FEATURES_CTE}
SELECT contract_id,
       {_format_per_opcode("coalesce({n} / nullif(stddev_samp({n}) OVER (), 0), 0) AS scaled_{name}")}
FROM features
"""

FEATURE_DRIFT_DAILY = f"""
WITH {MESSAGE_FEATURES_CTE},
cells AS (
    SELECT {to_utc("arrived_at")}::DATE AS arrival_day, {UNNEST_OPCODES}, unnest(counts) AS n,
           unnest((SELECT arg_max(feature_std, model_version) FROM saved_models)) AS expected
    FROM features)
SELECT arrival_day, opcode, count(*) AS messages, avg(n) AS mean_count, stddev_samp(n) AS day_std,
       stddev_samp(n) / nullif(max(expected), 0) AS std_ratio
FROM cells GROUP BY ALL
"""
