"""DuckDB reference SQL for the cluster reports."""

from chainsift.plans.shared_sql import (
    CLUSTER_ASSIGNMENTS_CTE,
    CONTRACT_FEATURES_CTE,
    UNNEST_OPCODES,
)

_WITH_CLUSTERS = f"WITH {CONTRACT_FEATURES_CTE}, {CLUSTER_ASSIGNMENTS_CTE}"

SCORE_BATCH = f"""
{_WITH_CLUSTERS}
SELECT contract_id, c.address, (SELECT max(model_version) FROM saved_models) AS model_version,
       cluster::VARCHAR AS prediction, ['RISKY', 'SAFE'][cluster + 1] AS verdict, distance
FROM smart_contracts c LEFT JOIN newest USING (contract_id)
"""

CLUSTER_LABELS = f"""
{_WITH_CLUSTERS},
shares AS (
    SELECT model_version, cluster, count(contract_id) AS contracts, count(is_malicious) AS reviewed,
           count(*) FILTER (is_malicious) AS malicious,
           coalesce(avg(is_malicious::INT), 0) AS malicious_share
    FROM (SELECT model_version, unnest([0, 1]) AS cluster FROM saved_models)
    LEFT JOIN assigned USING (model_version, cluster) GROUP BY ALL)
SELECT *, IF(row_number() OVER (PARTITION BY model_version
                                ORDER BY malicious_share DESC, cluster) = 1,
             'RISKY', 'SAFE') AS verdict
FROM shares
"""

MODEL_VERSION_DRIFT = f"""
{_WITH_CLUSTERS},
steps AS (
    SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS previous_version
    FROM saved_models QUALIFY previous_version IS NOT NULL),
moves AS (
    SELECT *, lag(cluster) OVER (PARTITION BY contract_id ORDER BY model_version) AS was
    FROM assigned)
SELECT model_version, previous_version,
       count(*) FILTER (was = 0 AND cluster = 0) AS stayed_0,
       count(*) FILTER (was = 1 AND cluster = 1) AS stayed_1,
       count(*) FILTER (was < cluster) AS moved_0_to_1,
       count(*) FILTER (was > cluster) AS moved_1_to_0,
       count(*) FILTER (was <> cluster) > count(*) FILTER (was = cluster) AS likely_swapped
FROM steps LEFT JOIN moves USING (model_version) GROUP BY ALL
"""

CLUSTER_PROFILE = f"""
{_WITH_CLUSTERS}
SELECT cluster, opcode, count(*) AS contracts, count(*) FILTER (n > 0) AS with_opcode,
       avg(n) AS mean_count, median(n) AS median_count, max(n) AS max_count
FROM (SELECT cluster, {UNNEST_OPCODES}, unnest(counts) AS n FROM newest) GROUP BY ALL
"""

CLUSTER_SILHOUETTE = f"""
{_WITH_CLUSTERS},
members AS (
    SELECT p.contract_id, p.cluster, p.distance,
           avg(list_distance(p.scaled, q.scaled) ** 2)
               FILTER (q.cluster = p.cluster AND q.contract_id <> p.contract_id) AS a,
           avg(list_distance(p.scaled, q.scaled) ** 2) FILTER (q.cluster <> p.cluster) AS b
    FROM newest p, newest q GROUP BY ALL)
SELECT cluster, count(*) AS contracts, sum(distance ** 2) AS cost,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS mean_silhouette
FROM members GROUP BY cluster
"""

CENTRE_OUTLIERS = f"""
{_WITH_CLUSTERS}
SELECT cluster,
       row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, contract_id)::INT
           AS outlier_rank,
       contract_id, address, distance
FROM newest QUALIFY outlier_rank <= 100
"""
