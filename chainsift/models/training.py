"""Fit the scaler and k-means clusters to weighted points.

Spark's ``KMeans`` doesn't accept initial centres, rescans the data for every model, and uses a
random initialisation that depends on partitioning. This module initialises by splitting the cluster
with the largest sum of squares, and ``refine_clusters`` shares each pass across multiple models.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    posexplode,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from chainsift.functions.verdicts import RISKY, SAFE
from chainsift.models.clusters import (
    FEATURE_INDICES,
    ClusterModel,
    predict_cluster_per_model,
)
from chainsift.models.fits import ClusterFit, evaluate_models
from chainsift.schemas import INT, build_struct
from chainsift.sources.literals import literal_table

MAX_ITERATIONS = 20

# Models with larger k converge more slowly, and costs are only comparable after convergence.
_SWEEP_ITERATIONS = 100

# A model has converged when updating its centres would reduce its cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.001

_UNSCALED_MODEL = ClusterModel(
    [1.0 for _ in FEATURE_INDICES], [[0.0 for _ in FEATURE_INDICES]]
)


def _standardise_fit(unscaled: ClusterFit) -> ClusterFit:
    variances = unscaled.scatters[0].diagonal().clip(min=0) / max(
        unscaled.sizes[0] - 1, 1
    )
    scaler = replace(_UNSCALED_MODEL, feature_std=np.sqrt(variances).tolist())
    return ClusterFit(
        ClusterFit(scaler, unscaled.products).recentred(), unscaled.products
    )


def fit_scaler(points: DataFrame) -> ClusterFit:
    """Fit the scaler and return a single-cluster fit whose centre is the scaled mean.

    Features are scaled by their sample standard deviations without centring. The standard
    deviations are 0 if there are fewer than two rows.
    """
    return _standardise_fit(*evaluate_models(points, [_UNSCALED_MODEL]))


def fit_clusters(
    points: DataFrame, k: int = 2, max_iterations: int = MAX_ITERATIONS
) -> ClusterModel:
    """Fit the scaler and then Euclidean k-means. The result is deterministic.

    Clusters are ordered by ascending code size, so their indices are stable across fits. With fewer
    than ``k`` distinct points, the model contains duplicate centres.
    """
    fit = fit_scaler(points)
    for _ in range(k - 1):
        (fit,) = refine_clusters(points, [fit.split()], max_iterations=max_iterations)
    return replace(fit.model, centres=sorted(fit.model.centres, key=sum))


def refine_clusters(
    points: DataFrame,
    initial_models: Sequence[ClusterModel],
    horizons: Sequence[int] | None = None,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = _CONVERGENCE_TOLERANCE,
) -> list[ClusterFit]:
    """Run k-means from each initial model until convergence or ``max_iterations``.

    Returns the final fits. Scalers, cluster indices and verdicts are preserved, and empty clusters
    keep their centres.
    """
    fits = evaluate_models(points, initial_models, horizons)
    for _ in range(max_iterations):
        unconverged = [
            i
            for i, fit in enumerate(fits)
            if fit.slacks.sum() > tolerance * fit.costs.sum()
        ]
        if not unconverged:
            break
        updated_models = [fits[i].recentred() for i in unconverged]
        active_horizons = horizons and [horizons[i] for i in unconverged]
        for i, fit in zip(
            unconverged, evaluate_models(points, updated_models, active_horizons)
        ):
            fits[i] = fit
    return fits


def fit_history(points: DataFrame, horizons: Sequence[int]) -> list[ClusterFit]:
    """Fit a scaler and two clusters for each horizon, using the points up to that ``time``.

    Each model is independent of the others fitted in the same call.
    """
    unscaled = evaluate_models(points, [_UNSCALED_MODEL] * len(horizons), horizons)
    return refine_clusters(
        points, [_standardise_fit(fit).split() for fit in unscaled], horizons
    )


def fit_sweep(points: DataFrame, max_k: int) -> list[ClusterFit]:
    """Fit models with 1 to ``max_k`` clusters, initialising each by splitting the previous one."""
    fits = [fit_scaler(points)]
    while len(fits) < max_k:
        fits = evaluate_models(
            points, [*(fit.recentred() for fit in fits), fits[-1].split()]
        )
    return refine_clusters(
        points, [fit.recentred() for fit in fits], max_iterations=_SWEEP_ITERATIONS
    )


def count_cluster_labels(
    contracts: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Count labels per ``model`` index and ``cluster``, and derive each cluster's ``verdict``.

    ``contracts`` must have ``counts`` and ``is_malicious``. A model's risky cluster is the one with
    the largest share of malicious labels; ties go to the lowest index. Empty clusters are included.
    """
    clusters = [
        (i, cluster) for i, m in enumerate(models) for cluster in range(len(m.centres))
    ]
    all_clusters = literal_table(
        contracts.sparkSession, clusters, build_struct(model=INT, cluster=INT)
    )
    rank_window = Window.partitionBy("model").orderBy(
        desc("malicious_share"), "cluster"
    )
    return (
        contracts.select(
            "*", posexplode(predict_cluster_per_model(models)).alias("model", "cluster")
        )
        .unionByName(all_clusters, allowMissingColumns=True)
        .groupBy("model", "cluster")
        .agg(
            count("counts").alias("contracts"),
            count("is_malicious").alias("reviewed"),
            count_if("is_malicious").alias("malicious"),
        )
        .withColumn("malicious_share", zeroifnull(try_divide("malicious", "reviewed")))
        .withColumn(
            "verdict", when(row_number().over(rank_window) == 1, RISKY).otherwise(SAFE)
        )
    )


def assign_cluster_verdicts(
    contracts: DataFrame, models: Sequence[ClusterModel]
) -> list[ClusterModel]:
    """Return the models with the cluster verdicts computed by ``count_cluster_labels``."""
    verdicts_by_model = [[SAFE] * len(model.centres) for model in models]
    for row in count_cluster_labels(contracts, models).collect():
        verdicts_by_model[row.model][row.cluster] = row.verdict
    return [
        replace(model, verdicts=verdicts)
        for model, verdicts in zip(models, verdicts_by_model)
    ]
