"""Fit statistics for any number of cluster models, computed in a single pass over the data.

Most contracts are duplicates, so training uses weighted *points*: the distinct ``counts``, each
with its row count as ``weight``. This gives the same results as training on the original rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from chainsift.functions.kernels import cluster_products, scale
from chainsift.models.clusters import FEATURE_INDICES, ClusterModel
from chainsift.schemas import BIGINT, DOUBLE, build_struct
from chainsift.sources.folders import materialize


def build_weighted_points(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Materialize the row count per ``group_cols`` and ``counts`` as ``weight``."""
    return materialize(
        df.groupBy(*group_cols, "counts").agg(count("*").alias("weight"))
    )


@dataclass(frozen=True, eq=False)
class ClusterFit:
    """A model and the sufficient statistics of the rows assigned to each cluster.

    ``products[c]`` sums the outer product of ``[1, *counts]`` over the rows of cluster ``c``, which
    gives its size, mean and covariance. All other values are in scaled coordinates.
    """

    model: ClusterModel
    products: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.products[:, 0, 0].astype(np.int64)

    @cached_property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its current centre if the cluster is empty."""
        sizes = self.sizes[:, None]
        means = scale(
            self.products[:, 0, 1:] / np.maximum(sizes, 1), self.model.feature_std
        )
        return np.where(sizes > 0, means, self.model.centres)

    @cached_property
    def scatters(self) -> np.ndarray:
        """The scatter matrix of each cluster: the summed outer products of its centred rows."""
        # The sums are whole numbers, so subtract them as Python ints to avoid losing precision.
        int_products = np.frompyfunc(int, 1, 1)(self.products)
        sizes = int_products[:, :1, :1]
        sums = int_products[:, :1, 1:]
        raw = (
            sizes * int_products[:, 1:, 1:] - sums * sums.swapaxes(1, 2)
        ) / np.maximum(sizes, 1)
        std = self.model.feature_std
        return scale(raw.astype(float), np.outer(std, std))

    @property
    def spreads(self) -> np.ndarray:
        """The sum of squared distances from each cluster's rows to their mean."""
        return np.trace(self.scatters, axis1=1, axis2=2)

    @property
    def slacks(self) -> np.ndarray:
        """The cost reduction from moving each cluster's centre to its mean."""
        return self.sizes * np.square(self.means - self.model.centres).sum(axis=1)

    @property
    def costs(self) -> np.ndarray:
        """The sum of squared distances from each cluster's rows to its centre."""
        return self.spreads + self.slacks

    def recentred(self) -> ClusterModel:
        """Return the model after one k-means update, with each centre at its cluster's mean."""
        return replace(self.model, centres=self.means.tolist())

    def split(self) -> ClusterModel:
        """Return an initial model with one more cluster.

        Splits the cluster with the largest sum of squares along its first principal component. This
        is PCA-Part (Su and Dy, 2007), which is deterministic. The half with the smaller code size
        comes first.
        """
        split_idx = self.spreads.argmax()
        variances, axes = np.linalg.eigh(
            self.scatters[split_idx] / max(self.sizes[split_idx], 1)
        )
        offset = np.copysign(np.sqrt(variances[-1]), axes[:, -1].sum()) * axes[:, -1]
        before, mean, after = np.split(self.means, [split_idx, split_idx + 1])
        centres = np.concatenate([before, mean - offset, mean + offset, after])
        return replace(self.model, centres=centres.tolist())


def evaluate_models(
    points: DataFrame,
    models: Sequence[ClusterModel],
    horizons: Sequence[int] | None = None,
) -> list[ClusterFit]:
    """Compute each model's fit statistics. ``horizons`` sets an optional ``time`` cutoff per model.

    Each task emits a fixed number of partial sums per cluster, regardless of its input size.
    """
    if not models:
        return []
    if horizons is None:
        points = points.withColumn("time", lit(0))
        horizons = [0] * len(models)
    kernel = partial(
        cluster_products, models=[m.geometry for m in models], horizons=horizons
    )
    totals = (
        points.select("counts", "weight", "time")
        .mapInArrow(kernel, build_struct(slot=BIGINT, value=DOUBLE))
        .groupBy("slot")
        .sum("value")
    )
    ends = np.cumsum([len(model.centres) for model in models])
    products = np.zeros((ends[-1], len(FEATURE_INDICES) + 1, len(FEATURE_INDICES) + 1))
    for slot, value in totals.collect():
        products.flat[slot] = value
    return [
        ClusterFit(model, stats)
        for model, stats in zip(models, np.split(products, ends))
    ]
