"""Versioned registry for the two-cluster model. The highest version is the current one."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from chainsift.domain.contracts import extract_contract_features
from chainsift.errors import SetupError
from chainsift.functions.times import MICROS_PER_SECOND
from chainsift.functions.verdicts import RISKY
from chainsift.models.clusters import FEATURE_INDICES, ClusterModel
from chainsift.models.training import assign_cluster_verdicts
from chainsift.operators.unions import union_allow_missing
from chainsift.schemas import BIGINT, DOUBLES, STRINGS, TABLES, build_struct
from chainsift.sources.folders import Folder
from chainsift.sources.literals import literal_table
from chainsift.sources.logs import KeyedTable

_SAVED_MODEL_SCHEMA = build_struct(TABLES["saved_models"], verdicts=STRINGS)
_NUMERIC_FIELDS_SCHEMA = build_struct(
    model_version=BIGINT,
    saved_at=BIGINT,
    feature_std=DOUBLES,
    centre_0=DOUBLES,
    centre_1=DOUBLES,
)

_log = logging.getLogger(__name__)


def load_all_models(table: DataFrame) -> list[ClusterModel]:
    """Load all saved models in ascending version order. Raise ``SetupError`` if there are none."""
    verdict_cols = ["verdicts"] if "verdicts" in table.columns else []
    rows = table.select(
        "feature_std",
        array("centre_0", "centre_1").alias("centres"),
        col("model_version").alias("version"),
        unix_micros("saved_at").alias("saved_at"),
        *verdict_cols,
    ).collect()
    if not rows:
        raise SetupError("no model has been saved yet")
    return sorted(
        (ClusterModel(**row.asDict()) for row in rows), key=lambda model: model.version
    )


def _models_to_dataframe(
    spark: SparkSession, models: Sequence[ClusterModel]
) -> DataFrame:
    rows = [
        (m.version, m.saved_at, m.feature_std, *m.centres, m.verdicts) for m in models
    ]
    table = literal_table(
        spark, rows, build_struct(_NUMERIC_FIELDS_SCHEMA, verdicts=STRINGS)
    )
    return table.withColumn("saved_at", timestamp_micros("saved_at"))


def load_latest_model(table: DataFrame) -> ClusterModel:
    """Load the highest version from a table of saved models."""
    return load_all_models(table.orderBy(desc("model_version")).limit(1))[0]


def load_spark_ml_model(scaler_path: str, kmeans_path: str) -> ClusterModel:
    """Load a model from a saved ``StandardScalerModel`` and ``KMeansModel`` of opcode counts."""
    scaler = StandardScalerModel.load(scaler_path)
    kmeans = KMeansModel.load(kmeans_path)
    centres = np.array(kmeans.clusterCenters())
    if scaler.getWithMean() or not scaler.getWithStd():
        raise SetupError("the scaler must divide by the deviations without centring")
    if (
        centres.shape != (2, len(FEATURE_INDICES))
        or kmeans.getDistanceMeasure() != "euclidean"
    ):
        raise SetupError(
            f"the model must have two Euclidean clusters of {len(FEATURE_INDICES)} features"
        )
    return ClusterModel(scaler.std.toArray().tolist(), centres.tolist())


class ModelRegistry:
    """A folder-backed model store. Saves are atomic upserts keyed by version.

    ``inherited`` reads a table of externally stored models to include in the registry. Their
    clusters have no verdicts, so ``named`` assigns them on first load.
    """

    def __init__(
        self, folder: Folder, inherited: Callable[[], DataFrame] | None = None
    ):
        self._own = KeyedTable(
            folder,
            build_struct(_SAVED_MODEL_SCHEMA, revision=BIGINT),
            ["model_version"],
            ["revision"],
        )
        self._inherited = inherited
        self._contracts: Callable[[], DataFrame] | None = None
        self._inherited_verdicts: dict[int, Sequence[str]] = {}
        self._saving = threading.Lock()

    def use_labels(self, read_contracts: Callable[[], DataFrame]) -> None:
        """Set the contract registry whose labels determine verdicts, and clear cached verdicts."""
        self._contracts, self._inherited_verdicts = read_contracts, {}

    def named(self, models: Sequence[ClusterModel]) -> list[ClusterModel]:
        """Return the models with label-derived verdicts. Without labels, cluster 0 is risky."""
        if self._contracts is None or not models:
            return [
                replace(model, verdicts=list(ClusterModel.verdicts)) for model in models
            ]
        labelled = self._contracts().filter(col("is_malicious").isNotNull())
        return assign_cluster_verdicts(
            extract_contract_features(labelled, "is_malicious"), models
        )

    def _table(self) -> DataFrame:
        local_df = self._own.read(*_SAVED_MODEL_SCHEMA.names)
        if self._inherited is None:
            return local_df
        return union_allow_missing(
            [local_df, self._inherited().join(local_df, "model_version", "left_anti")]
        )

    def _with_verdicts(self, models: Sequence[ClusterModel]) -> list[ClusterModel]:
        cache = self._inherited_verdicts
        uncached = [
            model
            for model in models
            if not model.verdicts and model.version not in cache
        ]
        cache |= {model.version: model.verdicts for model in self.named(uncached)}
        return [replace(m, verdicts=m.verdicts or cache[m.version]) for m in models]

    def newest(self) -> ClusterModel:
        return self._with_verdicts([load_latest_model(self._table())])[0]

    def all(self) -> list[ClusterModel]:
        return self._with_verdicts(load_all_models(self._table()))

    def in_force(self, start_micros: int, end_micros: int) -> list[ClusterModel]:
        """Load the models ``model_as_of`` needs for a time range given in epoch microseconds."""
        table = self._table()
        version = col("model_version")
        saved_at = unix_micros("saved_at")
        version_at_start = F.max(when(saved_at <= start_micros, version))
        (min_version,) = table.agg(coalesce(version_at_start, F.min(version))).first()
        in_range = (version == min_version) | (
            (version > min_version) & (saved_at <= end_micros)
        )
        return self._with_verdicts(load_all_models(table.filter(in_range)))

    def table(self) -> DataFrame:
        """Return one row per version, reordered so that cluster 0 is risky, as reports assume."""
        models = [] if self.last_saved() is None else self.all()
        risky_first = [
            m if m.verdicts[0] == RISKY else replace(m, centres=m.centres[::-1])
            for m in models
        ]
        return _models_to_dataframe(self._own.folder.spark, risky_first).drop(
            "verdicts"
        )

    def last_saved(self) -> int | None:
        """Return the latest save time in epoch seconds, or None if the registry is empty."""
        return self._table().agg(unix_seconds(F.max("saved_at"))).first()[0]

    def save_all(self, models: Sequence[ClusterModel]) -> None:
        """Save the models atomically. Each must have ``version`` and ``saved_at`` set."""
        with self._saving:
            revision = (self._own.last_batch() or 0) + 1
            df = _models_to_dataframe(self._own.folder.spark, models).coalesce(1)
            self._own.merge(
                df.withColumn("revision", lit(revision).cast(BIGINT)), revision
            )
        _log.info(
            "saved versions %s in %s",
            [m.version for m in models],
            self._own.folder.path,
        )

    def save(self, model: ClusterModel) -> ClusterModel:
        """Save a model under its version, or as the new current version if it has none.

        New versions are epoch seconds, so that nightly and ad hoc models sort chronologically.
        """
        now = time.time_ns() // 1_000
        if model.version is None:
            next_version = greatest(
                F.max("model_version") + 1, lit(now // MICROS_PER_SECOND)
            )
            model = replace(model, version=self._table().agg(next_version).first()[0])
        if model.saved_at is None:
            model = replace(model, saved_at=now)
        self.save_all([model])
        return model
