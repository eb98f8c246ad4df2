"""The k-means cluster model and its scoring expressions.

A model has only thirty parameters, so it is embedded in the query plan as a literal. Scoring uses
generated arithmetic expressions, needs no join, and is identical for batch and streaming.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    expr,
    from_json,
    get,
    lit,
    transform,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from chainsift.functions.bytecode import OPCODES
from chainsift.functions.kernels import Geometry, find_nearest_centres
from chainsift.functions.verdicts import RISKY, SAFE
from chainsift.schemas import BIGINT, DOUBLES, INTS, STRINGS, build_struct

FEATURE_INDICES = range(len(OPCODES))

# Names of the scaled count columns added by ``with_scaled_features``.
SCALED_COLUMNS = tuple(f"scaled_{opcode.lower()}" for opcode in OPCODES)

_MODEL_SCHEMA = build_struct(
    feature_std=DOUBLES,
    centres=ArrayType(DOUBLES),
    verdicts=STRINGS,
    version=BIGINT,
    saved_at=BIGINT,
)


@dataclass(frozen=True)
class ClusterModel:
    """A scaler, cluster centres in scaled coordinates, and the verdict of each cluster.

    ``version`` and ``saved_at`` (epoch microseconds) are set once the model is saved.
    """

    feature_std: Sequence[float]
    centres: Sequence[Sequence[float]]
    verdicts: Sequence[str] = (RISKY, SAFE)
    version: int | None = None
    saved_at: int | None = None

    @property
    def geometry(self) -> Geometry:
        return self.feature_std, self.centres

    def column(self) -> Column:
        """Return the model as a struct column with the same fields."""
        return _model_array([self])[0]

    def assign(self, df: DataFrame) -> DataFrame:
        """Apply ``assign_clusters`` with this model."""
        return assign_clusters(df, self.column(), len(self.centres))


def _model_array(models: Sequence[ClusterModel]) -> Column:
    return from_json(
        lit(json.dumps([asdict(model) for model in models])), ArrayType(_MODEL_SCHEMA)
    )


def model_as_of(models: Sequence[ClusterModel], timestamp: Column) -> Column:
    """Return the last of ``models`` saved at or before ``timestamp``, defaulting to the first."""
    candidates = _model_array(models)
    as_of = unix_micros(timestamp)
    eligible_indices = transform(
        candidates["saved_at"], lambda ts, i: when(ts <= as_of, i)
    )
    return candidates[zeroifnull(array_max(eligible_indices))]


def with_scaled_features(df: DataFrame, model: Column) -> DataFrame:
    """Add the ``model`` column and ``SCALED_COLUMNS``.

    Each count is divided by its standard deviation. Zero-variance features scale to 0.
    """
    terms = [
        (f"counts[{i}]", f"model.feature_std[{i}]", name)
        for i, name in enumerate(SCALED_COLUMNS)
    ]
    scaled = [
        f"IF({std} = 0, {n} * 0D, {n} / {std}) AS {name}" for n, std, name in terms
    ]
    return df.withColumn("model", model).selectExpr("*", *scaled)


def squared_distance(point: str) -> Column:
    """Return the squared distance from ``SCALED_COLUMNS`` to ``point``, a SQL array expression."""
    return expr(
        " + ".join(
            f"pow({name} - {point}[{i}], 2)" for i, name in enumerate(SCALED_COLUMNS)
        )
    )


def assign_clusters(df: DataFrame, model: Column, k: int = 2) -> DataFrame:
    """Add ``model``, the nearest ``cluster``, its ``verdict`` and the squared distance as ``cost``.

    Ties go to the lowest cluster index, and null ``counts`` give nulls. ``model`` has ``k``
    clusters and may differ from row to row.
    """
    distances = array(
        *[squared_distance(f"model.centres[{cluster}]") for cluster in range(k)]
    )
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return (
        with_scaled_features(df, model)
        .withColumn("distances", distances)
        .withColumns({"cluster": nearest, "cost": array_min("distances")})
        .withColumn("verdict", get("model.verdicts", "cluster"))
        .drop("distances", *SCALED_COLUMNS)
    )


def predict_cluster_per_model(models: Sequence[ClusterModel]) -> Column:
    """Return an array of each model's predicted cluster. ``counts`` must not be null."""
    geometries = [model.geometry for model in models]

    @arrow_udf(INTS)
    def predict_clusters(batch: pa.Array) -> pa.Array:
        return find_nearest_centres(batch, geometries)

    return predict_clusters("counts")
