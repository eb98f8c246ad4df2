"""Supervised risk scoring with logistic regression on log-transformed opcode counts."""

import logging
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    log1p,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from chainsift.models.clusters import FEATURE_INDICES
from chainsift.models.fits import build_weighted_points
from chainsift.schemas import DOUBLE, DOUBLES, build_struct
from chainsift.session import run_concurrently
from chainsift.sources.folders import Folder
from chainsift.sources.literals import literal_table
from chainsift.sources.sinks import Dataset

NUM_FOLDS = 5

# L2 regularisation acts as a fixed prior, so its effect shrinks as the labelled set grows.
_PRIOR_WEIGHT = 30

_SAVED_MODEL_SCHEMA = build_struct(
    coefficients=DOUBLES, intercept=DOUBLE, held_out_auc=DOUBLE
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model. ``held_out_auc`` is None unless both classes had labels."""

    coefficients: Sequence[float]
    intercept: float
    held_out_auc: float | None = None

    def risk_score(self) -> Column:
        """Score a row's ``counts`` from 0 to 1, where higher means fraud is more likely."""
        terms = (
            f"{weight!r}D * log1p(counts[{i}])"
            for i, weight in enumerate(self.coefficients)
        )
        return 1 / (1 + exp(-(expr(" + ".join(terms)) + self.intercept)))

    def save(self, folder: Folder) -> None:
        Dataset(folder, _SAVED_MODEL_SCHEMA).replace(
            literal_table(folder.spark, [astuple(self)], _SAVED_MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, folder: Folder) -> "RiskModel":
        return cls(*Dataset(folder, _SAVED_MODEL_SCHEMA).read().first())


def _fold() -> Column:
    """Assign a fold by hashing ``counts``, so duplicate bytecode can't leak labels across folds."""
    return pmod(xxhash64("counts"), NUM_FOLDS)


def _sample_weight() -> Column:
    """Down-weight duplicates so that one heavily cloned contract can't dominate the model."""
    return sqrt("weight")


def _fit(points: DataFrame, totals: Sequence[Row], folds: set[int]) -> RiskModel:
    """Fit a model on ``folds`` with balanced class weights, so a score of 0.5 is neutral."""
    malicious, benign = (
        math.fsum(
            t.evidence for t in totals if t.fold in folds and t.is_malicious == label
        )
        for label in (True, False)
    )
    if not (malicious and benign):
        # Without both classes, fall back to predicting the smoothed malicious rate for every row.
        return RiskModel(
            [0.0 for _ in FEATURE_INDICES], math.log((malicious + 1) / (benign + 2))
        )
    class_total = when(col("is_malicious"), malicious).otherwise(benign)
    train_df = points.filter(col("fold").isin(folds)).select(
        array_to_vector(transform("counts", log1p)).alias("features"),
        col("is_malicious").cast("double").alias("label"),
        (_sample_weight() * (malicious + benign) / class_total).alias("weight"),
    )
    # With ten features, the GLM's Newton solver needs far fewer passes than ``LogisticRegression``.
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=_PRIOR_WEIGHT / (malicious + benign),
        weightCol="weight",
    )
    fitted = regression.fit(train_df)
    # Round for reproducibility: later digits depend on the order in which task sums are merged.
    return RiskModel(
        fitted.coefficients.toArray().round(8).tolist(), round(fitted.intercept, 8)
    )


def fit_risk_model(df: DataFrame) -> tuple[RiskModel, Column]:
    """Fit a model that predicts ``is_malicious`` from ``counts``, ignoring unlabelled rows.

    Returns the model trained on all labelled rows, and an expression that scores each row with the
    model trained without its fold. ``held_out_auc`` is computed from these out-of-fold scores.
    """
    labelled = df.filter(col("is_malicious").isNotNull())
    points = build_weighted_points(labelled, "is_malicious").withColumn("fold", _fold())
    totals = points.groupBy("fold", "is_malicious").agg(
        F.sum(_sample_weight()).alias("evidence")
    )
    totals = totals.collect()

    all_folds = set(range(NUM_FOLDS))
    training_folds = [all_folds, *(all_folds - {fold} for fold in range(NUM_FOLDS))]
    fit_tasks = [partial(_fit, points, totals, folds) for folds in training_folds]
    final_model, *fold_models = run_concurrently(df.sparkSession, fit_tasks)
    held_out_score = coalesce(
        *[
            when(_fold() == fold, model.risk_score())
            for fold, model in enumerate(fold_models)
        ]
    )

    if len({total.is_malicious for total in totals}) == 2:
        scored = points.withColumns(
            {"score": held_out_score, "label": col("is_malicious").cast("int")}
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="weight", numBins=0
        )
        final_model = replace(final_model, held_out_auc=evaluator.evaluate(scored))
        _log.info(
            "area under the ROC curve on held-out labels: %.3f",
            final_model.held_out_auc,
        )
    return final_model, held_out_score
