"""Train the scoring model on decoded messages, such as the landed table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_seconds

from chainsift.domain.messages import extract_message_features
from chainsift.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, floor_div
from chainsift.models.clusters import ClusterModel
from chainsift.models.fits import ClusterFit
from chainsift.models.registry import ModelRegistry
from chainsift.models.training import fit_clusters, fit_history, refine_clusters
from chainsift.store import LANDED, Store


def build_nightly_points(messages: DataFrame) -> DataFrame:
    """Aggregate all valid messages, including duplicates, into weighted training points.

    A point's ``time`` is the UTC midnight at the end of its arrival date, in epoch seconds.
    """
    day_end = (
        floor_div(unix_seconds("arrived_at"), SECONDS_PER_DAY) + 1
    ) * SECONDS_PER_DAY
    features = extract_message_features(messages, "arrived_at")
    return features.groupBy(day_end.alias("time"), "counts").agg(
        count("*").alias("weight")
    )


def load_landed_points(store: Store) -> DataFrame:
    """Load points for all landed messages. They are persisted, so only new messages are decoded."""
    is_landed = col("outcome") == LANDED
    store.points.follow(
        store.arrivals,
        lambda arrivals: build_nightly_points(arrivals.filter(is_landed)),
    )
    return store.points.read()


class Trainer:
    """Fits and saves models on the output of ``build_nightly_points``.

    The points should be materialized. Models fitted from scratch take their cluster labels from
    the registry.
    """

    def __init__(self, points: DataFrame, registry: ModelRegistry):
        self.points = points
        self._registry = registry

    def train(self) -> ClusterModel:
        """Fit the scaler and clusters from scratch and save them as the current model."""
        return self._registry.save(*self._registry.named([fit_clusters(self.points)]))

    def warm_start(self) -> ClusterFit:
        """Refit from the current model's centres and save the result as the next version."""
        initial_model = replace(self._registry.newest(), version=None, saved_at=None)
        (fit,) = refine_clusters(self.points, [initial_model], tolerance=0)
        return replace(fit, model=self._registry.save(fit.model))

    def nights(self) -> list[int]:
        """Return the sorted end-of-day cutoffs (UTC midnight) of all days with training data."""
        return sorted(
            row.time for row in self.points.select("time").distinct().collect()
        )

    def train_nights(self, cutoffs: Sequence[int]) -> list[ClusterFit]:
        """Fit a model on all data before each nightly cutoff and save it, versioned by that cutoff.

        The fits share their passes over the data, so a backfill needs no more scans than one night.
        """
        fits = fit_history(self.points, cutoffs)
        labelled_models = self._registry.named([fit.model for fit in fits])
        models = [
            replace(m, version=cutoff, saved_at=cutoff * MICROS_PER_SECOND)
            for m, cutoff in zip(labelled_models, cutoffs)
        ]
        if models:
            self._registry.save_all(models)
        return [replace(fit, model=model) for fit, model in zip(fits, models)]

    def train_due_nights(self, now: float) -> list[ClusterFit]:
        """Backfill a model for each completed day with messages since the last saved model."""
        last_saved = self._registry.last_saved() or 0
        return self.train_nights(
            [cutoff for cutoff in self.nights() if last_saved < cutoff <= now]
        )
