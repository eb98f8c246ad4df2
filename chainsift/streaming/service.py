"""Long-running service: five streaming queries in one application, sharing a topic and a store."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsift.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from chainsift.jobs.training import Trainer, load_landed_points
from chainsift.sources.sinks import Index
from chainsift.sources.tables import Tables
from chainsift.sources.topics import Topic
from chainsift.store import Store
from chainsift.streaming.discovery import start_discovery
from chainsift.streaming.landing import start_landing
from chainsift.streaming.requests import start_request_desk
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    await_all,
    await_first_batch,
    every,
    start_foreach_batch,
)
from chainsift.streaming.scoring import start_scoring


class Service:
    """Run landing, scoring and requests continuously, discovery hourly and retraining at midnight.

    Use as a context manager to stop the queries on exit. The store needs an initial model, either
    its own or inherited. The registry's labels determine which cluster of a model is risky.
    """

    def __init__(
        self,
        tables: Tables,
        topic: Topic,
        store: Store,
        indexes: Sequence[Index] = (),
        trigger: Trigger = LIVE_TRIGGER,
    ):
        self._tables = tables
        self._topic = topic
        self._store = store
        self._indexes = indexes
        self._trigger = trigger
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "Service":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries.values():
            query.stop()

    def _start_retraining(self) -> StreamingQuery:
        """Train any nightly models that are due, at startup and at every UTC midnight."""
        store = self._store

        def retrain(tick: DataFrame, batch_id: int) -> None:
            Trainer(load_landed_points(store), store.models).train_due_nights(
                time.time()
            )

        ticks = store.root.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return start_foreach_batch(
            ticks, store, "retraining", every(SECONDS_PER_DAY), retrain
        )

    def _catch_up_and_go_on(self, **jobs: Callable[..., StreamingQuery]) -> None:
        """Drain the backlogs in back-to-back batches, then restart each job on its usual trigger."""
        for job_name, start_query in jobs.items():
            self.queries[job_name] = start_query(trigger=AVAILABLE_NOW_TRIGGER)
        await_all(self.queries[job_name] for job_name in jobs)
        for job_name, start_query in jobs.items():
            self.queries[job_name] = start_query(
                trigger=(
                    every(SECONDS_PER_HOUR)
                    if job_name == "discovery"
                    else self._trigger
                )
            )

    def start(self) -> None:
        """Start all five jobs from their checkpoints and return once they have caught up.

        Landing and discovery start first, then the nightly model backfill, scoring and requests.
        This ensures each record gets the correct model and nothing already in the topic is queued.
        """
        tables = self._tables
        topic = self._topic
        store = self._store
        store.models.use_labels(lambda: tables["smart_contracts"])
        options = {"indexes": self._indexes, "ordered_by_time": topic.ordered_by_time}

        self._catch_up_and_go_on(
            landing=partial(start_landing, topic.stream(), store),
            discovery=partial(start_discovery, tables, topic, store),
        )
        self.queries["retraining"] = self._start_retraining()
        await_first_batch(self.queries["retraining"])
        self._catch_up_and_go_on(
            scoring=partial(start_scoring, topic.stream(), store, **options)
        )
        self._catch_up_and_go_on(
            requests=partial(start_request_desk, tables, topic, store)
        )

    def settle(self) -> None:
        """Block until all requests and records are processed, which requires a pause in input."""
        for job_name in ("requests", "landing", "scoring"):
            self.queries[job_name].processAllAvailable()

    def wait(self) -> None:
        """Block until any query terminates. Raise if it failed."""
        while all(query.isActive for query in self.queries.values()):
            time.sleep(1)
        await_all(query for query in self.queries.values() if not query.isActive)
