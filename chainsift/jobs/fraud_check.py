"""The end-to-end pipeline, for deployments that run it as a single scheduled job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from chainsift.domain.enrichment import build_messages
from chainsift.domain.requests import answer_requests
from chainsift.jobs.publishing import newest_creations, take_requests
from chainsift.jobs.training import Trainer, load_landed_points
from chainsift.operators.unions import union_all
from chainsift.session import run_concurrently
from chainsift.sources.sinks import Index
from chainsift.sources.tables import Tables
from chainsift.sources.topics import Topic
from chainsift.store import Store
from chainsift.streaming.landing import start_landing
from chainsift.streaming.scoring import start_scoring


def run_fraud_check(
    tables: Tables, topic: Topic, store: Store, indexes: Sequence[Index] = ()
) -> DataFrame:
    """Publish, land, train and score, then return the responses to all verdict requests.

    Stages exchange data through the topic or the store, just as when they run as separate jobs.
    """
    requests = tables["score_requests"]
    scored = store.index.read("address")
    rejects = store.rejected_requests_folder
    tasks = [
        partial(newest_creations, tables),
        partial(take_requests, requests, scored, rejects),
    ]
    contracts = union_all(
        df.select("address") for df in run_concurrently(tables.spark, tasks)
    )
    # Publish discovered and requested contracts together so they share scans of the chain data.
    topic.publish(build_messages(contracts, tables))
    start_landing(topic.stream(), store).awaitTermination()
    Trainer(load_landed_points(store), store.models).train()
    model = store.models.newest()
    ordered_by_time = topic.ordered_by_time
    start_scoring(
        topic.stream(), store, model, indexes, ordered_by_time=ordered_by_time
    ).awaitTermination()
    return answer_requests(requests, store.verdicts())
