"""Helpers for starting and awaiting streaming queries."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainsift.sources.folders import scratch_scope
from chainsift.store import Store

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, bool | str]

_log = logging.getLogger(__name__)


def every(seconds: int) -> Trigger:
    """Return an epoch-aligned processing-time trigger. A daily interval fires at UTC midnight."""
    return {"processingTime": f"{seconds} seconds"}


AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
LIVE_TRIGGER = every(1)


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    job_name: str,
    trigger: Trigger,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch``, which must tolerate a replay of its last batch.

    The query is checkpointed in the store under ``job_name``.
    """

    def process_batch_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)
        _log.info("%s has handled batch %d", job_name, batch_id)

    return (
        stream.writeStream.queryName(f"{job_name} ({store.root.path})")
        .option("checkpointLocation", store.checkpoint(job_name))
        .trigger(**trigger)
        .outputMode(output_mode)
        .foreachBatch(process_batch_in_scope)
        .start()
    )


def await_first_batch(query: StreamingQuery) -> None:
    """Block until the query has processed a batch or terminated. Raise if it fails."""
    while not query.awaitTermination(0.1) and not query.recentProgress:
        pass


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to terminate, even if some fail, then raise the first error, if any."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
