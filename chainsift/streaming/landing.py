"""Ingest the contract topic into a landing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from chainsift.domain.messages import decode, clear_decoded_payloads
from chainsift.store import LANDED, QUARANTINED, Store
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def start_landing(
    records: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append decoded records to ``store.landed()`` and malformed ones to ``store.unreadable()``.

    Both are partitions of the same table, so each record is parsed once and the two outputs are
    committed atomically, exactly once.
    """
    outcome = when(col("reason").isNull(), LANDED).otherwise(QUARANTINED)
    decoded = clear_decoded_payloads(decode(records)).withColumn("outcome", outcome)
    return start_foreach_batch(decoded, store, "landing", trigger, store.arrivals.merge)
