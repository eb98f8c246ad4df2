"""Score contract messages as they arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.messages import (
    filter_accepted,
    rejected,
    validate_records,
    clear_decoded_payloads,
)
from chainsift.functions.bytecode import opcode_counts
from chainsift.functions.payloads import list_lengths, message_fields, transaction_times
from chainsift.functions.verdicts import verdict_to_prediction
from chainsift.models.clusters import ClusterModel, assign_clusters, model_as_of
from chainsift.operators.keyed import latest_per_key
from chainsift.sources.folders import materialize
from chainsift.sources.sinks import Index
from chainsift.store import INDEX_ORDER, Store
from chainsift.streaming.landing import start_landing
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def with_verdicts(validated: DataFrame, model: Column) -> DataFrame:
    """Assign validated records to clusters. Those with a ``reason`` get a null ``verdict``."""
    code = when(col("reason").isNull(), col("code"))
    return assign_clusters(validated.withColumn("counts", opcode_counts(code)), model)


def score_records(records: DataFrame, model: Column) -> DataFrame:
    """Return a prediction log row per record, or its ``payload`` and ``reason`` if rejected."""
    validated = validate_records(
        records, message_fields("supply", "tx", "itx", entry=["timeStamp"])
    )
    return with_verdicts(clear_decoded_payloads(validated), model).select(
        *records.columns,
        "reason",
        "address",
        "supply",
        transaction_times(),
        verdict_to_prediction(col("verdict")).alias("prediction"),
        *list_lengths(),
        col("model.version").alias("model_version"),
        current_timestamp().alias("scored_at"),
    )


def _build_index_entries(predictions: DataFrame) -> DataFrame:
    entries = normalize_addresses(predictions).withColumnRenamed(
        "record_offset", "origin_id"
    )
    latest = latest_per_key(entries, ["address"], ["recency", "origin_id"])
    return latest.withColumn("origin", lit("topic"))


def _model_at_arrival(records: DataFrame, store: Store) -> Column:
    """Return each record's model as of arrival, loading only versions active in the time range."""
    arrival_micros = unix_micros("arrived_at")
    time_range = records.agg(
        zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    ).first()
    return model_as_of(store.models.in_force(*time_range), col("arrived_at"))


def start_scoring(
    records: DataFrame,
    store: Store,
    model: ClusterModel | None = None,
    indexes: Sequence[Index] = (),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ordered_by_time: bool = False,
) -> StreamingQuery:
    """Log a prediction for each valid record, quarantine invalid records, and update the index.

    Without a fixed ``model``, every batch reloads the store's models and scores each record with
    the version active at its arrival. ``indexes`` are updated in addition to the store's index.
    Each address keeps its highest-offset record, or its latest record if ``ordered_by_time``.

    The log is written first and the indexes are updated from the logged rows. After a failure
    between the writes, they therefore stay consistent with the log even if the model has changed.
    """
    recency = unix_micros("arrived_at") if ordered_by_time else col("record_offset")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_records(
            batch, model.column() if model else _model_at_arrival(batch, store)
        )
        scored = scored.withColumn("recency", recency).persist()
        try:
            logged_predictions = store.predictions.append(
                filter_accepted(scored), batch_id
            )
            store.unscorable.append(rejected(scored), batch_id)
        finally:
            scored.unpersist()
        entries = _build_index_entries(logged_predictions)
        if indexes:
            # External indexes are last-write-wins, so filter out stale late-arriving records.
            existing = store.index.read(wanted=normalize_addresses(logged_predictions))
            combined = entries.select(*existing.columns).unionByName(existing)
            latest_entries = materialize(
                latest_per_key(combined, ["address"], INDEX_ORDER)
            )
            for index in indexes:
                index.merge(latest_entries, batch_id)
        store.index.merge(entries, batch_id)

    if model is None:
        # Fail fast on a missing model instead of waiting for the first record.
        store.models.newest()
    return start_foreach_batch(records, store, "scoring", trigger, process_batch)


def start_consumers(
    records: DataFrame,
    store: Store,
    model: ClusterModel | None = None,
    indexes: Sequence[Index] = (),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Start scoring and landing as independent queries that each consume the whole topic."""
    return [
        start_scoring(records, store, model, indexes, trigger),
        start_landing(records, store, trigger),
    ]
