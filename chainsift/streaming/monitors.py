"""Additional consumers of the contract topic: daily deduplication and live verdict counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.messages import validate_records, get_valid_messages
from chainsift.functions.payloads import message_fields
from chainsift.functions.times import utc_day
from chainsift.functions.verdicts import RISKY, SAFE
from chainsift.models.clusters import ClusterModel
from chainsift.operators.keyed import earliest_per_key
from chainsift.schemas import (
    BIGINT,
    DATE,
    RECORD_POSITION,
    STRING,
    TIMESTAMP,
    build_struct,
)
from chainsift.sources.folders import materialize
from chainsift.sources.logs import KeyedTable
from chainsift.store import Store
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)
from chainsift.streaming.scoring import with_verdicts

_CONTRACT_DAY_SCHEMA = build_struct(address=STRING, arrival_day=DATE)


def daily_firsts(store: Store) -> KeyedTable:
    """Return the table holding the lowest-offset valid message per contract and UTC day."""
    schema = build_struct(_CONTRACT_DAY_SCHEMA, RECORD_POSITION, supply=STRING)
    folder = store.root / "daily_firsts"
    return KeyedTable(
        folder, schema, _CONTRACT_DAY_SCHEMA.names, ["record_offset"], earliest=True
    )


def start_daily_dedup(
    records: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate messages by contract and UTC day, upserting the earliest into ``daily_firsts``.

    Records may be read out of order: a late record with a lower offset replaces the stored one.
    """
    target_table = daily_firsts(store)
    keys = _CONTRACT_DAY_SCHEMA.names

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        earliest = materialize(earliest_per_key(batch, keys, ["record_offset"]))
        stored_offsets = target_table.read(
            *keys, "record_offset", wanted=earliest
        ).toDF(*keys, "lowest")
        is_new_or_earlier = col("lowest").isNull() | (
            col("record_offset") < col("lowest")
        )
        target_table.merge(
            earliest.join(stored_offsets, keys, "left").filter(is_new_or_earlier),
            batch_id,
        )

    messages = normalize_addresses(
        get_valid_messages(records, message_fields("supply"))
    )
    dated_messages = messages.withColumn("arrival_day", utc_day("arrived_at")).select(
        *target_table.schema.names
    )
    return start_foreach_batch(
        dated_messages, store, "daily_dedup", trigger, process_batch
    )


def hourly_counts(store: Store) -> KeyedTable:
    """Return counts per UTC arrival hour. Counts only grow, so the highest total is the latest."""
    count_fields = dict.fromkeys(("risky", "safe", "rejected", "records"), BIGINT)
    schema = build_struct(hour_start=TIMESTAMP, **count_fields)
    return KeyedTable(store.root / "hourly_counts", schema, ["hour_start"], ["records"])


def start_verdict_counts(
    records: DataFrame,
    store: Store,
    model: ClusterModel,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Count verdicts per hour and upsert the totals into ``hourly_counts``.

    No watermark is set, so late records are still counted. The state is one small row per hour.
    """
    counts = (
        with_verdicts(validate_records(records), model.column())
        .groupBy(window("arrived_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count_if(col("verdict") == RISKY).alias("risky"),
            count_if(col("verdict") == SAFE).alias("safe"),
            count("reason").alias("rejected"),
            count("*").alias("records"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch: streaming state only advances on evaluation.
        hourly_counts(store).merge(materialize(batch), batch_id)

    return start_foreach_batch(
        counts, store, "verdict_counts", trigger, process_batch, "update"
    )
