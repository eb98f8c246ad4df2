"""Publish each contract on creation, and again when its bytecode appears in the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.chain import is_creation, on_chain
from chainsift.domain.contracts import with_valid_code
from chainsift.domain.enrichment import code_or_empty
from chainsift.operators.packing import aggregate_max_packed, join_packed
from chainsift.operators.unions import union_allow_missing
from chainsift.schemas import BOOLEAN, STRING, build_struct
from chainsift.sources.folders import materialize
from chainsift.sources.formats import HEX_PARQUET
from chainsift.sources.logs import WideLog
from chainsift.sources.tables import Tables
from chainsift.sources.topics import Topic
from chainsift.store import Store
from chainsift.streaming.addresses import refresh_address_book
from chainsift.streaming.requests import find_queued_addresses
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def _aggregate_by_address(
    sightings: DataFrame, by: Sequence[str] = ("address",)
) -> DataFrame:
    return aggregate_max_packed(
        sightings, by, "bytecode", bool_or("created").alias("created")
    )


def discoveries(store: Store) -> WideLog:
    """Return the log of each address's ``created`` flag and maximum valid bytecode, if any."""
    schema = build_struct(address=STRING, created=BOOLEAN, bytecode=STRING)
    return WideLog(store.root / "discoveries", schema, "address", _aggregate_by_address)


def _get_contracts_to_publish(updates: DataFrame, store: Store) -> DataFrame:
    """Return the ``address`` and ``bytecode`` of contracts whose updates require a new message."""
    existing = discoveries(store).read(wanted=updates)
    previous = existing.select("address", struct("created", "bytecode").alias("before"))
    requested = find_queued_addresses(updates, store).select(
        "address", lit(True).alias("requested")
    )
    merged_columns = {
        name: greatest(name, f"before.{name}") for name in ("created", "bytecode")
    }
    is_new = col("created") & ~col("before.created").eqNullSafe(True)
    has_new_code = code_or_empty("bytecode") != code_or_empty("before.bytecode")
    return (
        join_packed(updates, previous, "address")
        .join(requested, "address", "left")
        .withColumns(merged_columns)
        .filter(is_new | (has_new_code & (col("created") | col("requested"))))
        .select("address", code_or_empty("bytecode").alias("bytecode"))
    )


def start_discovery(
    tables: Tables, topic: Topic, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Publish each contract once on creation, even without bytecode, and on every bytecode change.

    Republishing replaces verdicts based on missing bytecode, and also covers requested contracts.
    A contract's bytecode is the lexicographic maximum of its valid values, defaulting to ``0x``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(_aggregate_by_address(batch), HEX_PARQUET)
        to_publish = materialize(_get_contracts_to_publish(updates, store), HEX_PARQUET)
        if not to_publish.isEmpty():
            messages = refresh_address_book(tables, store).messages_with_code(
                to_publish
            )
            topic.publish(messages, f"discovery-{batch_id}")
        # Update the state last, so a batch that fails before publishing still publishes on replay.
        discoveries(store).merge(updates, batch_id)

    creations = on_chain(tables.stream("chain_transactions")).filter(is_creation())
    creations = creations.select(col("receipt_contract_address").alias("address"))
    valid_contracts = with_valid_code(on_chain(tables.stream("smart_contracts")))
    events = normalize_addresses(
        union_allow_missing([creations, valid_contracts.select("address", "bytecode")])
    )
    events = events.withColumn("created", col("bytecode").isNull())
    return start_foreach_batch(events, store, "discovery", trigger, process_batch)
