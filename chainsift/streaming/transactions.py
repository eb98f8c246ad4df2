"""Consumers of the transaction stream, which can deliver late and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from chainsift.defaults import CHAINS, CUTOFF
from chainsift.domain.addresses import normalize_addresses, listed_in
from chainsift.domain.chain import (
    EXTRACTED_FIELDS,
    get_direct_payments,
    extract_successful_transactions,
)
from chainsift.domain.predictions import rating
from chainsift.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_div
from chainsift.functions.verdicts import RISKY
from chainsift.operators.ordered import join_as_of
from chainsift.schemas import BIGINT, STRING, TABLES, select_fields, build_struct
from chainsift.sources.folders import materialize
from chainsift.sources.logs import BatchLog, KeyedLog
from chainsift.store import Store, as_log_rows
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

_RATING_SCHEMA = build_struct(
    address=STRING,
    block_timestamp=BIGINT,
    rating=build_struct(log_id=BIGINT, verdict=STRING),
)


def extracted_transactions(store: Store) -> BatchLog:
    """Return the incremental extract: one transaction per chain and hash, partitioned by chain."""
    schema = select_fields(TABLES["chain_transactions"], EXTRACTED_FIELDS)
    return BatchLog(
        store.root / "transactions", schema, ["chain_id"], time="block_timestamp"
    )


def start_transaction_extract(
    transactions: DataFrame,
    store: Store,
    senders: DataFrame,
    chains: Sequence[str] = CHAINS,
    cutoff: int = CUTOFF,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Merge successful transactions from ``senders`` addresses into ``extracted_transactions``."""
    extract_log = extracted_transactions(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sender_transactions = listed_in(batch, "from_address", senders).distinct()
        extract_log.append_unseen(sender_transactions, batch_id, ["chain_id", "hash"])

    recent_transactions = extract_successful_transactions(transactions, chains, cutoff)
    return start_foreach_batch(
        recent_transactions, store, "transaction_extract", trigger, process_batch
    )


def alerts(store: Store) -> BatchLog:
    """Return the log of payments to contracts rated risky at the time, with the rating's log id."""
    schema = build_struct(
        hash=STRING,
        sender=STRING,
        contract_address=STRING,
        block_timestamp=BIGINT,
        value_wei=STRING,
        log_id=BIGINT,
    )
    return BatchLog(store.root / "alerts", schema, time="block_timestamp")


def _get_ratings(prediction_log: DataFrame) -> DataFrame:
    # Block timestamps have second precision, so round the rating's effective time up to a second.
    effective_from = -floor_div(-unix_micros("scored_at"), MICROS_PER_SECOND)
    return normalize_addresses(prediction_log).select(
        "address", effective_from.alias("block_timestamp"), rating()
    )


def start_payment_alerts(
    transactions: DataFrame,
    store: Store,
    prediction_log: DataFrame | None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Populate ``alerts`` by joining each payment to the rating as of its block timestamp.

    Ratings come from the historical ``prediction_log``, then from the predictions in the store
    when the payment is processed. Each is copied once into a narrow table keyed by address.
    """
    alert_log = alerts(store)
    rating_log = KeyedLog(store.root / "ratings", _RATING_SCHEMA, "address")
    if prediction_log is not None:
        rating_log.seed(_get_ratings(prediction_log))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rating_log.follow(
            store.predictions,
            lambda predictions: _get_ratings(as_log_rows(predictions)),
        )
        payments = materialize(batch)
        ratings = rating_log.read(wanted=payments)
        rated_payments = join_as_of(
            payments,
            ratings,
            "address",
            "block_timestamp",
            "rating",
            F.max,
            SECONDS_PER_HOUR,
        )
        risky_payments = (
            rated_payments.filter(col("rating.verdict") == RISKY)
            .withColumns(
                {"contract_address": col("address"), "log_id": col("rating.log_id")}
            )
            .select(*alert_log.schema.names)
        )
        alert_log.append_unseen(risky_payments.distinct(), batch_id, ["hash"])

    payment_stream = get_direct_payments(transactions).withColumnRenamed(
        "receiver", "address"
    )
    return start_foreach_batch(
        payment_stream.drop("trace_index"),
        store,
        "payment_alerts",
        trigger,
        process_batch,
    )
