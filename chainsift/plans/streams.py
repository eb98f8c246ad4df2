"""Streaming jobs that run over archived tables until all available input is processed.

Each query starts from an empty store and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, length

from chainsift.domain.addresses import get_distinct_addresses
from chainsift.domain.enrichment import code_or_empty, supply_or_zero
from chainsift.domain.wallets import active_wallets
from chainsift.functions.times import utc_day
from chainsift.functions.verdicts import RISKY, prediction_to_verdict
from chainsift.operators.unions import union_with_label
from chainsift.schemas import PREDICTION
from chainsift.sources.folders import materialize, create_scratch_folder
from chainsift.sources.tables import Data, Tables, resolve_tables
from chainsift.store import Store
from chainsift.streaming import monitors, requests, transactions
from chainsift.streaming.addresses import refresh_address_book
from chainsift.streaming.landing import start_landing
from chainsift.streaming.runner import await_all
from chainsift.streaming.scoring import start_consumers, start_scoring


def _create_scratch_store(spark: SparkSession, data: Data) -> tuple[Tables, Store]:
    tables = resolve_tables(spark, data)
    return tables, Store(create_scratch_folder(spark), inherited=tables)


def stream_land(spark: SparkSession, data: Data) -> DataFrame:
    """Ingest the contract topic as one typed, unvalidated row per parseable record."""
    tables, store = _create_scratch_store(spark, data)
    start_landing(tables.stream("contract_messages"), store).awaitTermination()
    return store.landed().drop("arrived_at")


def stream_score(spark: SparkSession, data: Data) -> DataFrame:
    """Score the topic with the latest saved model. Logged addresses are not normalized."""
    tables, store = _create_scratch_store(spark, data)
    model = store.models.newest()
    start_scoring(tables.stream("contract_messages"), store, model).awaitTermination()
    return store.predictions.read().select("record_offset", *PREDICTION.names)


def stream_score_model_refresh(spark: SparkSession, data: Data) -> DataFrame:
    """Score each message with the model active at its arrival time and record the model version."""
    tables, store = _create_scratch_store(spark, data)
    start_scoring(tables.stream("contract_messages"), store).awaitTermination()
    predictions = store.predictions.read()
    return predictions.select("record_offset", "address", "model_version", "prediction")


def verdict_index_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Initialize the index from the prediction log, then upsert the topic's scored messages."""
    tables, store = _create_scratch_store(spark, data)
    store.adopt_log(tables["prediction_log"])
    model = store.models.newest()
    start_scoring(tables.stream("contract_messages"), store, model).awaitTermination()
    return store.index.read(
        "address",
        "prediction",
        "supply",
        "num_transactions",
        "num_internal_transactions",
        "origin",
        "origin_id",
    )


def stream_two_consumers(spark: SparkSession, data: Data) -> DataFrame:
    """Run the landing and scoring consumers concurrently and reconcile their daily row counts."""
    tables, store = _create_scratch_store(spark, data)
    await_all(
        start_consumers(
            tables.stream("contract_messages"), store, store.models.newest()
        )
    )
    predictions = store.predictions.read()
    stages = {
        "records": tables["contract_messages"],
        "landed": store.landed(),
        "scored": predictions,
        "risky": predictions.filter(prediction_to_verdict(col("prediction")) == RISKY),
    }
    return (
        union_with_label(
            {name: df.select("arrived_at") for name, df in stages.items()}, "stage"
        )
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(*[count_if(col("stage") == name).alias(name) for name in stages])
    )


def stream_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the topic, keeping the first valid message per contract and UTC day."""
    tables, store = _create_scratch_store(spark, data)
    monitors.start_daily_dedup(
        tables.stream("contract_messages"), store
    ).awaitTermination()
    return monitors.daily_firsts(store).read()


def stream_verdict_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the topic's risky, safe and rejected records per UTC hour of arrival."""
    tables, store = _create_scratch_store(spark, data)
    records = tables.stream("contract_messages")
    monitors.start_verdict_counts(
        records, store, store.models.newest()
    ).awaitTermination()
    return monitors.hourly_counts(store).read("hour_start", "risky", "safe", "rejected")


def stream_request_queue(spark: SparkSession, data: Data) -> DataFrame:
    """Enqueue each requested, unscored address once and return the outcome of every request."""
    tables, store = _create_scratch_store(spark, data)
    scored = materialize(get_distinct_addresses(tables["prediction_log"]))
    requests.start_request_queue(
        tables.stream("score_requests"), store, scored
    ).awaitTermination()
    return requests.request_outcomes(store)


def stream_request_match(spark: SparkSession, data: Data) -> DataFrame:
    """Match each scoring request to the first message for its address within a minute, if any."""
    tables, store = _create_scratch_store(spark, data)
    streams = tables.stream("score_requests"), tables.stream("contract_messages")
    requests.start_request_matching(*streams, store).awaitTermination()
    return requests.request_matches(store).read().drop("revision")


def stream_risky_tx_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Emit one alert for each payment to a contract that was rated risky at payment time."""
    tables, store = _create_scratch_store(spark, data)
    stream = tables.stream("chain_transactions")
    transactions.start_payment_alerts(
        stream, store, tables["prediction_log"]
    ).awaitTermination()
    return transactions.alerts(store).read()


def stream_tx_extract(spark: SparkSession, data: Data) -> DataFrame:
    """Build the transaction extract from the stream, deduplicated but otherwise unchanged."""
    tables, store = _create_scratch_store(spark, data)
    senders = materialize(get_distinct_addresses(active_wallets(tables["wallets"])))
    stream = tables.stream("chain_transactions")
    transactions.start_transaction_extract(stream, store, senders).awaitTermination()
    return transactions.extracted_transactions(store).read()


def stream_address_store(spark: SparkSession, data: Data) -> DataFrame:
    """Maintain transaction lists, bytecode and supply in a store keyed by address."""
    address_book = refresh_address_book(*_create_scratch_store(spark, data))
    return address_book.read(details=()).select(
        "address",
        col("tx.hash").alias("tx_hashes"),
        col("itx.hash").alias("itx_hashes"),
        length(code_or_empty()).alias("bytecode_length"),
        supply_or_zero().alias("supply"),
    )
