"""Discover new contracts and build their messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from chainsift.defaults import DISCOVERY_SIZE, LIST_CAP, SCORED_CHAIN
from chainsift.domain.addresses import (
    get_distinct_addresses,
    normalize_addresses,
    not_listed,
    only_listed,
)
from chainsift.domain.chain import creations, newest_first_order, on_chain, receiver
from chainsift.domain.enrichment import build_transaction_lists
from chainsift.domain.messages import (
    explode_entries,
    get_decoded_messages,
    get_valid_messages,
)
from chainsift.functions.payloads import (
    LIST_NAMES,
    list_lengths,
    message_fields,
    transaction_times,
)
from chainsift.functions.times import SECONDS_PER_HOUR, day_of_epoch, floor_div
from chainsift.jobs.publishing import publish_newest, publish_registry
from chainsift.operators.leaderboard import find_top_n_intervals
from chainsift.operators.ordered import exact_median
from chainsift.sources.folders import materialize, create_scratch_folder
from chainsift.sources.tables import Data, resolve_tables
from chainsift.sources.topics import FolderTopic


def discover_contracts(
    spark: SparkSession,
    data: Data,
    chain: str = SCORED_CHAIN,
    max_contracts: int = DISCOVERY_SIZE,
    list_cap: int = LIST_CAP,
) -> DataFrame:
    """Publish the newest contracts with bytecode, supply and transactions; return the messages."""
    topic = FolderTopic(create_scratch_folder(spark))
    publish_newest(resolve_tables(spark, data), topic, chain, max_contracts, list_cap)
    messages = get_decoded_messages(topic.read())
    return messages.select("address", "bytecode", "supply", "tx", "itx", "timestamp")


def message_backfill(spark: SparkSession, data: Data) -> DataFrame:
    """Publish a message for every registered contract, then decode and summarise each message."""
    topic = FolderTopic(create_scratch_folder(spark))
    publish_registry(resolve_tables(spark, data), topic)
    fields = message_fields(
        "address", "bytecode", "supply", *LIST_NAMES, entry=["timeStamp"]
    )
    return get_decoded_messages(topic.read(), fields).select(
        "address",
        length("bytecode").alias("bytecode_length"),
        "supply",
        *list_lengths(),
        transaction_times(),
    )


def tx_lists(spark: SparkSession, data: Data, list_cap: int = LIST_CAP) -> DataFrame:
    """Return the entries of each registered contract's two transaction lists, with direction."""
    tables = resolve_tables(spark, data)
    registered = get_distinct_addresses(on_chain(tables["smart_contracts"]))
    direction = (
        when(col("sender") == col("receiver"), "self")
        .when(col("sender") == col("address"), "out")
        .otherwise("in")
    )
    entry_cols = ["block_timestamp", "value_wei", direction.alias("direction")]
    return explode_entries(
        build_transaction_lists(registered, tables, entry_cols, cap=list_cap)
    ).select(
        "address",
        "list_name",
        "list_position",
        "entry.hash",
        "entry.block_number",
        "entry.block_timestamp",
        "entry.value_wei",
        "entry.direction",
    )


def discover_hourly(
    spark: SparkSession, data: Data, max_contracts: int = DISCOVERY_SIZE
) -> DataFrame:
    """Compute how often and when hourly discovery runs would have published each contract creation.

    Each run is stateless and reads the creations before its hour. As a result, low-volume hours
    republish contracts, and a burst causes some to be skipped permanently.
    """
    first_run = floor_div("block_timestamp", SECONDS_PER_HOUR) + 1
    creations_df = creations(resolve_tables(spark, data)["chain_transactions"])
    creations_df = materialize(
        creations_df.withColumn("run", first_run).drop("deployer", "block_timestamp")
    )
    published = find_top_n_intervals(
        creations_df.drop("address"), "hash", "run", newest_first_order(), max_contracts
    )
    return creations_df.join(published, "hash", "left").select(
        "hash",
        "address",
        zeroifnull(col("last_step") - col("first_step") + 1).alias("times_published"),
        timestamp_seconds(col("first_step") * SECONDS_PER_HOUR).alias("first_run"),
        timestamp_seconds(col("last_step") * SECONDS_PER_HOUR).alias("last_run"),
    )


def _get_created_contracts(transactions: DataFrame) -> DataFrame:
    creations_df = creations(transactions)
    return creations_df.groupBy("address").agg(
        F.min("block_timestamp").alias("created_at")
    )


def discovery_latency(spark: SparkSession, data: Data) -> DataFrame:
    """Report published contract counts and publish latency in seconds, per UTC day of creation.

    A scam does most of its harm early, so latency limits how useful a verdict can be. It is
    measured from a contract's first creation to its first valid message. The topic has limited
    retention, so a prediction log row also counts as a message, as of its scoring time.
    """
    tables = resolve_tables(spark, data)
    valid_messages = get_valid_messages(tables["contract_messages"]).select(
        "address", "arrived_at"
    )
    sent = normalize_addresses(
        valid_messages.union(tables["prediction_log"].select("address", "scored_at"))
    )
    first_sent = sent.groupBy("address").agg(
        unix_seconds(F.min("arrived_at")).alias("sent_at")
    )
    creation_day = day_of_epoch("created_at").alias("creation_day")
    histogram = materialize(
        _get_created_contracts(tables["chain_transactions"])
        .join(first_sent, "address", "left")
        .groupBy(creation_day, (col("sent_at") - col("created_at")).alias("delay"))
        .agg(count("*").alias("created"), count("sent_at").alias("published"))
    )
    medians = exact_median(
        histogram, ["creation_day"], "delay", "published", width=SECONDS_PER_HOUR
    )
    return (
        histogram.groupBy("creation_day")
        .agg(
            F.sum("created").alias("created"),
            F.sum("published").alias("published"),
            F.max("delay").alias("max_delay"),
        )
        .join(
            medians.withColumnRenamed("median", "median_delay"), "creation_day", "left"
        )
    )


def discovery_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Return created contracts with no prediction log row and no valid message on the topic."""
    tables = resolve_tables(spark, data)
    transactions = tables["chain_transactions"]
    published = get_valid_messages(tables["contract_messages"]).select("address")
    discovered = get_distinct_addresses(
        published.union(tables["prediction_log"].select("address"))
    )
    gaps = materialize(not_listed(_get_created_contracts(transactions), discovered))
    call_counts = (
        on_chain(transactions)
        .groupBy(receiver().alias("address"))
        .agg(count_distinct("hash").alias("calls"))
    )
    return gaps.join(only_listed(call_counts, gaps), "address", "left").fillna(
        {"calls": 0}
    )
