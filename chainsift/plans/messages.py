"""Reports on the records in the contract topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    length,
    lit,
    max_by,
    posexplode_outer,
    size,
    unix_seconds,
    zeroifnull,
)

from chainsift.domain.addresses import (
    get_distinct_addresses,
    normalize_addresses,
    only_listed,
)
from chainsift.domain.chain import explode_by_address, on_chain
from chainsift.domain.messages import (
    explode_entries,
    get_decoded_messages,
    rejected,
    validate_records,
)
from chainsift.functions.payloads import (
    LIST_NAMES,
    entries,
    list_lengths,
    message_fields,
)
from chainsift.functions.text import is_non_empty, lower_or_null, whole_number
from chainsift.functions.times import SECONDS_PER_HOUR, parse_clock
from chainsift.operators.ordered import join_as_of
from chainsift.sources.folders import materialize, resolve_output_folder
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Data, resolve_tables


def message_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """Explode both transaction lists of each decoded message into one typed row per entry."""
    entry_fields = ["hash", "blockNumber", "timeStamp", "from", "to", "value"]
    fields = message_fields("address", *LIST_NAMES, entry=entry_fields)
    messages = get_decoded_messages(
        resolve_tables(spark, data)["contract_messages"], fields
    )
    return explode_entries(
        messages.withColumn("address", lower_or_null("address"))
    ).select(
        "record_offset",
        "list_name",
        "list_position",
        "address",
        "entry.hash",
        whole_number("entry.blockNumber").alias("block_number"),
        whole_number("entry.timeStamp").alias("block_timestamp"),
        lower_or_null("entry.from").alias("from_address"),
        lower_or_null("entry.to").alias("to_address"),
        col("entry.value").alias("value_wei"),
    )


def message_quarantine(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the records that can't be scored to a quarantine table and return them with reasons."""
    invalid_records = rejected(
        validate_records(resolve_tables(spark, data)["contract_messages"])
    )
    quarantine = replace_table(
        invalid_records, resolve_output_folder(spark, output) / "quarantine"
    )
    payload_size = zeroifnull(length("payload")).alias("payload_bytes")
    return quarantine.select("record_offset", "arrived_at", "reason", payload_size)


def contract_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate each contract's message history and include the list lengths of its latest message."""
    fields = message_fields("address", *LIST_NAMES, entry=["hash", "timeStamp"])
    messages = get_decoded_messages(
        resolve_tables(spark, data)["contract_messages"], fields
    )
    exploded_entries = posexplode_outer(concat(*map(entries, LIST_NAMES)))
    length_columns = "num_transactions", "num_internal_transactions"
    entry_timestamp = whole_number("entry.timeStamp")
    return (
        normalize_addresses(messages.filter(is_non_empty("address")))
        .select("*", *list_lengths())
        .select("*", exploded_entries.alias("index", "entry"))
        .groupBy("address")
        .agg(
            # Each message has exactly one row with index 0, or a null index if it has no entries.
            count_if(zeroifnull("index") == 0).alias("messages"),
            F.max("record_offset").alias("last_offset"),
            *[
                max_by(column, "record_offset").alias(column)
                for column in length_columns
            ],
            count_distinct("entry.hash").alias("known_hashes"),
            F.min(entry_timestamp).alias("first_seen"),
            F.max(entry_timestamp).alias("last_seen"),
        )
    )


def throttled_messages(spark: SparkSession, data: Data) -> DataFrame:
    """Return messages with no transactions whose contract had on-chain transactions by send time.

    A throttled response looks the same as an empty one, so this is the only way to detect it.
    """
    tables = resolve_tables(spark, data)
    fields = message_fields("address", "timestamp", "tx", entry=["blockNumber"])
    messages = get_decoded_messages(tables["contract_messages"], fields)
    sent_at = unix_seconds(coalesce(parse_clock(col("timestamp")), "arrived_at"))
    empty_messages = materialize(
        normalize_addresses(
            messages.filter(is_non_empty("address") & (size(entries("tx")) == 0))
        ).select("record_offset", "address", sent_at.alias("sent_at"))
    )
    address_transactions = explode_by_address(on_chain(tables["chain_transactions"]))
    transactions = (
        only_listed(address_transactions, get_distinct_addresses(empty_messages))
        .select("address", "hash", "block_timestamp")
        .distinct()
        .withColumns({"sent_at": col("block_timestamp"), "missed_transactions": lit(1)})
    )
    return (
        join_as_of(
            empty_messages,
            transactions,
            "address",
            "sent_at",
            "missed_transactions",
            F.sum,
            SECONDS_PER_HOUR,
        )
        .filter(col("missed_transactions") > 0)
        .select("record_offset", "address", "sent_at", "missed_transactions")
    )
