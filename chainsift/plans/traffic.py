"""On-chain activity reports: transactions, contract creations and token transfers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lower,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from chainsift.defaults import SCORED_CHAIN
from chainsift.domain.addresses import (
    get_distinct_addresses,
    normalize_addresses,
    listed_in,
    only_listed,
)
from chainsift.domain.chain import (
    is_creation,
    is_creation_attempt,
    filter_by_chains,
    receiver,
    sender,
    succeeded,
)
from chainsift.domain.predictions import get_current_verdicts
from chainsift.functions.times import day_of_epoch
from chainsift.operators.keyed import lookup, with_membership_flag
from chainsift.sources.folders import materialize
from chainsift.sources.tables import Data, resolve_tables

# 2**13 registers give a standard error of about 1%. Low-cardinality sketches stay small and exact.
_CALLER_SKETCH_BITS = 13

# A frequent-items sketch of this size has an error below 0.2% of its input row count.
_TRACKED_RECEIVERS = 1_500

# Map-side sketches are first merged into this many groups, so that no single task merges them all.
_SKETCH_GROUPS = 256


def chain_daily_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Count distinct transactions, creations, senders and lending events per chain and UTC day."""
    tables = resolve_tables(spark, data)
    day = day_of_epoch("block_timestamp").alias("activity_day")
    keys = ["chain_id", "activity_day"]
    flags = succeeded().alias("succeeded"), is_creation().alias("created")
    transactions = (
        tables["chain_transactions"]
        .select("chain_id", "hash", day, sender(), *flags)
        .distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("tx_count"),
            count_if("succeeded").alias("successful"),
            count_if("created").alias("creations"),
            count_distinct("sender").alias("senders"),
        )
    )
    lending = (
        tables["lending_events"]
        .filter(col("block_timestamp").isNotNull())
        .groupBy("chain_id", day)
        .agg(count_distinct("transaction_hash", "log_index").alias("lending_count"))
    )
    return transactions.join(lending, keys, "full").fillna(0)


def contract_creations(spark: SparkSession, data: Data) -> DataFrame:
    """Return contract creation attempts on all chains, flagging those found in the registry."""
    tables = resolve_tables(spark, data)
    attempts = (
        tables["chain_transactions"]
        .filter(is_creation_attempt())
        .select(
            "chain_id",
            "hash",
            "block_number",
            "transaction_index",
            "block_timestamp",
            sender().alias("deployer"),
            lower("receipt_contract_address").alias("contract_address"),
        )
        .distinct()
    )
    contract_address = lower("address").alias("contract_address")
    registry = tables["smart_contracts"].select("chain_id", contract_address)
    return with_membership_flag(attempts, registry, "registered").select(
        *attempts.columns, "registered"
    )


def token_holder_balances(spark: SparkSession, data: Data) -> DataFrame:
    """Compute holder balances and shares per registered token, to show ownership concentration.

    A balance may be negative, since earlier transfers are missing. Shares are computed over
    positive balances only.
    """
    tables = resolve_tables(spark, data)
    token_keys = ["chain_id", "contract_address"]
    registered = get_distinct_addresses(filter_by_chains(tables["smart_contracts"]))
    amount = col("amount")
    is_sender = col("side") == 0
    balance = col("balance")
    transfers = filter_by_chains(tables["token_transfers"]).filter(
        (amount > 0) & (amount < math.inf) & ~sender().eqNullSafe(receiver())
    )
    balances = materialize(
        listed_in(transfers, "contract_address", registered)
        .withColumn("contract_address", lower("contract_address"))
        .select("*", posexplode(array(sender(), receiver())).alias("side", "holder"))
        .filter(col("holder").isNotNull())
        .groupBy(*token_keys, "holder")
        .agg(
            zeroifnull(F.sum(when(~is_sender, amount))).alias("received"),
            zeroifnull(F.sum(when(is_sender, amount))).alias("sent"),
            F.max("block_number").alias("last_block"),
        )
        .withColumn("balance", col("received") - col("sent"))
    )
    totals = (
        balances.filter(balance > 0)
        .groupBy(*token_keys)
        .agg(F.sum(balance).alias("held"))
    )
    share = when(balance > 0, balance / col("held")).otherwise(0.0)
    return (
        lookup(balances, totals, token_keys)
        .withColumn("holder_share", share)
        .drop("held")
    )


def token_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the transfers of each registered token, with its symbol and verdict.

    Many ``receive_only`` holders, who never sent the token, suggest that it can't be sold.
    """
    tables = resolve_tables(spark, data)
    token_keys = ["chain_id", "address"]
    is_sender = col("side") == 0
    has_holder = col("holder").isNotNull()
    activity = (
        tables["token_transfers"]
        .select(
            "chain_id",
            lower("contract_address").alias("address"),
            "amount",
            posexplode(array(sender(), receiver())).alias("side", "holder"),
        )
        .groupBy(*token_keys, "holder")
        .agg(
            count_if(is_sender).alias("sent"),
            count_if(~is_sender).alias("received"),
            F.sum(when(is_sender, col("amount"))).alias("amount"),
        )
        .groupBy(*token_keys)
        .agg(
            F.sum("sent").alias("transfers"),
            zeroifnull(F.sum("amount")).alias("total_amount"),
            count_if(has_holder & (col("sent") > 0)).alias("senders"),
            count_if(has_holder & (col("received") > 0)).alias("receivers"),
            count_if(has_holder & (col("sent") == 0)).alias("receive_only"),
        )
    )
    symbols = (
        normalize_addresses(tables["tokens"])
        .groupBy(*token_keys)
        .agg(F.max("symbol").alias("symbol"))
    )
    verdicts = get_current_verdicts(tables["prediction_log"])
    return (
        activity.join(symbols, token_keys, "left")
        .transform(
            only_listed,
            get_distinct_addresses(filter_by_chains(tables["smart_contracts"])),
        )
        .join(verdicts, "address", "left")
        .select(
            "chain_id",
            col("address").alias("contract_address"),
            "symbol",
            when(col("chain_id") == SCORED_CHAIN, col("verdict")).alias("verdict"),
            *activity.drop(*token_keys).columns,
        )
    )


def approx_contract_callers(spark: SparkSession, data: Data) -> DataFrame:
    """Return the last call time and approximate distinct callers per called registered contract."""
    tables = resolve_tables(spark, data)
    # Hash the senders, because the sketch would ignore empty strings.
    caller_hash = when(col("from_address").isNotNull(), xxhash64(sender()))
    n_callers = hll_sketch_estimate(hll_sketch_agg(caller_hash, _CALLER_SKETCH_BITS))
    registered = (
        normalize_addresses(tables["smart_contracts"])
        .select("chain_id", "address")
        .distinct()
    )
    return (
        tables["chain_transactions"]
        .groupBy("chain_id", receiver().alias("address"))
        .agg(
            F.max("block_timestamp").alias("last_called_at"),
            n_callers.alias("approx_callers"),
        )
        .transform(lookup, registered, ["chain_id", "address"], "left_semi")
    )


def approx_hot_addresses(spark: SparkSession, data: Data) -> DataFrame:
    """Find receivers with about 1% or more of a chain's rows in one pass, shuffling only sketches.

    Every receiver with at least 1% is reported, and none with less than 0.5%.
    """
    accumulate = expr(f"approx_top_k_accumulate(receiver, {_TRACKED_RECEIVERS})")
    combine = expr(f"approx_top_k_combine(sketch, {_TRACKED_RECEIVERS})")
    return (
        resolve_tables(spark, data)["chain_transactions"]
        .filter(col("to_address").isNotNull())
        .select(
            "chain_id",
            receiver(),
            (spark_partition_id() % _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("chain_id", "group")
        .agg(accumulate.alias("sketch"), count("*").alias("rows"))
        .groupBy("chain_id")
        .agg(combine.alias("sketch"), F.sum("rows").alias("chain_rows"))
        .select(
            "chain_id", inline(expr("approx_top_k_estimate(sketch, 200)")), "chain_rows"
        )
        .toDF("chain_id", "address", "approx_rows", "chain_rows")
        .filter(col("approx_rows") >= 0.0075 * col("chain_rows"))
    )
