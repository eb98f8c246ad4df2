"""Reports on wallet documents, transactions and lending activity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    last,
    lead,
    lower,
    struct,
    upper,
    when,
    zeroifnull,
)

from chainsift.defaults import CHAINS, CUTOFF, SCORED_CHAIN
from chainsift.domain.addresses import get_distinct_addresses, only_listed
from chainsift.domain.chain import receiver, sender, extract_successful_transactions
from chainsift.domain.predictions import get_risky_addresses
from chainsift.domain.wallets import active_wallets, last_active
from chainsift.functions.maps import sum_by_inner_key, merge_maps
from chainsift.functions.text import WEI, wei, whole_number
from chainsift.functions.times import SECONDS_PER_DAY, day_of_epoch, floor_div
from chainsift.operators.keyed import with_membership_flag
from chainsift.sources.folders import resolve_output_folder
from chainsift.sources.formats import JSON_LINES
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Data, resolve_tables


def wallet_last_active(spark: SparkSession, data: Data) -> DataFrame:
    """Return each wallet document's last active time and why the extract keeps or drops it."""
    outcome = (
        when(col("chain_id").isNull() | ~col("chain_id").isin(*CHAINS), "other_chain")
        .when(col("balance_change_logs").isNull(), "no_balance_log")
        .when(col("last_active").isNull(), "no_activity")
        .when(col("last_active") < CUTOFF, "stale")
        .otherwise("kept")
    )
    return (
        resolve_tables(spark, data)["wallets"]
        .withColumn("last_active", last_active())
        .select(
            "wallet_id", "address", "chain_id", "last_active", outcome.alias("outcome")
        )
    )


def _pair(left_name: str, right_name: str) -> Callable[[Column, Column], Column]:
    return lambda left, right: struct(left.alias(left_name), right.alias(right_name))


def wallet_daily_activity(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Export wallet documents as JSON Lines, then reload them as one row per wallet and day.

    Days come from the keys of 1 to 10 digits in any of the three daily maps.
    """
    folder = resolve_output_folder(spark, output) / "wallet_documents"
    documents = replace_table(
        resolve_tables(spark, data)["wallets"], folder, JSON_LINES
    )
    daily_counts = merge_maps(
        col("daily_all_transactions"),
        col("daily_number_of_transactions"),
        _pair("all_transactions", "sent_transactions"),
    )
    daily_metrics = merge_maps(
        daily_counts, col("daily_transaction_amounts"), _pair("counts", "amount")
    )
    activity_day = day_of_epoch(whole_number("day_key", max_digits=10)).alias(
        "activity_day"
    )
    return (
        documents.select("wallet_id", explode(daily_metrics).alias("day_key", "day"))
        .select("wallet_id", "day_key", activity_day, "day.counts.*", "day.amount")
        .filter(col("activity_day").isNotNull())
    )


def wallet_position_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return the SCD Type 2 history of each active wallet's balance, deposits and debt in USD.

    Each value is forward-filled from its change log and is null before the first entry.
    """
    log_columns = {
        f"{metric}_usd": f"{metric}_change_logs"
        for metric in ("balance", "deposit", "borrow")
    }
    id_columns = ["wallet_id", "address", "chain_id"]

    def get_log_value(log_column: str) -> Column:
        return F.max(when(col("log") == log_column, struct("key", "value")))["value"]

    # Each window partition comes from a single document, so partitions stay small.
    wallet_window = Window.partitionBy("wallet_id").orderBy("valid_from")
    return (
        active_wallets(resolve_tables(spark, data)["wallets"])
        .unpivot(id_columns, list(log_columns.values()), "log", "entries")
        .repartition("wallet_id")
        .select(*id_columns, "log", explode("entries"))
        .withColumn("valid_from", whole_number("key"))
        .filter(col("valid_from").isNotNull() & col("value").isNotNull())
        .groupBy(*id_columns, "valid_from")
        .agg(
            *[
                get_log_value(log_column).alias(name)
                for name, log_column in log_columns.items()
            ]
        )
        .select(
            "wallet_id",
            "valid_from",
            lead("valid_from").over(wallet_window).alias("valid_to"),
            *id_columns[1:],
            *[
                last(name, ignorenulls=True).over(wallet_window).alias(name)
                for name in log_columns
            ],
        )
    )


def multichain_reconcile(spark: SparkSession, data: Data) -> DataFrame:
    """Return days where a wallet's reported transaction count differs from the sum across chains."""
    daily_counts = merge_maps(
        col("daily_number_of_transactions"),
        sum_by_inner_key("daily_number_of_transactions_in_each_chain"),
        _pair("stated_count", "chain_count"),
    )
    return (
        resolve_tables(spark, data)["multichain_wallets"]
        .select("wallet_id", "address", explode(daily_counts).alias("day_key", "day"))
        .select("wallet_id", "day_key", "address", "day.*")
        .fillna(0)
        .filter(col("stated_count") != col("chain_count"))
    )


def wallet_tx_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate extracted transactions per chain and active wallet: days, receivers, value, fees."""
    tables = resolve_tables(spark, data)
    gas_used = col("receipt_gas_used").cast("decimal(19,0)")
    transactions = extract_successful_transactions(tables["chain_transactions"]).select(
        "chain_id",
        "hash",
        sender().alias("address"),
        receiver(),
        floor_div("block_timestamp", SECONDS_PER_DAY).alias("day"),
        wei("value_wei").alias("value"),
        (whole_number("gas_price", kind="decimal(18,0)") * gas_used).alias("fee"),
    )
    profiles = (
        transactions.distinct()
        .groupBy("chain_id", "address")
        .agg(
            count("*").alias("tx_count"),
            count_distinct("day").alias("active_days"),
            count_distinct("receiver").alias("receivers"),
            zeroifnull(F.sum("value")).alias("sent_wei"),
            zeroifnull(F.sum("fee")).alias("fee_wei"),
        )
    )
    active_addresses = get_distinct_addresses(active_wallets(tables["wallets"]))
    return only_listed(profiles, active_addresses).select(*profiles.columns)


def lending_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate lending since the cutoff per chain, wallet and reserve, and flag active wallets."""
    tables = resolve_tables(spark, data)

    def sum_amount(event_type: str) -> Column:
        return zeroifnull(F.sum(when(col("event_type") == event_type, col("amount"))))

    events = tables["lending_events"].filter(col("block_timestamp") >= CUTOFF)
    totals = (
        events.dropna(subset=["wallet", "reserve"])
        .select(
            "chain_id",
            "transaction_hash",
            "log_index",
            lower("wallet").alias("wallet"),
            lower("reserve").alias("reserve"),
            upper("event_type").alias("event_type"),
            "amount",
        )
        .distinct()
        .groupBy("chain_id", "wallet", "reserve")
        .agg(
            count("*").alias("event_count"),
            sum_amount("DEPOSIT").alias("deposited"),
            sum_amount("WITHDRAW").alias("withdrawn"),
            sum_amount("BORROW").alias("borrowed"),
            sum_amount("REPAY").alias("repaid"),
            count_if(col("event_type") == "LIQUIDATE").alias("liquidations"),
        )
    )
    active_addresses = get_distinct_addresses(active_wallets(tables["wallets"])).toDF(
        "wallet"
    )
    return with_membership_flag(totals, active_addresses, "is_active").select(
        *totals.columns, "is_active"
    )


def wallet_risk_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """Return how much each active wallet sent to risky contracts on the scored chain."""
    tables = resolve_tables(spark, data)
    flows = (
        extract_successful_transactions(tables["chain_transactions"], [SCORED_CHAIN])
        .select(
            "hash",
            sender(),
            receiver(),
            wei("value_wei").alias("value"),
            "block_timestamp",
        )
        .distinct()
        .groupBy(col("sender").alias("address"), "receiver")
        .agg(
            count("*").alias("sent"),
            F.sum("value").alias("value"),
            F.max("block_timestamp").alias("last_at"),
        )
    )
    is_risky = col("risky")
    exposure = (
        with_membership_flag(
            flows,
            get_risky_addresses(tables["prediction_log"]).toDF("receiver"),
            "risky",
        )
        .groupBy("address")
        .agg(
            F.sum("sent").alias("sent_count"),
            F.sum(when(is_risky, col("sent"))).alias("risky_count"),
            count_if(is_risky).alias("risky_contracts"),
            F.sum(when(is_risky, col("value"))).cast(WEI).alias("risky_wei"),
            F.max(when(is_risky, col("last_at"))).alias("last_risky_at"),
        )
    )
    metric_columns = ["sent_count", "risky_count", "risky_contracts", "risky_wei"]
    active_addresses = get_distinct_addresses(active_wallets(tables["wallets"]))
    return active_addresses.join(exposure, "address", "left").fillna(0, metric_columns)
