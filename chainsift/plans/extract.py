"""Batch extract queries for the full job and for each stage. Results reflect the written files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, length, size

from chainsift.domain.wallets import last_active, total_transactions, used_chains
from chainsift.functions.maps import count_inner_entries
from chainsift.jobs.extract import Extract, count_dataset_rows
from chainsift.operators.unions import union_with_label
from chainsift.session import run_concurrently
from chainsift.sources.folders import resolve_output_folder
from chainsift.sources.tables import Data, resolve_tables


def _build_extract(spark: SparkSession, data: Data, output: str | None) -> Extract:
    return Extract(resolve_tables(spark, data), resolve_output_folder(spark, output))


def extract_all(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Run every stage of the extract and count the written rows per dataset and chain."""
    return count_dataset_rows(_build_extract(spark, data, output).run())


def wallet_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Extract the active wallets and their address list, and summarise each written document."""
    job = _build_extract(spark, data, output)
    wallets, _ = run_concurrently(spark, [job.wallets, job.wallet_addresses])
    return wallets.select(
        "wallet_id",
        "address",
        "chain_id",
        "balance_in_usd",
        "deposit_in_usd",
        "borrow_in_usd",
        "number_of_liquidation",
        "total_value_of_liquidation",
        last_active().alias("last_active"),
        size("daily_all_transactions").alias("day_entries"),
        count_inner_entries("token_change_logs").cast("int").alias("token_log_entries"),
    )


def multi_wallet_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Extract the active multichain wallets and return their transaction totals and listed chains."""
    job = _build_extract(spark, data, output)
    return job.multichain_wallets().select(
        "wallet_id",
        "address",
        "balance_in_usd",
        total_transactions().alias("total_transactions"),
        array_join(used_chains(job.chains), ",").alias("listed_chains"),
    )


def contract_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Extract the registered contracts and their address list, reporting only the bytecode's length."""
    job = _build_extract(spark, data, output)
    contracts, _ = run_concurrently(
        spark, [job.smart_contracts, job.contract_addresses]
    )
    return contracts.withColumn("bytecode_length", length("bytecode")).drop(
        "bytecode", "is_malicious"
    )


def address_lists(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write only the wallet and contract address lists, which downstream stages use as filters."""
    job = _build_extract(spark, data, output)
    wallets, contracts = run_concurrently(
        spark, [job.wallet_addresses, job.contract_addresses]
    )
    return union_with_label({"wallet": wallets, "contract": contracts}, "list_name")


def tx_extract(spark: SparkSession, data: Data, output: str | None = None) -> DataFrame:
    """Extract the successful transactions that active wallets sent since the cutoff, unchanged."""
    job = _build_extract(spark, data, output)
    return job.chain_transactions(job.wallet_addresses())


def lending_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Extract all lending events since the cutoff, unchanged."""
    return _build_extract(spark, data, output).lending_events()


def token_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Copy each chain's token catalogue, unchanged."""
    return _build_extract(spark, data, output).tokens()


def token_transfer_extract(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Export the transfers of registered tokens as CSV, unchanged."""
    job = _build_extract(spark, data, output)
    return job.token_transfers(job.contract_addresses())
