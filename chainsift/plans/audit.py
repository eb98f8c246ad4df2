"""Data quality checks on the source tables, to review before running an extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    nullif,
    when,
    zeroifnull,
)

from chainsift.functions.text import is_address, is_non_empty
from chainsift.operators.unions import union_with_label
from chainsift.sources.tables import Data, resolve_tables

# Maps each source table of the extract to its key columns and the address column it is joined on.
_AUDITED_SOURCES = {
    "wallets": (["wallet_id"], "address"),
    "multichain_wallets": (["wallet_id"], "address"),
    "smart_contracts": (["contract_id"], "address"),
    "chain_transactions": (["hash"], "from_address"),
    "lending_events": (["transaction_hash", "log_index"], "wallet"),
    "tokens": (["address"], "address"),
    "token_transfers": (["transaction_hash", "log_index"], "contract_address"),
}


def _audit_table(df: DataFrame, key_cols: Sequence[str], address_col: str) -> DataFrame:
    if "chain_id" not in df.columns:
        df = df.withColumn("chain_id", lit("all"))
    normalized_address = lower(address_col).alias("listed")
    count = col("count")
    is_malformed = (is_non_empty(address_col) & ~is_address(address_col)).alias(
        "malformed"
    )
    record_counts = df.groupBy(
        "chain_id", *key_cols, normalized_address, is_malformed
    ).count()
    # Addresses are expected to repeat in event tables, but should be unique in dimension tables.
    repeat_count = count_if(is_non_empty("listed")) - count_distinct(
        nullif("listed", lit(""))
    )
    return record_counts.groupBy("chain_id").agg(
        F.sum(count).alias("row_count"),
        F.sum(count - 1).alias("copies"),
        (repeat_count if address_col == "address" else lit(None))
        .cast("bigint")
        .alias("repeated_address"),
        zeroifnull(F.sum(when(~is_non_empty("listed"), count))).alias(
            "missing_address"
        ),
        zeroifnull(F.sum(when(col("malformed"), count))).alias("malformed_address"),
    )


def source_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows, duplicates, and missing or malformed addresses per source and chain ID.

    The extract silently drops unrecognised chain IDs, and invalid addresses never match. This
    report shows how many rows are affected. ``copies`` counts redelivered rows.
    ``repeated_address`` counts a dimension table's additional records for the same address,
    ignoring case; it is null for event tables. Multichain wallets have the chain ID "all".
    """
    tables = resolve_tables(spark, data)
    audits = {
        name: _audit_table(tables[name], *columns)
        for name, columns in _AUDITED_SOURCES.items()
    }
    return union_with_label(audits, "source")
