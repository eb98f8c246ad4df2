"""Views of the transaction tables.

Sources deliver some rows more than once. Copies are equal in every column, so they are removed by
``distinct`` over the row's identity and just the columns in use, which aggregates by hash and
starts on the map side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc, col, desc, explode, lit, lower, nullif

from chainsift.defaults import CHAINS, CUTOFF, SCORED_CHAIN
from chainsift.functions.text import is_positive

# What the extract keeps of a transaction.
EXTRACTED_FIELDS = (
    "chain_id",
    "hash",
    "block_number",
    "block_timestamp",
    "from_address",
    "to_address",
    "value_wei",
    "gas",
    "gas_price",
    "receipt_gas_used",
)


def on_chain(rows: DataFrame, chain: str = SCORED_CHAIN) -> DataFrame:
    return rows.filter(col("chain_id") == chain)


def filter_by_chains(rows: DataFrame, chains: Sequence[str] = CHAINS) -> DataFrame:
    return rows.filter(col("chain_id").isin(list(chains)))


def sender() -> Column:
    return lower("from_address").alias("sender")


def receiver() -> Column:
    return lower("to_address").alias("receiver")


def explode_by_address(transactions: DataFrame) -> DataFrame:
    """Each row under its sender's and under its receiver's ``address``; once if they are equal."""
    parties = explode(array("sender", nullif("receiver", "sender")))
    return (
        transactions.select("*", sender(), receiver())
        .withColumn("address", parties)
        .filter(col("address").isNotNull())
    )


def succeeded() -> Column:
    return col("receipt_status") == 1


def is_creation_attempt() -> Column:
    """Whether a transaction sends code to nobody, which asks the chain to create a contract."""
    return col("to_address").isNull() & (col("input_data") != "0x")


def has_contract_address() -> Column:
    return col("receipt_contract_address").isNotNull()


def is_creation() -> Column:
    """Whether a creation attempt has a receipt that names the contract."""
    return is_creation_attempt() & has_contract_address()


def newest_first_order() -> list[Column]:
    """The order in which discovery meets creations: blocks backwards, each from its start."""
    return [desc("block_number"), asc("transaction_index"), asc("hash")]


def creations(transactions: DataFrame, chain: str = SCORED_CHAIN) -> DataFrame:
    """A chain's distinct creations, with lower-cased ``deployer`` and contract ``address``."""
    return (
        on_chain(transactions, chain)
        .filter(is_creation())
        .select(
            "hash",
            "block_number",
            "transaction_index",
            "block_timestamp",
            sender().alias("deployer"),
            lower("receipt_contract_address").alias("address"),
        )
        .distinct()
    )


def extract_successful_transactions(
    transactions: DataFrame, chains: Sequence[str] = CHAINS, cutoff: int = CUTOFF
) -> DataFrame:
    """The extracted fields of the successful transactions of ``chains`` from ``cutoff`` on."""
    recent = filter_by_chains(transactions, chains).filter(
        col("block_timestamp") >= cutoff
    )
    return recent.filter(succeeded()).select(*EXTRACTED_FIELDS)


def _select_payments(rows: DataFrame) -> DataFrame:
    paid = rows.filter(col("to_address").isNotNull() & is_positive("value_wei"))
    return paid.select(
        "hash", "trace_index", "block_timestamp", sender(), receiver(), "value_wei"
    )


def get_direct_payments(transactions: DataFrame) -> DataFrame:
    """Successful transactions of the scored chain that pay a ``receiver``; copies stay."""
    successful = on_chain(transactions).filter(succeeded())
    return _select_payments(successful.withColumn("trace_index", lit(None).cast("int")))


def get_internal_payments(internal_transactions: DataFrame) -> DataFrame:
    """Successful internal transactions that pay a ``receiver``; copies stay."""
    return _select_payments(internal_transactions.filter(~col("is_error")))


def get_payments(
    transactions: DataFrame, internal_transactions: DataFrame
) -> DataFrame:
    """Direct and internal payments with a known ``sender``; copies stay."""
    both = get_direct_payments(transactions).unionByName(
        get_internal_payments(internal_transactions)
    )
    return both.filter(col("sender").isNotNull())
