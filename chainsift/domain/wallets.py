"""Column expressions and filters for identifying active wallets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_values, size

from chainsift.defaults import CHAINS, CUTOFF
from chainsift.domain.chain import filter_by_chains
from chainsift.functions.maps import largest_integer_key, present_keys, total


def last_active() -> Column:
    """Return the start of a wallet's last day with transactions in epoch seconds, or null."""
    return largest_integer_key("daily_all_transactions")


def total_transactions() -> Column:
    """Return the total number of transactions sent by a wallet."""
    return total(map_values("daily_number_of_transactions"))


def used_chains(chains: Sequence[str] = CHAINS) -> Column:
    """Return the subset of ``chains`` on which a multichain wallet has recorded contract calls."""
    return present_keys("frequency_of_dapp_transactions_in_each_chain", chains)


def active_wallets(
    wallets: DataFrame, chains: Sequence[str] = CHAINS, cutoff: int = CUTOFF
) -> DataFrame:
    """Return wallets on ``chains`` with a balance log and activity at or after ``cutoff``."""
    return filter_by_chains(wallets, chains).filter(
        col("balance_change_logs").isNotNull() & (last_active() >= cutoff)
    )


def active_multichain_wallets(
    wallets: DataFrame, chains: Sequence[str] = CHAINS
) -> DataFrame:
    """Return multichain wallets with a balance log, sent transactions and any of ``chains`` used."""
    return wallets.filter(
        col("balance_change_logs").isNotNull()
        & (total_transactions() != 0)
        & (size(used_chains(chains)) > 0)
    )
