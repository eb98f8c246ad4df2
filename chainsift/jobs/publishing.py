"""Jobs that publish to the contract topic: discovery, user requests and backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chainsift.defaults import DISCOVERY_SIZE, LIST_CAP, SCORED_CHAIN
from chainsift.domain.addresses import get_distinct_addresses
from chainsift.domain.chain import (
    creations,
    has_contract_address,
    newest_first_order,
    on_chain,
)
from chainsift.domain.enrichment import build_messages
from chainsift.domain.requests import get_first_requests, find_malformed_requests
from chainsift.operators.keyed import lookup
from chainsift.sources.folders import Folder, materialize
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Tables
from chainsift.sources.topics import Topic


def newest_creations(
    tables: Tables, chain: str = SCORED_CHAIN, contracts: int = DISCOVERY_SIZE
) -> DataFrame:
    """Return a chain's latest contract creations as a materialized table.

    A cheap scan of the receipts finds candidate blocks, which avoids reading call data from all
    other blocks. Falls back to a full scan of the chain if the candidates hold too few creations.
    """

    def get_latest_creations(df: DataFrame) -> DataFrame:
        return materialize(
            creations(df, chain).orderBy(*newest_first_order()).limit(contracts)
        )

    transactions = on_chain(tables["chain_transactions"], chain)
    block = col("block_number")
    blocks = transactions.filter(has_contract_address()).select(block).distinct()
    (min_block,) = (
        blocks.orderBy(block.desc()).limit(2 * contracts).agg(F.min(block)).first()
    )
    latest_df = get_latest_creations(transactions.filter(block >= min_block))
    return (
        latest_df
        if latest_df.count() == contracts
        else get_latest_creations(transactions)
    )


def take_requests(requests: DataFrame, scored: DataFrame, rejects: Folder) -> DataFrame:
    """Return requested contracts whose address is not in ``scored``, as a materialized table.

    Each row has the contract's first ``request_id`` and the ``address`` as given in that request.
    Overwrites ``rejects`` with the requests that lack a valid address and their rejection reasons.
    """
    replace_table(find_malformed_requests(requests), rejects)
    unscored_df = lookup(
        get_first_requests(requests), scored.toDF("contract"), ["contract"], "left_anti"
    )
    return materialize(unscored_df.select("request_id", "address"))


def publish_newest(
    tables: Tables,
    topic: Topic,
    chain: str = SCORED_CHAIN,
    contracts: int = DISCOVERY_SIZE,
    list_cap: int = LIST_CAP,
) -> DataFrame:
    """Publish a message for each contract from ``newest_creations`` and return those contracts."""
    latest_df = newest_creations(tables, chain, contracts)
    topic.publish(build_messages(latest_df, tables, chain, list_cap))
    return latest_df


def publish_requested(
    requests: DataFrame,
    scored: DataFrame,
    rejects: Folder,
    tables: Tables,
    topic: Topic,
    list_cap: int = LIST_CAP,
) -> DataFrame:
    """Publish a message for each contract from ``take_requests`` and return those contracts."""
    requested_df = take_requests(requests, scored, rejects)
    topic.publish(build_messages(requested_df, tables, cap=list_cap))
    return requested_df


def publish_registry(
    tables: Tables, topic: Topic, chain: str = SCORED_CHAIN, list_cap: int = LIST_CAP
) -> DataFrame:
    """Publish a message for every registered address on a chain and return those addresses."""
    registered_df = materialize(
        get_distinct_addresses(on_chain(tables["smart_contracts"], chain))
    )
    topic.publish(build_messages(registered_df, tables, chain, list_cap))
    return registered_df
