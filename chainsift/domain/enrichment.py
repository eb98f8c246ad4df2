"""Build messages by enriching contracts with bytecode, token supply and transaction lists."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    transform,
    when,
)

from chainsift.defaults import LIST_CAP, SCORED_CHAIN
from chainsift.domain.addresses import normalize_addresses, only_listed
from chainsift.domain.chain import explode_by_address, on_chain
from chainsift.functions.payloads import LIST_NAMES, entries
from chainsift.functions.times import format_clock
from chainsift.operators.lists import collect_first_distinct, leading_rows
from chainsift.operators.unions import union_with_label
from chainsift.schemas import MESSAGE
from chainsift.sources.tables import Tables

# Maps each list entry field in a message to its source transaction column.
_ENTRY_COLUMNS = {
    "blockNumber": "block_number",
    "timeStamp": "block_timestamp",
    "hash": "hash",
    "from": "from_address",
    "to": "to_address",
    "value": "value_wei",
    "input": "input_data",
}

CHAIN_ORDER = ("block_number", "transaction_index", "hash", "trace_index")
DETAIL_COLUMNS = tuple(
    column for column in _ENTRY_COLUMNS.values() if column not in CHAIN_ORDER
)


def code_or_empty(bytecode_col: str = "bytecode") -> Column:
    return coalesce(bytecode_col, lit("0x"))


def supply_or_zero() -> Column:
    return coalesce("total_supply", lit("0"))


def build_list_entries(
    read_table: Callable[[str], DataFrame], chain: str = SCORED_CHAIN
) -> DataFrame:
    """Return one row per transaction and participating ``address``, tagged with ``list_name``.

    ``tx`` holds transactions, including failed ones. ``itx`` holds internal transactions, which are
    recorded for the scored chain only. ``read_table`` loads a source table or stream by name.
    """
    source_dfs = {
        "tx": on_chain(read_table("chain_transactions"), chain).withColumn(
            "trace_index", lit(0)
        ),
        "itx": read_table("internal_transactions").filter(lit(chain == SCORED_CHAIN)),
    }
    aligned_dfs = {
        name: df.select(*CHAIN_ORDER, *DETAIL_COLUMNS)
        for name, df in source_dfs.items()
    }
    return explode_by_address(union_with_label(aligned_dfs, "list_name"))


def collect_capped_lists(detail_cols: Sequence[Column | str], cap: int) -> list[Column]:
    """Return aggregate expressions that collect the first ``cap`` distinct entries of each list.

    The number of input rows from ``build_list_entries`` must already be bounded.
    """
    entry = struct(*CHAIN_ORDER, *detail_cols)
    return [
        collect_first_distinct(when(col("list_name") == n, entry), cap).alias(n)
        for n in LIST_NAMES
    ]


def build_transaction_lists(
    addresses: DataFrame,
    tables: Tables,
    detail_cols: Sequence[Column | str] = DETAIL_COLUMNS,
    chain: str = SCORED_CHAIN,
    cap: int = LIST_CAP,
) -> DataFrame:
    """Collect the first ``cap`` distinct entries of each list for each of ``addresses``.

    Entries contain the chain ordering columns followed by ``detail_cols``. Addresses with no
    entries are omitted.
    """
    entries_df = build_list_entries(lambda name: tables[name], chain)
    capped_df = leading_rows(
        entries_df, addresses, ["address", "list_name"], CHAIN_ORDER, cap
    )
    return capped_df.groupBy("address").agg(*collect_capped_lists(detail_cols, cap))


def _cast_entry_to_strings(entry: Column) -> Column:
    fields = _ENTRY_COLUMNS.items()
    return struct(
        *[entry[column].cast("string").alias(name) for name, column in fields]
    )


def _get_max_per_address(df: DataFrame, column: str, addresses: DataFrame) -> DataFrame:
    """Return the maximum of ``column`` for each of ``addresses``, which may have several values."""
    per_address = (
        normalize_addresses(df).groupBy("address").agg(F.max(column).alias(column))
    )
    return only_listed(per_address, addresses)


def assemble_messages(contracts: DataFrame, *enrichment_dfs: DataFrame) -> DataFrame:
    """Build messages by left-joining lists, bytecode and supply to ``contracts`` on ``address``."""
    fields = {
        "address": col("spelling"),
        "bytecode": code_or_empty(),
        "timestamp": format_clock(current_timestamp()),
        "supply": supply_or_zero(),
        **{
            name: transform(entries(name), _cast_entry_to_strings)
            for name in LIST_NAMES
        },
    }
    df = normalize_addresses(
        contracts.select("address", col("address").alias("spelling"))
    )
    for enrichment_df in enrichment_dfs:
        df = df.join(enrichment_df, "address", "left")
    return df.select(*[fields[name].alias(name) for name in MESSAGE.names])


def build_messages(
    contracts: DataFrame, tables: Tables, chain: str = SCORED_CHAIN, cap: int = LIST_CAP
) -> DataFrame:
    """Build one message with the current timestamp for each row of ``contracts``.

    ``address`` keeps its original case. Unmatched addresses get empty bytecode, zero supply and
    empty lists. ``contracts`` is read several times and should be materialized, so that its size
    determines whether the large tables are filtered with a broadcast join or a shuffle join.
    """
    addresses = normalize_addresses(contracts.select("address"))
    lists_df = build_transaction_lists(addresses, tables, chain=chain, cap=cap)
    bytecode_df = _get_max_per_address(
        on_chain(tables["smart_contracts"], chain), "bytecode", addresses
    )
    supply_df = _get_max_per_address(
        on_chain(tables["tokens"], chain), "total_supply", addresses
    )
    # Use sort-merge joins: the list and bytecode rows are far wider than the optimizer estimates,
    # and are already partitioned by address.
    return assemble_messages(
        contracts, supply_df, bytecode_df.hint("merge"), lists_df.hint("merge")
    )
