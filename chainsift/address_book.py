"""Message enrichment data, keyed by address so that lookups avoid scanning the chain tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, rank, row_number, when

from chainsift.defaults import LIST_CAP
from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.chain import on_chain
from chainsift.domain.enrichment import (
    CHAIN_ORDER,
    DETAIL_COLUMNS,
    collect_capped_lists,
    assemble_messages,
    build_list_entries,
)
from chainsift.functions.payloads import LIST_NAMES
from chainsift.operators.lists import leading_rows
from chainsift.operators.packing import aggregate_max_packed, join_packed
from chainsift.operators.unions import union_with_label, union_allow_missing
from chainsift.schemas import STRING, TABLES, select_fields, build_struct
from chainsift.sources.folders import Folder
from chainsift.sources.logs import WideLog, estimate_stored_size

# Source table of each text attribute. If an address has several values, the maximum is used.
_TEXT_SOURCE_TABLES = {"bytecode": "smart_contracts", "total_supply": "tokens"}

# A fact is either a transaction list entry or a text attribute, as indicated by ``list_name``.
_KEY_COLUMNS = ["address", "list_name"]
_FACT_SCHEMA = build_struct(
    build_struct(address=STRING, list_name=STRING, text=STRING),
    select_fields(TABLES["internal_transactions"], [*CHAIN_ORDER, *DETAIL_COLUMNS]),
)


def extract_address_facts(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Extract facts from the four source tables, loaded by ``read_table`` as batches or streams."""
    text_dfs = {
        name: normalize_addresses(on_chain(read_table(table))).select(
            "address", col(name).alias("text")
        )
        for name, table in _TEXT_SOURCE_TABLES.items()
    }
    return union_allow_missing(
        [build_list_entries(read_table), union_with_label(text_dfs, "list_name")]
    ).select(*_FACT_SCHEMA.names)


class AddressBook:
    """Stores each address's bytecode, token supply and first ``cap`` transactions per list.

    A merge reads only the incoming batch. Facts may be duplicated or arrive out of order: a
    late-arriving entry is placed in the correct position even if the list is already full.
    """

    def __init__(self, folder: Folder, cap: int = LIST_CAP):
        self._cap = cap
        self.facts = WideLog(folder, _FACT_SCHEMA, "address", self._in_force)

    def _in_force(self, facts: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Keep the first ``cap`` distinct entries per list and the maximum of each text attribute.

        Expects at most a small multiple of ``cap`` rows per address. The window orders by all
        columns, so only duplicates tie and a single sort both ranks and deduplicates the rows.
        """
        details = [name for name in DETAIL_COLUMNS if name in facts.columns]
        window = Window.partitionBy(*partition_cols, "list_name").orderBy(
            *CHAIN_ORDER, desc("text"), *details
        )
        max_rank = when(col("list_name").isin(*LIST_NAMES), self._cap).otherwise(1)
        is_first_occurrence = row_number().over(window) == rank().over(window)
        should_keep = is_first_occurrence & (dense_rank().over(window) <= max_rank)
        return facts.withColumn("counts", should_keep).filter("counts").drop("counts")

    def merge(self, facts: DataFrame, batch_id: int) -> None:
        """Merge a batch of facts.

        The batch is scanned several times, as a materialized copy would be larger than its sources.
        """
        is_entry = col("list_name").isin(*LIST_NAMES)
        entries_df = leading_rows(
            facts.filter(is_entry),
            None,
            _KEY_COLUMNS,
            CHAIN_ORDER,
            self._cap,
            bound_copies=True,
        )
        texts_df = aggregate_max_packed(facts.filter(~is_entry), _KEY_COLUMNS, "text")
        self.facts.merge(
            union_allow_missing([entries_df, texts_df]),
            batch_id,
            estimate_stored_size(facts),
        )

    def read(
        self,
        wanted: DataFrame | None = None,
        texts: Sequence[str] = tuple(_TEXT_SOURCE_TABLES),
        details: Sequence[str] = DETAIL_COLUMNS,
    ) -> DataFrame:
        """Return one row per ``address`` with ``tx``, ``itx`` and the nullable ``texts`` columns.

        ``wanted`` optionally restricts the addresses. List entries contain the chain ordering
        columns and ``details``; all other columns are pruned from the read.
        """
        text_aggs = (
            F.max(when(col("list_name") == n, col("text"))).alias(n) for n in texts
        )
        facts = self.facts.read(
            *_KEY_COLUMNS, "text", *CHAIN_ORDER, *details, wanted=wanted
        )
        per_address = facts.filter(col("list_name").isin(*LIST_NAMES, *texts)).groupBy(
            "address"
        )
        return per_address.agg(*collect_capped_lists(details, self._cap), *text_aggs)

    def messages(self, contracts: DataFrame) -> DataFrame:
        """Build the same messages as ``build_messages``, reading only these addresses' buckets."""
        return assemble_messages(
            contracts, self.read(normalize_addresses(contracts)).hint("merge")
        )

    def messages_with_code(self, contracts: DataFrame) -> DataFrame:
        """Like ``messages``, but take ``bytecode`` from ``contracts``, which must be distinct."""
        bytecode_df = normalize_addresses(contracts.select("address", "bytecode"))
        enrichment_df = join_packed(
            bytecode_df, self.read(bytecode_df, texts=["total_supply"]), "address"
        )
        return assemble_messages(contracts, enrichment_df.hint("merge"))
