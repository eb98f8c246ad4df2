"""Batch job that extracts the source databases to files for analysis."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import AtomicType, FractionalType, StructType

from chainsift.defaults import CHAINS, CUTOFF
from chainsift.domain.addresses import get_distinct_addresses, listed_in
from chainsift.domain.chain import filter_by_chains, extract_successful_transactions
from chainsift.domain.wallets import active_multichain_wallets, active_wallets
from chainsift.operators.unions import union_with_label, union_allow_missing
from chainsift.schemas import TABLES
from chainsift.session import run_concurrently
from chainsift.sources.folders import Folder
from chainsift.sources.formats import CSV, JSON_LINES, FileFormat
from chainsift.sources.sinks import replace_partitions, replace_table
from chainsift.sources.tables import Tables

# The lending event columns included in the extract.
_LENDING_FIELDS = (
    "chain_id",
    "record_type",
    "amount",
    "block_timestamp",
    "transaction_hash",
    "contract_address",
    "event_type",
    "on_behalf_of",
    "user_address",
    "wallet",
    "reserve",
)

Datasets = dict[str, DataFrame]


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    nested_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns({name: to_json(name) for name in nested_cols})


@dataclass(frozen=True)
class Extract:
    """Batch extract whose stages each overwrite one dataset under ``output`` and read it back.

    Values are written unchanged and duplicate rows are preserved. Token transfers are written as
    CSV and everything else as JSON Lines, unless ``file_format`` overrides both. Contracts, tokens
    and transfers are exported with all fields, including any extra fields in their sources.
    """

    tables: Tables
    output: Folder
    chains: Sequence[str] = CHAINS
    cutoff: int = CUTOFF
    file_format: FileFormat | None = None

    def _write(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        default_format: FileFormat = JSON_LINES,
    ) -> DataFrame:
        return replace_table(
            df, self.output / name, self.file_format or default_format, partition_by
        )

    def _with_all_fields(self, name: str) -> dict[tuple[str, ...], DataFrame]:
        """Read all fields of a table, as one DataFrame per set of chains with the same sources."""
        sources = self.tables.sources(name)
        chains_by_sources = defaultdict(list)
        for chain in dict.fromkeys(self.chains):
            source_indices = [
                i
                for i, source in enumerate(sources)
                if source.chain_id in (None, chain)
            ]
            chains_by_sources[tuple(source_indices or [0])].append(chain)
        source_dfs = [
            source.read_whole(self.tables.spark, TABLES[name]) for source in sources
        ]
        return {
            tuple(chains): filter_by_chains(
                union_allow_missing(source_dfs[i] for i in source_indices), chains
            )
            for source_indices, chains in chains_by_sources.items()
        }

    def _write_whole(
        self,
        name: str,
        default_format: FileFormat,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        file_format = self.file_format or default_format
        partitions = {
            chains: filter_fn(df) for chains, df in self._with_all_fields(name).items()
        }
        if file_format == CSV:
            partitions = {
                chains: _serialize_nested_columns(df)
                for chains, df in partitions.items()
            }
        return replace_partitions(
            partitions, self.output / name, file_format, "chain_id"
        )

    def _wallets(self) -> DataFrame:
        return active_wallets(self.tables["wallets"], self.chains, self.cutoff)

    def _contracts(self) -> DataFrame:
        return filter_by_chains(self.tables["smart_contracts"], self.chains)

    def wallets(self) -> DataFrame:
        return self._write("wallets", self._wallets().drop("last_updated_at"))

    def wallet_addresses(self) -> DataFrame:
        return self._write("wallet_addresses", get_distinct_addresses(self._wallets()))

    def multichain_wallets(self) -> DataFrame:
        active_df = active_multichain_wallets(
            self.tables["multichain_wallets"], self.chains
        )
        return self._write("multichain_wallets", active_df.drop("last_updated_at"))

    def smart_contracts(self) -> DataFrame:
        contracts = union_allow_missing(
            self._with_all_fields("smart_contracts").values()
        )
        return self._write("smart_contracts", contracts)

    def contract_addresses(self) -> DataFrame:
        return self._write(
            "contract_addresses", get_distinct_addresses(self._contracts())
        )

    def chain_transactions(self, wallet_addresses: DataFrame) -> DataFrame:
        """Write successful transactions since the cutoff from the given addresses, on any chain."""
        recent_df = extract_successful_transactions(
            self.tables["chain_transactions"], self.chains, self.cutoff
        )
        sent_df = listed_in(recent_df, "from_address", wallet_addresses)
        return self._write("chain_transactions", sent_df, "chain_id")

    def lending_events(self) -> DataFrame:
        events = filter_by_chains(self.tables["lending_events"], self.chains)
        recent_df = events.filter(col("block_timestamp") >= self.cutoff).select(
            *_LENDING_FIELDS
        )
        return self._write("lending_events", recent_df, "chain_id")

    def tokens(self) -> DataFrame:
        return self._write_whole("tokens", JSON_LINES)

    def token_transfers(self, contract_addresses: DataFrame) -> DataFrame:
        """Write transfers of the tokens in ``contract_addresses``, on any chain."""
        filter_registered = partial(
            listed_in, column="contract_address", addresses=contract_addresses
        )
        return self._write_whole("token_transfers", CSV, filter_registered)

    def _list_and_transactions(self) -> Datasets:
        addresses = self.wallet_addresses()
        return {
            "wallet_addresses": addresses,
            "chain_transactions": self.chain_transactions(addresses),
        }

    def _list_and_transfers(self) -> Datasets:
        addresses = self.contract_addresses()
        return {
            "contract_addresses": addresses,
            "token_transfers": self.token_transfers(addresses),
        }

    def _side_by_side(self, *tasks: Callable[[], Datasets]) -> Datasets:
        results = run_concurrently(self.tables.spark, tasks)
        return {name: df for datasets in results for name, df in datasets.items()}

    def whole_records(self) -> Datasets:
        """Write the three datasets that retain all source fields."""
        return self._side_by_side(
            lambda: {"smart_contracts": self.smart_contracts()},
            lambda: {"tokens": self.tokens()},
            lambda: {
                "token_transfers": self.token_transfers(self.contract_addresses())
            },
        )

    def run(self) -> Datasets:
        """Write all nine datasets, independent ones concurrently, and return them by name."""
        return self._side_by_side(
            self._list_and_transactions,
            self._list_and_transfers,
            lambda: {"wallets": self.wallets()},
            lambda: {"multichain_wallets": self.multichain_wallets()},
            lambda: {"smart_contracts": self.smart_contracts()},
            lambda: {"lending_events": self.lending_events()},
            lambda: {"tokens": self.tokens()},
        )


def count_dataset_rows(datasets: Datasets) -> DataFrame:
    """Count rows per ``dataset`` and ``chain_id``, using "all" if there is no chain column."""
    default_chain_id = lit("all").alias("chain_id")
    chain_dfs = {
        name: df.select("chain_id" if "chain_id" in df.columns else default_chain_id)
        for name, df in datasets.items()
    }
    combined_df = union_with_label(chain_dfs, "dataset")
    return combined_df.groupBy("dataset", "chain_id").agg(count("*").alias("row_count"))


def _iter_field_digests(
    record: Column | DataFrame, schema: StructType, prefix: str
) -> Iterator[Column]:
    """Yield each field's name and a digest of its value, flattening nested structs."""
    for field in schema:
        name = prefix + field.name
        value = record[field.name]
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _iter_field_digests(value, data_type, f"{name}.")
            continue
        if isinstance(data_type, FractionalType):
            # Adding 0 normalizes -0.0 to 0.0.
            value += 0
        text = (
            value.cast("string")
            if isinstance(data_type, AtomicType)
            else to_json(value)
        )
        yield struct(
            lit(name).alias("field_name"), unhex(sha2(text, 256)).alias("value")
        )


def count_field_values(datasets: Datasets) -> DataFrame:
    """Count non-null and distinct values per ``dataset``, ``chain_id`` and populated field."""
    digest_dfs = {
        name: df.select(
            "chain_id",
            inline(array(*_iter_field_digests(df, df.drop("chain_id").schema, ""))),
        )
        for name, df in datasets.items()
    }
    return (
        union_with_label(digest_dfs, "dataset")
        .dropna(subset="value")
        .groupBy("dataset", "chain_id", "field_name")
        .agg(
            count("*").alias("filled_rows"),
            count_distinct("value").alias("distinct_values"),
        )
    )
