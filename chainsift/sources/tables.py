"""Batch and streaming readers for a deployment's source tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chainsift.errors import SetupError
from chainsift.operators.unions import union_all
from chainsift.schemas import TABLES, build_struct
from chainsift.sources.folders import Folder
from chainsift.sources.formats import (
    UNLIMITED_FILE_AGE_OPTIONS,
    BATCH_LIMIT_OPTIONS,
    FILE_FORMATS,
)


@dataclass(frozen=True)
class Source:
    """A data source for a table, or for one chain's rows, in any format that Spark supports.

    File sources use ``path``. Connectors such as ``jdbc`` or ``mongodb`` are configured through
    ``options``, including their partitioning and credentials. ``chain_id`` adds that column to a
    single-chain source that lacks it. ``fields`` maps column names to source field names where the
    ``camel_case`` conversion isn't enough.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    chain_id: str | None = None
    fields: Mapping[str, str] = field(default_factory=dict)
    camel_case: bool = False

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format).options(**self._options())
        # JDBC tables provide their own schema, and Spark rejects a user-specified one.
        if self.format != "jdbc":
            reader = reader.schema(self._stored(schema))
        return self._conform(reader.load(self.path), schema)

    def read_whole(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Like ``read``, but append all undeclared source columns under their original names.

        These are inferred from Parquet footers, or by scanning JSON or CSV data.
        """
        options = (
            {"mergeSchema": "true"} if self.format == "parquet" else {}
        ) | self._options()
        inferred = spark.read.load(self.path, self.format, **options).schema
        declared = {
            name.lower() for name in [*schema.names, *map(self._field, schema.names)]
        }
        extra = StructType(
            [column for column in inferred if column.name.lower() not in declared]
        )
        source = replace(
            self, fields={**self.fields, **dict(zip(extra.names, extra.names))}
        )
        return source.read(spark, build_struct(schema, extra))

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.format(self.format).schema(self._stored(schema))
        options, path = self._options(), self.path
        if self.format in FILE_FORMATS:
            limit_options = (
                {} if "maxFilesPerTrigger" in options else BATCH_LIMIT_OPTIONS
            )
            options = UNLIMITED_FILE_AGE_OPTIONS | limit_options | options
            # File streams require a directory or glob. Use a glob so that single files work too.
            parent, slash, name = path.rstrip("/").rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        return self._conform(reader.options(**options).load(path), schema)

    def _options(self) -> dict[str, str]:
        file_format = FILE_FORMATS.get(self.format)
        return {**(file_format.read_options if file_format else {}), **self.options}

    def _field(self, column: str) -> str:
        if column in self.fields or not self.camel_case:
            return self.fields.get(column, column)
        first, *rest = column.split("_")
        return first + "".join(
            word.upper() if word == "usd" else word.title() for word in rest
        )

    def _stored(self, schema: StructType) -> StructType:
        columns = [
            column
            for column in schema
            if not (self.chain_id and column.name == "chain_id")
        ]
        return build_struct(**{self._field(c.name): c.dataType for c in columns})

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        if self.chain_id:
            df = df.withColumn(self._field("chain_id"), lit(self.chain_id))
        if df.schema == schema:
            return df
        columns = [
            col(self._field(c.name)).cast(c.dataType).alias(c.name) for c in schema
        ]
        return df.select(*columns)


class Tables:
    """Source tables by name: ``tables["wallets"]`` is a DataFrame with the declared schema.

    A table is the union of its ``sources`` entries, falling back to ``NAME.parquet`` in ``folder``.
    The file listing is refreshed on every access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        sources: Mapping[str, Sequence[Source]] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._sources = sources or {}
        self._views: dict[str, Callable[[], DataFrame]] = {}

    def with_sources(self, **sources: Sequence[Source]) -> "Tables":
        """Return a copy with the sources of the given tables overridden."""
        tables = Tables(self.spark, self._folder, {**self._sources, **sources})
        return tables.with_views(**self._views)

    def with_views(self, **views: Callable[[], DataFrame]) -> "Tables":
        """Return a copy that uses the given functions for batch reads of the named tables."""
        tables = Tables(self.spark, self._folder, self._sources)
        tables._views = self._views | views
        return tables

    def __contains__(self, name: str) -> bool:
        if name in self._sources or self._folder is None:
            return name in self._sources
        return Folder(self.spark, self.sources(name)[0].path).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._views:
            return self._views[name]()
        return union_all(
            source.read(self.spark, TABLES[name]) for source in self.sources(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing rows and any that are added later."""
        return union_all(
            source.stream(self.spark, TABLES[name]) for source in self.sources(name)
        )

    def sources(self, name: str) -> Sequence[Source]:
        if name in self._sources:
            return self._sources[name]
        if self._folder is None:
            raise SetupError(f"no source is given for table {name}")
        return [Source(f"{self._folder}/{name}.parquet")]


# Input to a named query: a folder with ``NAME.parquet`` for each table, or configured sources.
Data = str | Tables


def resolve_tables(spark: SparkSession, data: Data) -> Tables:
    return data if isinstance(data, Tables) else Tables(spark, data)
