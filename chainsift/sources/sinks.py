"""Sinks for versioned output tables and external indexes.

Each table write goes to a new folder that becomes visible once committed. Nothing is overwritten or
deleted, so concurrent readers are unaffected and a failed job leaves the previous version current.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chainsift.operators.unions import union_allow_missing
from chainsift.sources.folders import Folder
from chainsift.sources.formats import PARQUET, FileFormat
from chainsift.sources.literals import literal_table

_log = logging.getLogger(__name__)


def _list_versions(folder: Folder) -> dict[int, Folder]:
    return {
        int(name.removeprefix("v")): data_dir
        for name, data_dir in folder.committed().items()
    }


@contextmanager
def _write_next_version(folder: Folder) -> Iterator[Folder]:
    with folder.committing(f"v{max(_list_versions(folder), default=0) + 1}") as target:
        yield target
    _log.info("wrote %s", target.path)


def _load(folder: Folder, schema: StructType, file_format: FileFormat) -> DataFrame:
    df = folder.spark.read.load(
        folder.path, file_format.name, schema, **file_format.read_options
    )
    return df.select(*schema.names)


class Dataset:
    """A table that each run replaces with a new version (``v1``, ...). The highest is current."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self._format = file_format
        self._partition_by = partition_by

    def version(self) -> int | None:
        """Return the current version, or None before the first write."""
        return max(_list_versions(self.folder), default=None)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new version and return the stored rows."""
        writer = rows.select(*self.schema.names).write.partitionBy(*self._partition_by)
        with _write_next_version(self.folder) as target:
            writer.save(target.path, self._format.name, **self._format.write_options)
        return _load(target, self.schema, self._format)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first write."""
        if versions := _list_versions(self.folder):
            return _load(versions[max(versions)], self.schema, self._format)
        return literal_table(self.folder.spark, [], self.schema)


def replace_table(
    rows: DataFrame,
    folder: Folder,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the dataset in ``folder`` with ``rows`` and return the stored rows."""
    return Dataset(folder, rows.schema, file_format, partition_by).replace(rows)


def replace_partitions(
    partitions: Mapping[tuple[str, ...], DataFrame],
    folder: Folder,
    file_format: FileFormat,
    column: str,
) -> DataFrame:
    """Like ``replace_table``, but with a separate schema for each group of ``column`` values.

    Files contain only their partition's columns. The other columns are null in the result.
    """
    with _write_next_version(folder) as target:
        for df in partitions.values():
            writer = df.write.mode("append").partitionBy(column)
            writer.save(target.path, file_format.name, **file_format.write_options)
    return union_allow_missing(
        _load(target, df.schema, file_format).filter(col(column).isin(*values))
        for values, df in partitions.items()
    )


class Index(Protocol):
    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, one per key, replacing whole records. Merging a batch is idempotent."""


@dataclass(frozen=True)
class ExternalIndex:
    """An index written via a Spark connector. ``options`` sets the key column as document id."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()
