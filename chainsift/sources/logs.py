"""Append-only Parquet tables, written per micro-batch and compacted to keep reads efficient.

``foreachBatch`` may replay its last batch after a failure, so batches that are already committed
are skipped. A table must therefore have a single writer and be kept with that writer's checkpoint.

Batches are written to the current generation, a folder ``g0``, ``g1``, and so on. Every few
batches, small segments are compacted and a new generation starts with a manifest of the active
segments. The number of files that a reader lists and opens thus depends on the data volume, not on
the number of batches. Files are never renamed, overwritten or deleted.
"""

import json
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from chainsift.operators.keyed import (
    earliest_per_key,
    latest_per_key,
    lookup,
    apply_bloom_filter,
)
from chainsift.operators.packing import repartition_packed
from chainsift.schemas import BIGINT, build_struct
from chainsift.session import enable_concurrent_writers
from chainsift.sources.folders import Folder, find_last_sequence_number, materialize
from chainsift.sources.formats import HEX_PARQUET, PARQUET, FileFormat
from chainsift.sources.literals import literal_table

COMPACTION_INTERVAL = 16

# Compaction includes an older segment if it is tiny or at most _GROWTH times the size selected so
# far. This limits both the number of segments and write amplification.
_GROWTH, _TINY_BYTES = 4, 1 << 20

_START = "start"
_BATCH = "batch"
_LIST = "parts.json"

_log = logging.getLogger(__name__)


class _Segment(NamedTuple):
    """A folder containing batches ``first`` through ``last``.

    A segment in the manifest also records its ``size``, and either its time range (``span``) or its
    number of ``buckets`` and which of them are ``empty``.
    """

    first: int
    last: int
    path: str
    size: int | None = None
    span: Sequence[int] | None = None
    buckets: int = 0
    empty: Sequence[int] = ()


class _Generation(NamedTuple):
    number: int
    listed: list[_Segment]
    fresh: list[_Segment]

    @property
    def parts(self) -> list[_Segment]:
        return self.listed + self.fresh


def _include_older_segments(
    selected: list[_Segment], older: list[_Segment]
) -> list[_Segment]:
    for segment in reversed(older):
        if segment.size > max(_GROWTH * sum(seg.size for seg in selected), _TINY_BYTES):
            break
        selected = [segment, *selected]
    return selected


def _estimate_scan_size(
    segments: Sequence[_Segment], hashes: Collection[int] | None = None
) -> int:
    """Estimate the bytes in the manifest's segments, or in their buckets for the given hashes."""

    def scan_fraction(segment: _Segment) -> float:
        if not segment.buckets or hashes is None:
            return 1
        return (
            len({key_hash % segment.buckets for key_hash in hashes}) / segment.buckets
        )

    return int(sum(seg.size * scan_fraction(seg) for seg in segments if seg.size))


class _SegmentedLog(ABC):
    """Base class that tracks segments. Subclasses define the compaction strategy."""

    def __init__(self, folder: Folder, schema: StructType, fold_every: int):
        self.folder = folder
        self.schema = schema
        self._fold_every = fold_every

    def _below(self, folder: Folder) -> str:
        return folder.path.removeprefix(f"{self.folder.path}/")

    def _files(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return literal_table(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*((self.folder / path).path for path in paths))

    def _generation(self) -> _Generation:
        number = find_last_sequence_number(
            lambda n: (self.folder / f"g{n}").has_commits()
        )
        commits = (self.folder / f"g{number}").committed()
        manifest = (
            json.loads((commits.pop(_START) / _LIST).read_text()) if number else []
        )
        batches = {
            int(name.removeprefix(_BATCH)): folder for name, folder in commits.items()
        }
        new_segments = [
            _Segment(batch, batch, self._below(batches[batch]))
            for batch in sorted(batches)
        ]
        return _Generation(
            number, [_Segment(*fields) for fields in manifest], new_segments
        )

    def last_batch(self) -> int | None:
        return max((seg.last for seg in self._generation().parts), default=None)

    @abstractmethod
    def _write_batch(self, df: DataFrame, batch_id: int, target: Folder) -> None:
        """Write a batch as a segment."""

    @abstractmethod
    def _write_fold(self, segments: Sequence[_Segment], target: Folder) -> int:
        """Compact the segments into one and return its number of buckets."""

    @abstractmethod
    def _due_for_folding(self, generation: _Generation) -> list[_Segment] | None:
        """Return the segments to compact, or None if the next generation isn't due yet."""

    @abstractmethod
    def _described(self, segment: _Segment) -> _Segment:
        """Return the segment with the data-skipping statistics to store in the manifest."""

    def _add(self, df: DataFrame, batch_id: int) -> None:
        generation = self._generation()
        if any(seg.last >= batch_id for seg in generation.parts):
            _log.info("%s holds batch %d already", self.folder.path, batch_id)
            return
        with (self.folder / f"g{generation.number}").committing(
            f"{_BATCH}{batch_id}"
        ) as target:
            self._write_batch(df.select(*self.schema.names), batch_id, target)

    def _sized_generation(self) -> _Generation:
        generation = self._generation()
        sized = [
            seg._replace(size=(self.folder / seg.path).size())
            for seg in generation.fresh
        ]
        return generation._replace(fresh=sized)

    def _fold(
        self, select_segments: Callable[[_Generation], list[_Segment] | None]
    ) -> None:
        generation = self._sized_generation()
        if (selected := select_segments(generation)) is not None:
            self._start_next(generation, selected, partial(self._write_fold, selected))

    def _start_next(
        self,
        generation: _Generation,
        selected: list[_Segment],
        write: Callable[[Folder], int],
    ) -> None:
        """Commit the next generation, replacing ``selected`` with the output of ``write``."""
        retained = [seg for seg in generation.listed if seg not in selected]
        added = [seg for seg in generation.fresh if seg not in selected]
        with (self.folder / f"g{generation.number + 1}").committing(
            _START
        ) as start_dir:
            if selected:
                num_buckets = write(data_dir := start_dir / "rows")
                batch_range = min(seg.first for seg in selected), max(
                    seg.last for seg in selected
                )
                added.append(
                    _Segment(
                        *batch_range,
                        self._below(data_dir),
                        data_dir.size(),
                        buckets=num_buckets,
                    )
                )
            (start_dir / _LIST).write_text(
                json.dumps([*retained, *map(self._described, added)])
            )

    def compact(self) -> None:
        """Compact all segments regardless of size. Writes already compact as needed."""
        self._fold(lambda generation: generation.parts or None)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it, or a later one, is already committed."""
        self._add(df, batch_id)
        self._fold(self._due_for_folding)

    def follow(
        self, source: "BatchLog", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the unprocessed batches of ``source`` and merge the result."""
        last_processed = self.last_batch()
        latest = source.last_batch()
        if latest not in (None, last_processed):
            self.merge(
                transform(source.read(after=last_processed, before=latest + 1)), latest
            )


class BatchLog(_SegmentedLog):
    """An append-only table. Automatic compaction skips segments that reach the target file size.

    Files are partitioned by the ``partition_by`` columns. If ``time`` names an integer column, a
    read of a time range skips the segments that don't overlap it.
    """

    _FILE_BYTES = 128 << 20

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        time: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(folder, schema, fold_every)
        self._options = file_format.write_options
        self._time = time
        # Partition discovery needs one root. A copy in the files lets one scan read all segments.
        self._copies = {name: f"_{name}" for name in partition_by}

    def _write(self, df: DataFrame, target: Folder) -> None:
        if self._copies:
            enable_concurrent_writers(df.sparkSession)
        df = df.withColumns({copy: col(name) for name, copy in self._copies.items()})
        df.write.options(**self._options).partitionBy(*self._copies).parquet(
            target.path
        )

    def _write_batch(self, df: DataFrame, batch_id: int, target: Folder) -> None:
        if self._time:
            df = df.sortWithinPartitions(*self._copies, self._time)
        self._write(df.withColumn("_batch", lit(batch_id).cast(BIGINT)), target)

    def _write_fold(self, segments: Sequence[_Segment], target: Folder) -> int:
        num_files = sum(seg.size for seg in segments) // self._FILE_BYTES + 1
        self._write(self._scan(segments).coalesce(num_files), target)
        return 0

    def _due_for_folding(self, generation: _Generation) -> list[_Segment] | None:
        def filter_small(segments: list[_Segment]) -> list[_Segment]:
            return [seg for seg in segments if seg.size < self._FILE_BYTES]

        if len(generation.fresh) < self._fold_every:
            return None
        return _include_older_segments(
            filter_small(generation.fresh), filter_small(generation.listed)
        )

    def _span(self, df: DataFrame) -> tuple[int, int]:
        """Return the minimum and maximum time, or an empty range if there are no rows."""
        min_time, max_time = df.agg(F.min(self._time), F.max(self._time)).first()
        return (2**63 - 1, -(2**63)) if min_time is None else (min_time, max_time)

    def _described(self, segment: _Segment) -> _Segment:
        return (
            segment._replace(span=self._span(self._scan([segment])))
            if self._time
            else segment
        )

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = build_struct(self.schema, _batch=BIGINT)
        file_schema = build_struct(
            **{self._copies.get(c.name, c.name): c.dataType for c in schema}
        )
        return self._files([seg.path for seg in segments], file_schema).toDF(
            *schema.names
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch like ``merge`` and return its stored rows."""
        self._add(df, batch_id)
        stored_df = self.read(after=batch_id - 1, before=batch_id + 1)
        self._fold(self._due_for_folding)
        return stored_df

    def append_unseen(
        self, df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``df`` against earlier batches, append it and return the stored rows.

        Keys must be unique in ``df``, and a key must always have the same time, so only stored rows
        within the batch's time range are read. This detects arbitrarily late duplicates without
        unbounded streaming state.
        """
        if self.last_batch() is not None:
            df, keys = materialize(df), list(keys)
            existing_df = self.read(before=batch_id, during=self._span(df))
            # A small batch is broadcast in the semi join, which avoids shuffling the stored rows.
            df = df.join(existing_df.join(df, keys, "left_semi"), keys, "left_anti")
        return self.append(df, batch_id)

    def read(
        self,
        after: int | None = None,
        before: int | None = None,
        during: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read rows, optionally within exclusive batch id bounds and an inclusive time range."""
        min_batch = -math.inf if after is None else after + 1
        max_batch = math.inf if before is None else before - 1
        min_time, max_time = during or (-math.inf, math.inf)
        segments = [
            seg
            for seg in self._generation().parts
            if seg.last >= min_batch and seg.first <= max_batch
            if not seg.span or (seg.span[1] >= min_time and seg.span[0] <= max_time)
        ]
        df = self._scan(segments)
        if any(seg.first < min_batch for seg in segments):
            df = df.filter(col("_batch") >= min_batch)
        if any(seg.last > max_batch for seg in segments):
            df = df.filter(col("_batch") <= max_batch)
        if during:
            df = df.filter(col(self._time).between(min_time, max_time))
        return df.select(*self.schema.names)


class KeyedLog(_SegmentedLog):
    """A table optimized for lookups by ``key``, where ``combine`` merges rows with the same key.

    ``combine`` must give the same result on partially combined input. Compacted segments are
    hash-bucketed and sorted by the key. New batches are compacted as soon as they total a few
    megabytes, so a lookup reads only the uncompacted batches and one bucket per compacted segment.
    """

    _FRESH_BYTES = 4 << 20
    _MAX_BUCKETS = 1 << 16
    _FORMAT = PARQUET

    # Maximum number of lookup keys to push down as a filter, in addition to bucket pruning.
    _PUSHED_KEYS = 1_000

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(folder, schema, fold_every)
        self._key = key
        self._combine = combine

    def _write_batch(self, df: DataFrame, batch_id: int, target: Folder) -> None:
        df.write.options(**self._FORMAT.write_options).parquet(target.path)

    def _write_fold(self, segments: Sequence[_Segment], target: Folder) -> int:
        return self._write_buckets(self._scan(segments), segments, target)

    def _with_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(self._key), lit(num_buckets)).cast("int")
        )

    def _combined_by_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return self._with_bucket(self._combine(df), num_buckets).hint(
            "rebalance", "bucket"
        )

    def _write_buckets(
        self, df: DataFrame, segments: Sequence[_Segment], target: Folder
    ) -> int:
        # The bucket count scales with sqrt(size): 8 at 10 MB, 256 at 10 GB, 32,768 at 100 TB.
        sqrt_size = math.isqrt(sum(seg.size for seg in segments) >> 18)
        num_buckets = min(1 << sqrt_size.bit_length(), self._MAX_BUCKETS)
        (
            self._combined_by_bucket(df, num_buckets)
            .sortWithinPartitions("bucket", self._key)
            .write.options(**self._FORMAT.write_options)
            .option(f"parquet.bloom.filter.enabled#{self._key}", True)
            .option("parquet.bloom.filter.adaptive.enabled", True)
            .parquet(target.path, partitionBy="bucket")
        )
        return num_buckets

    def _due_for_folding(self, generation: _Generation) -> list[_Segment] | None:
        new_segments = generation.fresh
        if (
            len(new_segments) < self._fold_every
            and sum(seg.size for seg in new_segments) < self._FRESH_BYTES
        ):
            return None
        return _include_older_segments(new_segments, generation.listed)

    def _described(self, segment: _Segment) -> _Segment:
        non_empty_buckets = (self.folder / segment.path).numbers("bucket=")
        return segment._replace(
            empty=sorted(set(range(segment.buckets)) - set(non_empty_buckets))
        )

    def _scan(
        self, segments: Sequence[_Segment], hashes: Collection[int] | None = None
    ) -> DataFrame:
        paths = []
        for segment in segments:
            if segment.buckets and hashes is not None:
                buckets = {key_hash % segment.buckets for key_hash in hashes} - set(
                    segment.empty
                )
                paths += [f"{segment.path}/bucket={bucket}" for bucket in buckets]
            else:
                paths.append(segment.path)
        return self._files(paths, self.schema)

    def _settled(
        self, df: DataFrame, size: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Combine the rows from a scan of ``size`` bytes, optionally filtered to ``keys``."""
        return self._combine(
            df if keys is None else lookup(df, keys, [self._key], "left_semi")
        )

    def _combined(
        self, columns: Collection[str], wanted: DataFrame | None
    ) -> DataFrame:
        segments = self._generation().parts
        if wanted is None or not segments:
            return self._settled(
                self._scan(segments).select(*columns), _estimate_scan_size(segments)
            )
        hash_col = pmod(xxhash64(self._key), lit(self._MAX_BUCKETS)).alias("hash")
        hash_by_key = dict(
            wanted.select(self._key, hash_col).distinct().take(self._PUSHED_KEYS + 1)
        )
        if len(hash_by_key) <= self._PUSHED_KEYS:
            df = self._scan(segments, hash_by_key.values()).select(*columns)
            df = df.filter(col(self._key).isin(list(hash_by_key)))
            return self._settled(
                df, _estimate_scan_size(segments, hash_by_key.values())
            )
        hashes = [row.hash for row in wanted.select(hash_col).distinct().collect()]
        df = apply_bloom_filter(
            self._scan(segments, hashes).select(*columns), wanted, self._key
        )
        return self._settled(
            df, _estimate_scan_size(segments, hashes), wanted.select(self._key)
        )

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial rows, unless it has already been written to."""
        if self.last_batch() is None:
            self.merge(df, -1)

    def read(self, *columns: str, wanted: DataFrame | None = None) -> DataFrame:
        """Read the combined rows for all keys, or for those in ``wanted`` using bucket pruning.

        If ``columns`` are given, only those are read. They must include what ``combine`` needs.
        """
        return self._combined(columns or self.schema.names, wanted)


def estimate_stored_size(df: DataFrame) -> int:
    """Estimate the stored bytes of hex strings in a ``WideLog`` as a third of their length."""
    lengths = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    return df.agg(zeroifnull(F.sum(sum(lengths, lit(0).cast(BIGINT))))).first()[0] // 3


class WideLog(KeyedLog):
    """A ``KeyedLog`` for large hex strings that shuffles once per write and once per read.

    Each batch must have a bounded number of rows per key. ``combine`` merges the rows, and must
    group by the columns passed to it, since the data is already partitioned by them.
    """

    _FORMAT = HEX_PARQUET

    # Target stored bytes per read task. The data is several times larger in each of its sorts.
    _TASK_BYTES = 16 << 20

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: str,
        combine: Callable[[DataFrame, Sequence[str]], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(folder, schema, key, fold_every=fold_every)
        self._settle = combine

    def _combined_by_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        df = self._with_bucket(df, num_buckets)
        repartitioned_df = repartition_packed(df, "bucket", num_buckets, by_id=True)
        return self._settle(repartitioned_df, ["bucket", self._key])

    def _settled(
        self, df: DataFrame, size: int, keys: DataFrame | None = None
    ) -> DataFrame:
        # Spark sizes tasks by packed and compressed bytes, which is only adequate for small reads.
        num_tasks = size // self._TASK_BYTES
        is_large = num_tasks > self.folder.spark.sparkContext.defaultParallelism
        repartition = partial(
            repartition_packed,
            key=self._key,
            partitions=num_tasks if is_large else None,
        )
        df = self._settle(repartition(df), [self._key])
        # Spark would push a semi join below the packing step and shuffle the unpacked strings.
        return (
            df
            if keys is None
            else df.join(repartition(keys.distinct()).hint("merge"), self._key)
        )

    def merge(self, df: DataFrame, batch_id: int, size: int | None = None) -> None:
        """Write a batch, directly into a compacted segment if its size would trigger compaction.

        Unless ``size`` is given, ``df`` is evaluated a second time by ``estimate_stored_size``.
        """
        size = estimate_stored_size(df) if size is None else size
        generation = self._sized_generation()
        if size < self._FRESH_BYTES or any(
            seg.last >= batch_id for seg in generation.parts
        ):
            super().merge(df, batch_id)
            return
        pending_segment = _Segment(batch_id, batch_id, "", size)
        selected = _include_older_segments(
            [*generation.fresh, pending_segment], generation.listed
        )
        df = self._scan(selected[:-1]).unionByName(df.select(*self.schema.names))
        self._start_next(
            generation, selected, partial(self._write_buckets, df, selected)
        )


class KeyedTable(KeyedLog):
    """A table deduplicated on ``keys``, the first of which is the lookup key.

    Keeps the row with the highest ``order`` across all batches, or the lowest if ``earliest``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        earliest: bool = False,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        deduplicate = earliest_per_key if earliest else latest_per_key
        super().__init__(
            folder, schema, keys[0], lambda df: deduplicate(df, keys, order), fold_every
        )
        self._deciding = [*keys, *order]

    def read(self, *columns: str, wanted: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Pass ``columns`` to avoid scanning unneeded columns."""
        columns = columns or self.schema.names
        required_columns = dict.fromkeys([*self._deciding, *columns])
        return self._combined(required_columns, wanted).select(*columns)
