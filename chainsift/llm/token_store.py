"""Storage for a corpus as a single sequence of token ids, using directly addressable codes.

A store is a directory with two Parquet tables, so it uses Spark's commit protocol and works on any
file system Spark supports. ``segments`` has one file per shard (a ``doc_id`` range). Each row holds
whole documents: their ids and lengths, their ``begin`` and ``end`` token offsets within the shard,
and the uncompressed ``levels`` of their codes. ``shards`` is written last and records each shard's
start offset.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    crc32,
    explode,
    sequence,
    shiftright,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from chainsift.llm.corpus import (
    LEXICON_BYTES,
    limit_arrow_batch_size,
    per_text,
    tokenizer_file,
)
from chainsift.llm.kernels.addressable import Level, encode_levels, read_levels
from chainsift.llm.kernels.arrays import (
    to_binary_array,
    byte_view,
    split_balanced_ranges,
    lengths_to_offsets,
)
from chainsift.llm.kernels.byte_pairs import TextEncoder
from chainsift.llm.ranges import IdRanges
from chainsift.sources.folders import resolve_output_folder

TOKENIZER = "byte_bpe_50k.json"

_LEVEL_TYPE = pa.struct(
    {"width": pa.int32()} | dict.fromkeys(Level._fields[1:], pa.binary())
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "begin": pa.int64(),
        "end": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "levels": pa.list_(_LEVEL_TYPE),
    }
)

# Keep row groups small, since a point lookup reads an entire row group.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "8",
}

# Requested positions are joined to segments on pages of 65,536 tokens, which bounds group size.
_PAGE_BITS = 16


def _segments(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, end_id: int, segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack one shard's sorted documents into encoded segments."""
    begin = 0
    for batch in batches:
        data, offsets = byte_view(batch["ids"])
        ids = data.view(dtype)
        offsets = offsets // dtype.itemsize
        lengths = np.diff(offsets) + 1
        for start, stop in split_balanced_ranges(lengths, segment_tokens):
            tokens = ids[offsets[start] : offsets[stop]].astype(np.uint32)
            tokens = np.insert(
                tokens, offsets[start + 1 : stop + 1] - offsets[start], end_id
            )
            segment = {
                "shard": batch["shard"][start].as_py(),
                "begin": begin,
                "end": begin + len(tokens),
                "doc_ids": batch["doc_id"][start:stop].to_pylist(),
                "lengths": lengths[start:stop],
                "levels": encode_levels(tokens),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENTS_SCHEMA)
            begin += len(tokens)


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for segment in batch.to_struct_array():
            fields = segment.as_py()
            yield fields, [Level(**level) for level in fields["levels"]]


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        offsets = lengths_to_offsets(np.array(segment["lengths"]))
        tokens = read_levels(levels, np.arange(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(tokens.astype("<u4"), offsets),
            }
        )


def _decode_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        positions = np.array(segment["positions"], np.int64)
        tokens = read_levels(levels, positions - segment["start"])
        yield pa.record_batch({"position": positions, "token_id": tokens})


def _page_index(position: Column) -> Column:
    return shiftright(position, _PAGE_BITS)


def _lookup_positions(segments: DataFrame, positions: DataFrame) -> DataFrame:
    """Match positions to segments by their bounds, then fetch codes only for those segments."""
    position = col("position").cast("bigint")
    first_pos = col("start")
    last_pos = first_pos + col("end") - col("begin") - 1
    positions_by_page = positions.groupBy(_page_index(position).alias("page")).agg(
        collect_set(position).alias("positions")
    )
    segment_positions = F.filter(
        "positions", lambda pos: pos.between(first_pos, last_pos)
    ).alias("positions")
    requests = (
        segments.withColumn(
            "page", explode(sequence(_page_index(first_pos), _page_index(last_pos)))
        )
        .join(positions_by_page, "page")
        .select("shard", "begin", segment_positions)
        .where(size("positions") > 0)
    )
    matched = segments.join(requests, ["shard", "begin"]).select(
        "start", "levels", "positions"
    )
    return matched.mapInArrow(_decode_tokens, "position bigint, token_id bigint")


class TokenStore:
    """Reader for the store at ``path``. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        limit_arrow_batch_size(spark)
        self.path = path
        self._shards = spark.read.parquet(f"{path}/shards")
        self._segments = (
            spark.read.parquet(f"{path}/segments")
            .join(broadcast(self._shards), "shard")
            .withColumn("start", col("start") + col("begin"))
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and ``ids``, including the end token.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._segments.mapInArrow(_decode_documents, schema)

    def checksums(self) -> DataFrame:
        """Return ``documents()`` with ``ids`` replaced by ``ids_crc32``, for verifying a store."""
        return self.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up the ``token_id`` at each distinct, in-range ``position``.

        The scan prunes unrelated shards and row groups, and only the requested tokens are decoded.
        """
        shards = sorted((row.start, row.shard) for row in self._shards.collect())
        requested = sorted(
            {int(position) for position in positions if shards and position >= 0}
        )
        target_shards = [
            shards[bisect_right(shards, (position, np.inf)) - 1]
            for position in requested
        ]
        local_offsets = [
            position - start for position, (start, _) in zip(requested, target_shards)
        ]
        candidates = self._segments.where(
            col("shard").isin({shard for _, shard in target_shards})
            & (col("end") > min(local_offsets, default=0))
            & (col("begin") <= max(local_offsets, default=0))
        )
        table = pa.table({"position": pa.array(requested, pa.int64())})
        return _lookup_positions(
            candidates, candidates.sparkSession.createDataFrame(table)
        )

    def gather(self, positions: DataFrame) -> DataFrame:
        """Like ``tokens_at``, but for a DataFrame of any size with a ``position`` column.

        Null and out-of-range positions are dropped, and the rest are deduplicated.
        Extra columns are ignored.
        """
        return _lookup_positions(self._segments, positions)


def write_token_store(
    docs: DataFrame,
    path: str | None = None,
    tokenizer: Path | str | None = None,
    end_id: int = 0,
    shards: int | None = None,
    segment_tokens: int = 1 << 16,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``path`` must not already contain a store and defaults to scratch space. ``tokenizer`` is the
    path to a Hugging Face ``tokenizers`` file. About ``shards`` files are written, by default one
    per shuffle partition. Only ids are shuffled, not the text.

    Null or empty text is stored as just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by their encoded bytes. Documents are never split, so a very long one
    produces an oversized segment. Extra columns are ignored, and empty input yields an empty store.
    """
    spark = docs.sparkSession
    output_dir = resolve_output_folder(spark, path).path
    encoder = TextEncoder(
        Tokenizer.from_file(str(tokenizer or tokenizer_file(TOKENIZER)))
    )
    ranges = IdRanges.of(docs, shards)
    pack = partial(
        _segments, dtype=encoder.dtype, end_id=end_id, segment_tokens=segment_tokens
    )
    (
        docs.select(
            ranges.number().alias("shard"),
            col("doc_id").cast("bigint"),
            per_text(encoder, "binary", chunk_bytes=LEXICON_BYTES).alias("ids"),
        )
        .repartitionById(len(ranges), "shard")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(pack, from_arrow_schema(_SEGMENTS_SCHEMA))
        .write.options(**_FILE_OPTIONS)
        .parquet(f"{output_dir}/segments")
    )

    segments = spark.read.parquet(f"{output_dir}/segments")
    sizes = (
        segments.groupBy("shard")
        .agg(F.max("end").alias("tokens"))
        .toArrow()
        .sort_by("shard")
    )
    starts = {
        "shard": sizes["shard"],
        "start": lengths_to_offsets(sizes["tokens"].to_numpy())[:-1],
    }
    spark.createDataFrame(pa.table(starts)).coalesce(1).write.parquet(
        f"{output_dir}/shards"
    )
    return TokenStore(spark, output_dir)
