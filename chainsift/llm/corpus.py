"""Helpers for reading corpus tables, locating tokenizer files and applying kernels to text."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, make_valid_utf8

from chainsift.errors import SetupError
from chainsift.llm.kernels.arrays import chunks

# Kernels use tens of bytes of memory per input byte, plus a small overhead per document.
CHUNK_BYTES = 1 << 20
TEXT_OVERHEAD = 1 << 10

# Kernels that process each distinct word once use less memory and benefit from larger chunks.
LEXICON_BYTES = 8 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file in ``$TOKENIZER_DIR``. Only the driver reads it."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir) / name


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default batch of 10,000 documents is held in multiple copies outside the JVM heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def per_text(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to the full text of each row, returning a column of ``return_type``.

    The kernel receives about ``chunk_bytes`` at a time, regardless of Spark's batch size.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            list(map(kernel, chunks(texts, chunk_bytes, TEXT_OVERHEAD)))
        )
        # Arrow's pool retains freed memory; release it so NumPy and the next kernel can use it.
        pa.default_memory_pool().release_unused()
        return results

    return apply_kernel(sanitize_text(column))
