"""File formats and the read and write options needed for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# For hashes, addresses and bytecode, which Snappy (Spark's default codec) compresses poorly.
HEX_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})

# For full messages: unique hex strings, from a few bytes to megabytes per row. The writer checks
# the page size more often than by default, so consecutive large rows can't overflow its buffer.
MESSAGE_PARQUET = FileFormat(
    "parquet",
    write_options={
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "100",
    },
)

JSON_LINES = FileFormat("json", read_options={"encoding": "UTF-8", "mode": "FAILFAST"})

# Header row, quotes escaped by doubling, an empty field for null and "" for an empty string.
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    # Empty fields are null regardless of ``nullValue``; its default would also read "" as null.
    read_options=_CSV_DIALECT
    | {"multiLine": "true", "nullValue": "\0null\0", "mode": "FAILFAST"},
)

FILE_FORMATS = {
    file_format.name: file_format for file_format in (PARQUET, JSON_LINES, CSV)
}

# By default, a file stream skips files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Limit the micro-batch size so that a backlog is processed and checkpointed incrementally.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}
