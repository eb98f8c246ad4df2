"""The contract topic, backed by Kafka or by a folder when no broker is available.

Both return records with the columns ``record_offset``, ``arrived_at`` and ``payload``.
"""

import threading
import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
)

from chainsift.functions.payloads import message_payload
from chainsift.operators.unions import union_all
from chainsift.schemas import TOPIC_RECORD
from chainsift.sources.folders import Folder, find_last_sequence_number
from chainsift.sources.formats import MESSAGE_PARQUET
from chainsift.sources.tables import Source


class Topic(Protocol):
    """A topic whose records are ordered by offset, or by timestamp if ``ordered_by_time``."""

    ordered_by_time: bool

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append rows with the message schema. ``delivery_id`` is used to detect retries."""

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def stream(self) -> DataFrame:
        """Stream existing and future records, starting from the earliest offset."""


# Kafka offsets are per partition; interleaving them makes them unique across the topic.
_MAX_KAFKA_PARTITIONS = 2**16


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
            "record_offset"
        ),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows, keyed by address to preserve per-contract order."""
    return messages.select(
        lower("address").alias("key"), message_payload().alias("value")
    )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    Delivery is at-least-once. A duplicate message is scored again and replaces its index entry.
    Records are ordered by timestamp because offsets aren't comparable across partitions.
    """

    ordered_by_time = True

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self._read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **self._options,
        }

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        to_kafka(messages).write.save(format="kafka", topic=self._name, **self._options)

    def read(self) -> DataFrame:
        return from_kafka(self._spark.read.load(format="kafka", **self._read_options))

    def stream(self) -> DataFrame:
        return from_kafka(
            self._spark.readStream.load(format="kafka", **self._read_options)
        )


class FolderTopic:
    """A Parquet-backed topic with a single publisher and a numbered subfolder per batch.

    Records from ``archive`` come first and are read in place. Offsets are unique and increase from
    batch to batch, but aren't contiguous. Publishing is idempotent for a given ``delivery_id``.

    Each batch is committed to a hidden outbox, then moved into the topic file by file. The next
    publish completes an interrupted move, so delivery is exactly-once even without atomic renames.
    """

    ordered_by_time = False

    def __init__(self, folder: Folder, archive: Sequence[Source] = ()):
        self._folder = folder.create()
        self._sources = [
            *archive,
            Source(folder.path, options={"recursiveFileLookup": "true"}),
        ]
        self._publishing = threading.Lock()

    def _outbox(self, batch_id: int) -> Folder:
        return self._folder / f"_outbox/{batch_id}"

    def _receipt(self, delivery_id: str) -> Folder:
        return self._folder / f"_sent/{delivery_id}"

    def _send(self, batch_id: int) -> int:
        """Move a batch's remaining outbox files into the topic and return its start offset."""
        ((name, staging_dir),) = self._outbox(batch_id).committed().items()
        start_offset, delivery_id = name.split("_", 1)
        if not self._receipt(delivery_id).exists():
            target = (self._folder / str(batch_id)).create()
            for file in sorted(set(staging_dir.names()) - set(target.names())):
                (staging_dir / file).move_to(target / file)
            self._receipt(delivery_id).write_text("")
        return int(start_offset)

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        delivery_id = delivery_id or uuid.uuid4().hex
        with self._publishing:
            last_batch = find_last_sequence_number(
                lambda n: self._outbox(n).has_commits()
            )
            start_offset = self._send(last_batch) if last_batch else -1
            if self._receipt(delivery_id).exists():
                return
            last_source = Source(f"{self._folder.path}/{last_batch}")
            previous_df = (
                last_source.read(self._folder.spark, TOPIC_RECORD)
                if last_batch
                else self.read()
            )
            start_offset = (
                previous_df.agg(
                    greatest(F.max("record_offset"), lit(start_offset))
                ).first()[0]
                + 1
            )
            records = messages.select(
                (monotonically_increasing_id() + start_offset).alias("record_offset"),
                current_timestamp().alias("arrived_at"),
                message_payload().alias("payload"),
            )
            with self._outbox(last_batch + 1).committing(
                f"{start_offset}_{delivery_id}"
            ) as target:
                records.write.options(**MESSAGE_PARQUET.write_options).parquet(
                    target.path
                )
            self._send(last_batch + 1)

    def read(self) -> DataFrame:
        return union_all(
            source.read(self._folder.spark, TOPIC_RECORD) for source in self._sources
        )

    def stream(self) -> DataFrame:
        return union_all(
            source.stream(self._folder.spark, TOPIC_RECORD) for source in self._sources
        )
