"""Decode topic records into messages and validate them, in batch or streaming mode.

A record is *decodable* if its payload is one complete JSON object, and *valid* if the message also
has a non-empty address and valid bytecode. Bad records never raise; they get a rejection reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, when
from pyspark.sql.types import StructType

from chainsift.domain.contracts import extract_contract_features, with_code
from chainsift.functions.bytecode import bytecode_error_reason
from chainsift.functions.evaluation import optimization_barrier
from chainsift.functions.payloads import LIST_NAMES, message_fields, parse_message
from chainsift.functions.text import is_non_empty
from chainsift.schemas import MESSAGE, build_struct

_REQUIRED_FIELDS = message_fields("address", "bytecode")


def decode(records: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    """Parse each payload into the fields of ``schema``, setting ``reason`` if parsing fails."""
    reason = when(~is_non_empty("payload"), "empty_payload").when(
        col("message").isNull(), "not_json_object"
    )
    message = optimization_barrier(parse_message(col("payload"), schema))
    return records.withColumn("message", message).select(
        *records.columns, "message.*", reason.alias("reason")
    )


def validate_records(records: DataFrame, *extra_fields: StructType) -> DataFrame:
    """Decode ``address``, ``code`` and ``extra_fields``, setting ``reason`` on invalid records."""
    reason = coalesce(
        col("reason"),
        when(~is_non_empty("address"), "missing_address"),
        bytecode_error_reason(col("bytecode"), col("code")),
    )
    return with_code(
        decode(records, build_struct(_REQUIRED_FIELDS, *extra_fields))
    ).withColumn("reason", reason)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``decode`` or ``validate_records``."""
    return validated_df.filter(col("reason").isNull()).drop("payload", "reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``decode`` or ``validate_records``, with their raw payloads."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select("record_offset", "arrived_at", "payload", "reason")


def clear_decoded_payloads(validated_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null on accepted rows to avoid carrying it through downstream steps."""
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return validated_df.withColumn("payload", optimization_barrier(rejected_payload))


def get_decoded_messages(records: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    return filter_accepted(decode(records, schema))


def get_valid_messages(records: DataFrame, *extra_fields: StructType) -> DataFrame:
    return filter_accepted(validate_records(records, *extra_fields))


def explode_entries(messages: DataFrame) -> DataFrame:
    """Explode both lists into ``entry`` rows, with ``list_name`` and a 1-based ``list_position``."""
    id_cols = messages.drop(*LIST_NAMES).columns
    return (
        messages.unpivot(id_cols, list(LIST_NAMES), "list_name", "entries")
        .select(
            *id_cols, "list_name", posexplode("entries").alias("list_position", "entry")
        )
        .withColumn("list_position", col("list_position") + 1)
    )


def extract_message_features(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and opcode ``counts`` for each valid decoded message."""
    return extract_contract_features(
        messages.filter(is_non_empty("address")), *passthrough_cols
    )


def extract_record_features(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode topic records and apply ``extract_message_features``."""
    return extract_message_features(
        get_decoded_messages(records, _REQUIRED_FIELDS), *passthrough_cols
    )
