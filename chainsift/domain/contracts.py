"""Bytecode decoding and model feature extraction for the contract registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chainsift.functions.bytecode import code_bytes, opcode_counts
from chainsift.functions.evaluation import optimization_barrier


def with_code(contracts: DataFrame) -> DataFrame:
    """Decode ``bytecode`` into a binary ``code`` column, which is null for invalid bytecode."""
    return contracts.withColumn(
        "code", optimization_barrier(code_bytes(col("bytecode")))
    )


def with_valid_code(contracts: DataFrame) -> DataFrame:
    """Decode ``bytecode`` into ``code`` and drop rows where it is invalid."""
    return with_code(contracts).filter(col("code").isNotNull())


def extract_contract_features(
    contracts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and opcode ``counts`` for rows with valid ``bytecode``."""
    return with_valid_code(contracts).select(
        *passthrough_cols, opcode_counts(col("code")).alias("counts")
    )
