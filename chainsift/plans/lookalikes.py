"""Find contracts that share bytecode. Duplicates are counted per digest, avoiding a pairwise join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    octet_length,
    sha2,
    when,
)

from chainsift.domain.contracts import with_valid_code
from chainsift.functions.bytecode import digest, extract_opcode_skeleton
from chainsift.operators.keyed import lookup
from chainsift.sources.folders import materialize
from chainsift.sources.tables import Data, resolve_tables


def _with_fingerprint(contracts: DataFrame) -> DataFrame:
    """Filter to contracts with valid, non-empty bytecode and add a ``fingerprint`` of its hex digits.

    The fingerprint includes the length parity because ``556`` and ``5506`` decode to the same bytes.
    """
    parity = (octet_length("bytecode") % 2).cast("string").cast("binary")
    valid_contracts = with_valid_code(contracts).filter(length("code") > 0)
    return valid_contracts.withColumn(
        "fingerprint", concat(digest(col("code")), parity)
    )


def _count_labelled(is_malicious: bool) -> Column:
    return count_if(col("is_malicious") == is_malicious)


def malicious_code_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Return unlabelled contracts whose non-empty bytecode matches a contract labelled malicious."""
    is_malicious = col("is_malicious")
    id_columns = ["contract_id", "address", "chain_id"]
    contracts = _with_fingerprint(resolve_tables(spark, data)["smart_contracts"])
    contracts = materialize(contracts.select("fingerprint", is_malicious, *id_columns))
    malicious_fingerprints = (
        contracts.filter(is_malicious.isNotNull())
        .groupBy("fingerprint")
        .agg(
            _count_labelled(True).alias("malicious_matches"),
            _count_labelled(False).alias("harmless_matches"),
            F.min(when(is_malicious, col("contract_id"))).alias("example_id"),
        )
        .filter(col("malicious_matches") > 0)
    )
    unlabelled = contracts.filter(is_malicious.isNull()).select(
        "fingerprint", *id_columns
    )
    return lookup(unlabelled, malicious_fingerprints, ["fingerprint"], "inner").drop(
        "fingerprint"
    )


def code_families(spark: SparkSession, data: Data) -> DataFrame:
    """Return contracts that share an opcode sequence, with label counts for each family.

    Scams are often redeployed with a different owner, name or fee. This changes only push data and
    compiler metadata, so the copy evades an exact match but stays in the same family, identified by
    a digest of the opcode sequence. ``variants`` counts the distinct bytecodes in the family.
    """
    member_columns = ["contract_id", "address", "chain_id", "is_malicious"]
    contracts = _with_fingerprint(resolve_tables(spark, data)["smart_contracts"])
    family_hash = sha2(extract_opcode_skeleton(col("code")), 256).alias("family")
    members = materialize(contracts.select(family_hash, *member_columns, "fingerprint"))
    family_stats = (
        members.groupBy("family")
        .agg(
            count("*").alias("contracts"),
            count_distinct("fingerprint").alias("variants"),
            _count_labelled(True).alias("malicious"),
            _count_labelled(False).alias("harmless"),
        )
        .filter(col("contracts") > 1)
    )
    return lookup(members.drop("fingerprint"), family_stats, ["family"], "inner")
