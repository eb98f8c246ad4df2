"""Address normalization and filtering. Addresses are case-insensitive and compared in lowercase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from chainsift.operators.keyed import lookup


def normalize_addresses(rows: DataFrame) -> DataFrame:
    """Lowercase ``address`` and drop rows where it is null."""
    return rows.filter(col("address").isNotNull()).withColumn(
        "address", lower("address")
    )


def get_distinct_addresses(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null addresses, in lowercase."""
    return normalize_addresses(rows).select("address").distinct()


def only_listed(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keep rows whose ``address`` is in ``addresses``. Both sides must already be lowercase."""
    return lookup(rows, addresses, ["address"], "left_semi")


def not_listed(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Drop rows whose ``address`` is in ``addresses``. Both sides must already be lowercase."""
    return lookup(rows, addresses, ["address"], "left_anti")


def listed_in(rows: DataFrame, column: str, addresses: DataFrame) -> DataFrame:
    """Keep rows whose lowercased ``column`` is in ``addresses``, preserving the original values."""
    keyed_df = rows.withColumn("_address", lower(column))
    lookup_df = addresses.select(col("address").alias("_address"))
    return lookup(keyed_df, lookup_df, ["_address"], "left_semi").select(*rows.columns)
