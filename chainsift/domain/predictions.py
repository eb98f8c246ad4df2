"""Views of the append-only prediction log. An address's current row has its highest ``log_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from chainsift.domain.addresses import normalize_addresses
from chainsift.functions.verdicts import RISKY, SAFE, UNKNOWN, prediction_to_verdict
from chainsift.operators.keyed import latest_per_key


def latest_predictions(prediction_log: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest log row for each lowercased ``address``."""
    normalized_df = normalize_addresses(prediction_log).select(
        "address", "log_id", *columns
    )
    return latest_per_key(normalized_df, ["address"], ["log_id"])


def get_current_verdicts(prediction_log: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` for each lowercased ``address``."""
    verdict_names = lit([RISKY, SAFE, UNKNOWN])
    # Aggregating an integer instead of a string lets Spark use a hash aggregate and avoid a sort.
    latest_position = max_by(
        array_position(verdict_names, prediction_to_verdict(col("prediction"))),
        "log_id",
    )
    return (
        normalize_addresses(prediction_log)
        .groupBy("address")
        .agg(verdict_names[latest_position - 1].alias("verdict"))
    )


def get_risky_addresses(prediction_log: DataFrame) -> DataFrame:
    """Return the addresses whose current verdict is risky."""
    return (
        get_current_verdicts(prediction_log)
        .filter(col("verdict") == RISKY)
        .select("address")
    )


def rating() -> Column:
    """Return a struct of ``log_id`` and ``verdict``, whose maximum is the current rating."""
    return struct(
        "log_id", prediction_to_verdict(col("prediction")).alias("verdict")
    ).alias("rating")
