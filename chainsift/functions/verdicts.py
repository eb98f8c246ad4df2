"""Conversions between stored predictions and user-facing verdicts."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from chainsift.functions.text import is_non_empty

RISKY = "RISKY"
SAFE = "SAFE"
UNKNOWN = "UNKNOWN"

# The value stored in the prediction log and the index for each verdict.
PREDICTION_BY_VERDICT = {RISKY: "0", SAFE: "1"}


def prediction_to_verdict(prediction: Column) -> Column:
    """Map a prediction to ``RISKY`` or ``SAFE``, or to ``UNKNOWN`` if null or unrecognized."""
    return (
        when(prediction == PREDICTION_BY_VERDICT[RISKY], RISKY)
        .when(prediction == PREDICTION_BY_VERDICT[SAFE], SAFE)
        .otherwise(UNKNOWN)
    )


def verdict_to_prediction(verdict: Column) -> Column:
    """Map a ``RISKY`` or ``SAFE`` verdict to its stored value, and anything else to null."""
    return when(verdict == RISKY, PREDICTION_BY_VERDICT[RISKY]).when(
        verdict == SAFE, PREDICTION_BY_VERDICT[SAFE]
    )


def answer(address: Column, verdict: Column) -> dict[str, Column]:
    """Build the ``status`` and ``verdict`` response columns from a nullable stored verdict."""
    status = (
        when(~is_non_empty(address), "Invalid")
        .when(verdict.isNull(), "Not Found")
        .when(verdict == UNKNOWN, "Error")
        .otherwise("Completed")
    )
    return {"status": status, "verdict": when(status == "Completed", verdict)}
