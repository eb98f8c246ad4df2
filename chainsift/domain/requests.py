"""User requests: ``predict`` submits a contract for scoring and ``result`` fetches its verdict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lower, min_by, when

from chainsift.functions.text import is_address, is_non_empty
from chainsift.functions.verdicts import answer
from chainsift.operators.keyed import lookup
from chainsift.operators.unions import union_with_label


def filter_scoring_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("endpoint") == "predict")


def filter_verdict_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("endpoint") == "result")


def find_malformed_requests(requests: DataFrame) -> DataFrame:
    """Return scoring requests with a missing or malformed address, each with a ``reason``."""
    reason = when(~is_non_empty("address"), "missing_address").when(
        ~is_address("address"), "malformed_address"
    )
    return (
        filter_scoring_requests(requests)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def get_first_requests(requests: DataFrame) -> DataFrame:
    """Return the first valid scoring request for each ``contract`` (the lowercased address)."""
    return (
        filter_scoring_requests(requests)
        .filter(is_address("address"))
        .groupBy(lower("address").alias("contract"))
        .agg(
            F.min("request_id").alias("request_id"),
            min_by("address", "request_id").alias("address"),
        )
    )


def triage_requests(
    requests: DataFrame, scored_df: DataFrame, queued_df: DataFrame
) -> DataFrame:
    """Assign an ``outcome`` to each scoring request, given the scored and queued addresses.

    In order of precedence, the outcomes are ``invalid``, ``already_scored``, ``queued`` (the first
    request for an address that isn't queued yet) and ``already_queued``.
    """
    first_requests = get_first_requests(requests).select(
        "contract", col("request_id").alias("first_id")
    )
    known_contracts = (
        union_with_label(
            {True: scored_df.select("address"), False: queued_df.select("address")},
            "scored",
        )
        .groupBy(lower("address").alias("contract"))
        .agg(bool_or("scored").alias("scored"))
        .transform(lookup, first_requests, ["contract"], "left_semi")
    )
    outcome = (
        when(col("contract").isNull(), "invalid")
        .when(col("scored"), "already_scored")
        .when(col("scored").isNull() & (col("request_id") == col("first_id")), "queued")
        .otherwise("already_queued")
    )
    scoring_requests = filter_scoring_requests(requests).withColumn(
        "contract", when(is_address("address"), lower("address"))
    )
    return lookup(
        scoring_requests,
        first_requests.join(known_contracts, "contract", "left"),
        ["contract"],
    ).select("request_id", "address", outcome.alias("outcome"))


def answer_requests(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the ``status`` and ``verdict`` for each verdict request.

    ``verdicts`` must have one row per address. A verdict with a ``first_id`` applies only to
    requests with a greater ``request_id``.
    """
    verdict = col("verdict")
    if "first_id" in verdicts.columns:
        is_applicable = col("first_id").isNull() | (col("request_id") > col("first_id"))
        verdict = when(is_applicable, verdict)
    verdict_requests = filter_verdict_requests(requests).withColumn(
        "contract", lower("address")
    )
    return (
        lookup(
            verdict_requests,
            verdicts.withColumnRenamed("address", "contract"),
            ["contract"],
        )
        .withColumns(answer(col("address"), verdict))
        .select("request_id", "address", "status", "verdict")
    )
