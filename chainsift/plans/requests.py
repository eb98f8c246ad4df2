"""Queries that ingest and respond to user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, unix_micros, when

from chainsift.domain.addresses import (
    get_distinct_addresses,
    normalize_addresses,
    not_listed,
)
from chainsift.domain.messages import get_decoded_messages
from chainsift.domain.predictions import get_current_verdicts, rating
from chainsift.domain.requests import (
    answer_requests,
    filter_scoring_requests,
    filter_verdict_requests,
)
from chainsift.functions.payloads import LIST_NAMES, list_lengths, message_fields
from chainsift.functions.text import is_address, is_non_empty, lower_or_null
from chainsift.functions.times import MICROS_PER_SECOND, utc_day
from chainsift.functions.verdicts import answer
from chainsift.jobs.publishing import publish_requested
from chainsift.operators.keyed import lookup
from chainsift.operators.ordered import exact_median, join_as_of
from chainsift.sources.folders import materialize, create_scratch_folder
from chainsift.sources.tables import Data, resolve_tables
from chainsift.sources.topics import FolderTopic


def request_intake(spark: SparkSession, data: Data) -> DataFrame:
    """Publish a message per requested, unscored contract, keeping the first request's address casing."""
    tables = resolve_tables(spark, data)
    folder = create_scratch_folder(spark)
    topic = FolderTopic(folder / "topic")
    scored_addresses = get_distinct_addresses(tables["prediction_log"])
    rejects_folder = folder / "rejected_requests"
    requested = publish_requested(
        tables["score_requests"], scored_addresses, rejects_folder, tables, topic
    )
    fields = message_fields(
        "address", "bytecode", "supply", *LIST_NAMES, entry=["blockNumber"]
    )
    messages = get_decoded_messages(topic.read(), fields)
    published = messages.select("address", "bytecode", "supply", *list_lengths())
    return published.join(requested, "address", "left").select(
        "request_id", *published.columns
    )


def result_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Answer each verdict request from the latest predictions, preserving the submitted address."""
    tables = resolve_tables(spark, data)
    return answer_requests(
        tables["score_requests"], get_current_verdicts(tables["prediction_log"])
    )


def result_lookup_as_of(spark: SparkSession, data: Data) -> DataFrame:
    """Return each verdict request's result as of request time and whether the verdict has changed since."""
    tables = resolve_tables(spark, data)
    log = tables["prediction_log"]
    verdict_requests = filter_verdict_requests(tables["score_requests"]).select(
        "request_id",
        lower("address").alias("address"),
        unix_micros("requested_at").alias("time"),
    )
    predictions = normalize_addresses(log).select(
        "address", unix_micros("scored_at").alias("time"), rating()
    )
    as_of_results = join_as_of(
        verdict_requests,
        predictions,
        "address",
        "time",
        "rating",
        F.max,
        width=600 * MICROS_PER_SECOND,
    )
    return (
        lookup(
            as_of_results,
            get_current_verdicts(log).toDF("address", "verdict_now"),
            ["address"],
        )
        .withColumns(answer(col("address"), col("rating.verdict")))
        .select(
            "request_id",
            "status",
            when(is_non_empty("address"), col("rating.log_id")).alias("log_id"),
            "verdict",
            (col("verdict") != col("verdict_now"))
            .eqNullSafe(True)
            .alias("changed_since"),
        )
    )


def score_worklist(spark: SparkSession, data: Data) -> DataFrame:
    """Return requested addresses that have never been scored, with request counts and times."""
    tables = resolve_tables(spark, data)
    return (
        normalize_addresses(
            filter_scoring_requests(tables["score_requests"]).filter(
                is_non_empty("address")
            )
        )
        .groupBy("address")
        .agg(
            count("*").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .transform(not_listed, get_distinct_addresses(tables["prediction_log"]))
        .withColumn("well_formed", is_address("address"))
    )


def request_wait_times(spark: SparkSession, data: Data) -> DataFrame:
    """Count scoring requests per day by outcome, with the median and maximum wait for a prediction."""
    tables = resolve_tables(spark, data)
    log = tables["prediction_log"]
    requests = tables["score_requests"]
    first_scored = (
        normalize_addresses(log)
        .groupBy("address")
        .agg(F.min("scored_at").alias("scored_at"))
    )
    scoring_requests = filter_scoring_requests(requests).withColumn(
        "address", lower_or_null("address")
    )
    wait_micros = unix_micros("scored_at") - unix_micros("requested_at")
    outcome_conditions = {
        "invalid": col("address").isNull(),
        "already_scored": wait_micros <= 0,
        "scored_later": wait_micros > 0,
        "never_scored": col("address").isNotNull() & wait_micros.isNull(),
    }
    histogram = materialize(
        lookup(scoring_requests, first_scored, ["address"])
        .groupBy(
            utc_day("requested_at").alias("request_day"),
            when(wait_micros > 0, wait_micros).alias("wait"),
        )
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ]
        )
    )
    medians = exact_median(
        histogram, ["request_day"], "wait", "scored_later", width=10 * MICROS_PER_SECOND
    )
    return (
        histogram.groupBy("request_day")
        .agg(
            *[F.sum(name).alias(name) for name in outcome_conditions],
            F.max("wait").alias("longest"),
        )
        .join(medians, "request_day", "left")
        .select(
            "request_day",
            *outcome_conditions,
            (col("median") / MICROS_PER_SECOND).alias("median_wait_seconds"),
            (col("longest") / MICROS_PER_SECOND).alias("max_wait_seconds"),
        )
    )
