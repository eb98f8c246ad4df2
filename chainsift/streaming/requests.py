"""Process the user request stream and measure the latency from request to topic message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from chainsift.domain.addresses import (
    get_distinct_addresses,
    normalize_addresses,
    not_listed,
)
from chainsift.domain.contracts import extract_contract_features
from chainsift.domain.messages import get_valid_messages
from chainsift.domain.requests import (
    answer_requests,
    get_first_requests,
    filter_scoring_requests,
    triage_requests,
    filter_verdict_requests,
)
from chainsift.functions.text import is_non_empty
from chainsift.functions.times import MICROS_PER_SECOND, floor_div
from chainsift.operators.keyed import lookup
from chainsift.operators.ordered import join_as_of
from chainsift.operators.unions import union_allow_missing
from chainsift.schemas import BIGINT, STRING, build_struct
from chainsift.sources.folders import materialize
from chainsift.sources.logs import BatchLog, KeyedTable
from chainsift.sources.tables import Tables
from chainsift.sources.topics import Topic
from chainsift.store import Store
from chainsift.streaming.addresses import refresh_address_book
from chainsift.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

_REQUEST_SCHEMA = build_struct(request_id=BIGINT, address=STRING)
_EVENT_SCHEMA = build_struct(_REQUEST_SCHEMA, record_offset=BIGINT, time=BIGINT)


def work_queue(store: Store) -> KeyedTable:
    """Return the scoring queue, which holds the lowest-id request for each ``contract``."""
    schema = build_struct(build_struct(contract=STRING), _REQUEST_SCHEMA)
    folder = store.root / "work_queue"
    return KeyedTable(folder, schema, ["contract"], ["request_id"], earliest=True)


def find_queued_addresses(addresses: DataFrame, store: Store) -> DataFrame:
    """Return each lowercase input ``address`` that is already queued, with its ``first_id``."""
    lookup_keys = addresses.select(col("address").alias("contract"))
    queued = work_queue(store).read("contract", "request_id", wanted=lookup_keys)
    return queued.toDF("address", "first_id")


def _get_outcome_log(store: Store) -> BatchLog:
    return BatchLog(
        store.root / "request_outcomes", build_struct(_REQUEST_SCHEMA, outcome=STRING)
    )


def request_outcomes(store: Store) -> DataFrame:
    """Return each scoring request's ``outcome``, as if requests were processed in id order."""
    first_requests = (
        work_queue(store).read("contract", "request_id").toDF("contract", "first_id")
    )
    logged_outcomes = (
        _get_outcome_log(store).read().withColumn("contract", lower("address"))
    )
    outcome = (
        when(col("request_id") == col("first_id"), "queued")
        .when(col("outcome") == "queued", "already_queued")
        .otherwise(col("outcome"))
    )
    return lookup(logged_outcomes, first_requests, ["contract"]).select(
        *_REQUEST_SCHEMA.names, outcome.alias("outcome")
    )


def answers(store: Store) -> BatchLog:
    """Return the log of responses to verdict requests, as given when each was processed."""
    return BatchLog(
        store.root / "answers",
        build_struct(_REQUEST_SCHEMA, status=STRING, verdict=STRING),
    )


def _enqueue(
    requests: DataFrame, batch_id: int, scored_addresses: DataFrame, store: Store
) -> DataFrame:
    """Log a batch's outcomes and return the requests that add a new address to the queue.

    An out-of-order request replaces the queued request for its address if it has a lower id.
    """
    first_requests = materialize(get_first_requests(requests))
    already_queued = materialize(
        find_queued_addresses(normalize_addresses(first_requests), store)
    )
    outcomes = _get_outcome_log(store).append(
        triage_requests(requests, scored_addresses, already_queued), batch_id
    )
    newly_queued = outcomes.filter(col("outcome") == "queued").withColumn(
        "contract", lower("address")
    )
    earlier_requests = first_requests.join(
        already_queued.toDF("contract", "first_id"), "contract"
    ).filter(col("request_id") < col("first_id"))
    work_queue(store).merge(
        union_allow_missing([newly_queued, earlier_requests]), batch_id
    )
    return newly_queued


def start_request_queue(
    requests: DataFrame,
    store: Store,
    scored_addresses: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Enqueue each requested address once, skipping those in ``scored_addresses``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _enqueue(batch, batch_id, scored_addresses, store)

    return start_foreach_batch(
        filter_scoring_requests(requests), store, "requests", trigger, process_batch
    )


def _with_pending_verdicts(
    verdicts: DataFrame, requests: DataFrame, store: Store
) -> DataFrame:
    """Compute and add verdicts for requested contracts that are queued but not yet scored."""
    unscored = not_listed(
        get_distinct_addresses(filter_verdict_requests(requests)), verdicts
    )
    pending = materialize(find_queued_addresses(unscored, store))
    if pending.isEmpty() or store.models.last_saved() is None:
        return verdicts
    features = extract_contract_features(store.addresses.messages(pending), "address")
    pending_verdicts = (
        store.models.newest().assign(features).select("address", "verdict")
    )
    return union_allow_missing([verdicts, pending_verdicts.join(pending, "address")])


def start_request_desk(
    tables: Tables, topic: Topic, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Enqueue and publish requested contracts missing from the index, and answer verdict requests.

    A contract queued by an earlier request is scored on demand if it is not yet indexed, so
    responses are independent of batch boundaries and of the scoring query's progress.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        verdicts = materialize(store.verdicts(normalize_addresses(batch)))
        queued = _enqueue(batch, batch_id, verdicts, store)
        if not queued.isEmpty():
            topic.publish(
                refresh_address_book(tables, store).messages(queued),
                f"requests-{batch_id}",
            )
        responses = answer_requests(
            batch, _with_pending_verdicts(verdicts, batch, store)
        )
        answers(store).merge(responses, batch_id)

    return start_foreach_batch(
        tables.stream("score_requests"), store, "requests", trigger, process_batch
    )


def request_matches(store: Store) -> KeyedTable:
    """Return the table of each scoring request's next same-address message in the window, if any."""
    schema = build_struct(
        _REQUEST_SCHEMA, record_offset=BIGINT, delay_ms=BIGINT, revision=BIGINT
    )
    return KeyedTable(
        store.root / "request_matches", schema, ["request_id"], ["revision"]
    )


def _join_next_message(
    requests: DataFrame, messages: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Match each request to its next message with a forward as-of join on negated timestamps."""
    negated_time = (-col("time")).alias("backwards")
    joined = join_as_of(
        requests.select("request_id", "address", "time", negated_time),
        messages.select(
            "address", negated_time, struct("time", "record_offset").alias("message")
        ),
        key="address",
        time="backwards",
        value="message",
        aggregate=F.min,
        width=600 * MICROS_PER_SECOND,
    )
    delay = col("message.time") - col("time")
    return joined.select(
        "request_id",
        "address",
        when(delay <= tolerance_micros, col("message.record_offset")).alias(
            "record_offset"
        ),
        when(delay <= tolerance_micros, floor_div(delay, 1_000)).alias("delay_ms"),
    )


def start_request_matching(
    requests: DataFrame,
    records: DataFrame,
    store: Store,
    tolerance_seconds: int = 60,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``request_matches`` from the two streams, regardless of processing order.

    A stream-stream join would pair every request for a hot key with each of its messages, drop
    late data and never emit the last unmatched requests. Instead, both sides are logged as compact
    events, and each batch recomputes matches for requests within the tolerance of its time range.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    event_log = BatchLog(store.root / "request_events", _EVENT_SCHEMA, time="time")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        min_time, max_time = (
            event_log.append(batch, batch_id).agg(F.min("time"), F.max("time")).first()
        )
        if min_time is None:
            return
        window_events = event_log.read(
            during=(min_time - tolerance_micros, max_time + tolerance_micros)
        )
        matches = _join_next_message(
            window_events.filter(
                col("request_id").isNotNull() & (col("time") <= max_time)
            ),
            window_events.filter(col("record_offset").isNotNull()),
            tolerance_micros,
        )
        versioned_matches = matches.withColumn("revision", lit(batch_id).cast(BIGINT))
        request_matches(store).merge(versioned_matches, batch_id)

    request_events = filter_scoring_requests(requests).filter(is_non_empty("address"))
    request_events = request_events.select(
        "request_id", "address", unix_micros("requested_at").alias("time")
    )
    message_events = get_valid_messages(records)
    message_events = message_events.select(
        "record_offset", "address", unix_micros("arrived_at").alias("time")
    )
    events = normalize_addresses(
        request_events.unionByName(message_events, allowMissingColumns=True)
    )
    return start_foreach_batch(
        events, store, "request_matching", trigger, process_batch
    )
