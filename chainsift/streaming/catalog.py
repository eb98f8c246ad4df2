"""Registry of named streaming jobs, each wired to a deployment's sources, topic and store."""

from pyspark.sql.streaming import StreamingQuery

from chainsift.deployment import Deployment
from chainsift.domain.addresses import get_distinct_addresses
from chainsift.domain.wallets import active_wallets
from chainsift.sources.folders import materialize
from chainsift.streaming.discovery import start_discovery
from chainsift.streaming.landing import start_landing
from chainsift.streaming.monitors import start_daily_dedup, start_verdict_counts
from chainsift.streaming.requests import start_request_desk, start_request_matching
from chainsift.streaming.runner import Trigger
from chainsift.streaming.scoring import start_scoring
from chainsift.streaming.transactions import (
    start_payment_alerts,
    start_transaction_extract,
)


def landing(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Ingest the topic into the landing table."""
    return start_landing(site.topic.stream(), site.store, trigger)


def scoring(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Score topic records and write the results to the prediction log and the index."""
    records = site.topic.stream()
    ordered_by_time = site.topic.ordered_by_time
    return start_scoring(
        records, site.store, None, site.indexes, trigger, ordered_by_time
    )


def requests(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Answer verdict requests, and publish the requested contracts that aren't scored."""
    return start_request_desk(site.tables, site.topic, site.store, trigger)


def discovery(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Publish each new contract, and republish it when its code changes."""
    return start_discovery(site.tables, site.topic, site.store, trigger=trigger)


def daily_dedup(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Deduplicate messages, keeping the first valid one per contract and day."""
    return start_daily_dedup(site.topic.stream(), site.store, trigger)


def verdict_counts(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Count risky, safe and rejected records per hour."""
    model = site.store.models.newest()
    return start_verdict_counts(site.topic.stream(), site.store, model, trigger)


def request_matching(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Monitor whether a message follows each scoring request within a minute."""
    score_requests = site.tables.stream("score_requests")
    return start_request_matching(
        score_requests, site.topic.stream(), site.store, trigger=trigger
    )


def payment_alerts(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Raise an alert for each payment to a contract that is rated risky at that moment."""
    transactions = site.tables.stream("chain_transactions")
    return start_payment_alerts(transactions, site.store, site.earlier_log(), trigger)


def transaction_extract(site: Deployment, trigger: Trigger) -> StreamingQuery:
    """Merge new transactions from active wallets into the incremental extract."""
    senders = materialize(
        get_distinct_addresses(active_wallets(site.tables["wallets"]))
    )
    transactions = site.tables.stream("chain_transactions")
    return start_transaction_extract(transactions, site.store, senders, trigger=trigger)


STREAMS = {
    start_job.__name__: start_job
    for start_job in (
        landing,
        scoring,
        requests,
        discovery,
        daily_dedup,
        verdict_counts,
        request_matching,
        payment_alerts,
        transaction_extract,
    )
}
