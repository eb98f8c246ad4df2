"""Risk reports that join verdicts to on-chain data: callers, deployers and payees of contracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chainsift.domain.addresses import get_distinct_addresses, only_listed
from chainsift.domain.chain import (
    creations,
    get_internal_payments,
    on_chain,
    get_payments,
    receiver,
    sender,
    succeeded,
)
from chainsift.domain.predictions import get_current_verdicts, get_risky_addresses
from chainsift.functions.text import wei
from chainsift.functions.verdicts import RISKY, SAFE
from chainsift.operators.graph import connected_components, nearest_sources
from chainsift.operators.keyed import lookup
from chainsift.operators.unions import union_allow_missing
from chainsift.sources.folders import materialize
from chainsift.sources.tables import Data, Tables, resolve_tables


def top_risky_contracts(spark: SparkSession, data: Data, top_n: int = 100) -> DataFrame:
    """Return the top risky contracts by distinct successful callers, with the wei each received."""
    tables = resolve_tables(spark, data)
    calls = on_chain(tables["chain_transactions"]).filter(succeeded())
    rank_order = [desc("callers"), desc("calls"), "address"]
    return (
        calls.select(
            "hash",
            sender(),
            receiver().alias("address"),
            wei("value_wei").alias("value"),
        )
        .distinct()
        .groupBy("address")
        .agg(
            count_distinct("sender").alias("callers"),
            count("*").alias("calls"),
            zeroifnull(F.sum("value")).alias("received_wei"),
        )
        .transform(only_listed, get_risky_addresses(tables["prediction_log"]))
        .orderBy(*rank_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*rank_order)).alias("risk_rank"), "*")
    )


def deployer_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Count the risky, safe and unrated contracts created by each deployer."""
    tables = resolve_tables(spark, data)
    deployments = (
        creations(tables["chain_transactions"])
        .filter(col("deployer").isNotNull())
        .groupBy("deployer", "address")
        .agg(
            F.min("block_timestamp").alias("first_at"),
            F.max("block_timestamp").alias("last_at"),
        )
    )
    n_risky = count_if(col("verdict") == RISKY)
    n_safe = count_if(col("verdict") == SAFE)
    return (
        lookup(deployments, get_current_verdicts(tables["prediction_log"]), ["address"])
        .groupBy("deployer")
        .agg(
            count("*").alias("contracts"),
            n_risky.alias("risky"),
            n_safe.alias("safe"),
            (count("*") - n_risky - n_safe).alias("unrated"),
            try_divide(n_risky, n_risky + n_safe).alias("risky_share"),
            F.min("first_at").alias("first_created_at"),
            F.max("last_at").alias("last_created_at"),
        )
    )


def _sum_payments_by_pair(tables: Tables, *extra_trace_tables: str) -> DataFrame:
    """Sum deduplicated payments by ``sender`` and ``receiver``, excluding self-payments."""
    traces = union_allow_missing(
        tables[name] for name in ("internal_transactions", *extra_trace_tables)
    )
    return (
        get_payments(tables["chain_transactions"], traces)
        .filter(col("sender") != col("receiver"))
        .select(
            "hash", "trace_index", "sender", "receiver", wei("value_wei").alias("value")
        )
        .filter(col("value").isNotNull())
        .distinct()
        .groupBy("sender", "receiver")
        .agg(F.sum("value").alias("value"))
    )


def deployer_payouts(spark: SparkSession, data: Data) -> DataFrame:
    """Sum the inflows from users and payouts to the deployer per created contract with payments.

    A ``payout_share`` near 1 means that the deployer has drained user funds. It is null if no one
    else paid in. A contract with multiple creation records is attributed to the smallest non-null
    deployer address. Includes ``backfilled_traces`` if that table exists.
    """
    tables = resolve_tables(spark, data)
    deployments = creations(tables["chain_transactions"])
    deployers = (
        deployments.groupBy("address").agg(F.min("deployer").alias("deployer")).dropna()
    )
    payments = _sum_payments_by_pair(
        tables, *(name for name in ["backfilled_traces"] if name in tables)
    )
    payment_legs = payments.withColumn("address", explode(array("sender", "receiver")))
    is_sender = col("address") == col("sender")
    value = col("value")
    inflow = zeroifnull(
        F.sum(when(~is_sender & (col("sender") != col("deployer")), value))
    )
    payout = zeroifnull(
        F.sum(when(is_sender & (col("receiver") == col("deployer")), value))
    )
    return (
        lookup(payment_legs, deployers, ["address"], "inner")
        .groupBy("address", "deployer")
        .agg(
            inflow.alias("taken_wei"),
            payout.alias("payout_wei"),
            try_divide(payout.cast("double"), inflow.cast("double")).alias(
                "payout_share"
            ),
        )
        .join(get_current_verdicts(tables["prediction_log"]), "address", "left")
    )


def contract_fund_flows(spark: SparkSession, data: Data) -> DataFrame:
    """Return each scored contract's verdict, total inflow and outflow in wei, and top payee."""
    tables = resolve_tables(spark, data)
    is_sender = col("side") == 0
    value = col("value")
    flows = (
        _sum_payments_by_pair(tables)
        .select("*", posexplode(array("sender", "receiver")).alias("side", "address"))
        .groupBy("address")
        .agg(
            F.sum(when(~is_sender, value)).alias("in_wei"),
            F.sum(when(is_sender, value)).alias("out_wei"),
            count_if(~is_sender).alias("payers"),
            count_if(is_sender).alias("payees"),
            F.min(when(is_sender, struct(-value, "receiver")))["receiver"].alias(
                "top_payee"
            ),
        )
    )
    verdicts = get_current_verdicts(tables["prediction_log"])
    return verdicts.join(flows, "address", "left").fillna(0)


def risky_fund_tracing(spark: SparkSession, data: Data) -> DataFrame:
    """Return each address reachable via payments from a malicious contract, with its hop count."""
    tables = resolve_tables(spark, data)
    sources = get_distinct_addresses(
        on_chain(tables["smart_contracts"]).filter("is_malicious")
    )
    payments = get_payments(
        tables["chain_transactions"], tables["internal_transactions"]
    )
    edges = payments.select("sender", "receiver").toDF("src", "dst")
    reachable = nearest_sources(edges, sources.toDF("vertex"))
    return reachable.select("vertex", "hops", "source").toDF(
        "address", "hops", "nearest_source"
    )


def scam_rings(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each risky contract to a ring: its connected component over deployer and payee edges.

    The ring ID is the smallest risky address in the ring. An isolated contract forms its own ring.
    """
    tables = resolve_tables(spark, data)
    risky = materialize(get_risky_addresses(tables["prediction_log"]))
    deployments = creations(tables["chain_transactions"]).select("address", "deployer")
    payments = get_internal_payments(tables["internal_transactions"]).select(
        "sender", "receiver"
    )
    edges = only_listed(deployments.union(payments), risky).toDF("src", "dst")

    members = (
        connected_components(edges)
        .toDF("address", "ring")
        .join(risky.withColumn("risky_address", col("address")), "address", "full")
        .withColumn("ring", coalesce("ring", "address"))
    )
    rings = members.groupBy("ring").agg(
        F.min("risky_address").alias("ring_id"),
        count("risky_address").alias("ring_contracts"),
        count("*").alias("ring_addresses"),
    )
    contracts = members.filter(col("risky_address").isNotNull()).select(
        "ring", "address"
    )
    return lookup(contracts, rings, ["ring"]).drop("ring")
