"""Reports on stored predictions. An address's current verdict comes from its highest log ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct

from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.chain import on_chain
from chainsift.domain.dashboards import (
    build_activity_panel,
    build_summary_panel,
    build_supply_panel,
)
from chainsift.domain.predictions import get_current_verdicts, latest_predictions
from chainsift.functions.verdicts import prediction_to_verdict
from chainsift.jobs.dashboards import INDEX_COLUMNS, write_feeds
from chainsift.operators.keyed import latest_per_key
from chainsift.operators.ordered import runs
from chainsift.sources.folders import resolve_output_folder
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Data, resolve_tables


def latest_prediction(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Rebuild the index from the log, with each address's latest prediction and scoring count."""
    log = normalize_addresses(resolve_tables(spark, data)["prediction_log"]).drop(
        "batch_id"
    )
    # Count separately to avoid shuffling every log row's large arrays along with its ID.
    scoring_counts = log.groupBy("address").agg(
        count_distinct("log_id").alias("times_scored")
    )
    index = latest_per_key(log, ["address"], ["log_id"]).join(
        scoring_counts, "address", "left"
    )
    return replace_table(
        index, resolve_output_folder(spark, output) / "latest_predictions"
    )


def verdict_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the contract count and share, and total and median transactions, per verdict."""
    columns = "prediction", "num_transactions", "num_internal_transactions"
    return build_summary_panel(
        latest_predictions(resolve_tables(spark, data)["prediction_log"], *columns)
    )


def verdict_daily_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Count transactions per verdict and UTC day from the latest predictions' timestamp arrays."""
    log = resolve_tables(spark, data)["prediction_log"]
    return build_activity_panel(latest_predictions(log, "prediction", "tx_list"))


def supply_by_verdict(spark: SparkSession, data: Data) -> DataFrame:
    """Count contracts per verdict, bucketed by the order of magnitude of their token supply."""
    log = resolve_tables(spark, data)["prediction_log"]
    return build_supply_panel(latest_predictions(log, "prediction", "supply"))


def dashboard_feeds(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the verdict and activity dashboard feeds, and return their rows."""
    index = latest_predictions(
        resolve_tables(spark, data)["prediction_log"], *INDEX_COLUMNS
    )
    return write_feeds(index, resolve_output_folder(spark, output) / "dashboards")


def verdict_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return each contract's SCD Type 2 verdict history; a period ends when the next begins."""
    log = normalize_addresses(resolve_tables(spark, data)["prediction_log"])
    verdicts = log.withColumn("verdict", prediction_to_verdict(col("prediction")))
    return runs(verdicts, "address", "log_id", "verdict", "scored_at").select(
        "address",
        col("run").cast("int").alias("period_number"),
        "verdict",
        col("length").alias("scorings"),
        col("starts").alias("valid_from"),
        col("ends").alias("valid_to"),
    )


def verdict_accuracy(spark: SparkSession, data: Data) -> DataFrame:
    """Compare served verdicts with labels. An address is malicious if any of its labels is."""
    tables = resolve_tables(spark, data)
    labelled = on_chain(tables["smart_contracts"]).filter(
        col("is_malicious").isNotNull()
    )
    label_total = F.sum("contracts").over(Window.partitionBy("is_malicious"))
    return (
        normalize_addresses(labelled)
        .groupBy("address")
        .agg(bool_or("is_malicious").alias("is_malicious"))
        .join(get_current_verdicts(tables["prediction_log"]), "address", "left")
        .fillna({"verdict": "UNSCORED"})
        .groupBy("is_malicious", "verdict")
        .agg(count("*").alias("contracts"))
        .withColumn("label_share", col("contracts") / label_total)
    )
