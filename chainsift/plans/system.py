"""End-to-end system runs on a topic seeded with the archived contract messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsift.domain.addresses import get_distinct_addresses
from chainsift.functions.verdicts import prediction_to_verdict
from chainsift.jobs.fraud_check import run_fraud_check
from chainsift.operators.keyed import with_membership_flag
from chainsift.sources.folders import Folder, resolve_output_folder
from chainsift.sources.tables import Data, Tables, resolve_tables
from chainsift.sources.topics import FolderTopic
from chainsift.store import Store
from chainsift.streaming.discovery import discoveries
from chainsift.streaming.requests import work_queue
from chainsift.streaming.service import Service


def _topic(tables: Tables, root: Folder) -> FolderTopic:
    return FolderTopic(root / "topic", archive=tables.sources("contract_messages"))


def fraud_check_end_to_end(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish, ingest, train and score with no prior predictions, then answer verdict requests."""
    tables = resolve_tables(spark, data)
    root = resolve_output_folder(spark, output)
    return run_fraud_check(tables, _topic(tables, root), Store(root))


def scheduled_system_run(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Run the service from the stored prediction log and models until the backlog is processed.

    Returns the index: each contract's verdict, its model version (null for entries imported from
    the log), and whether the contract was published to the topic by discovery or by a request.
    """
    tables = resolve_tables(spark, data)
    root = resolve_output_folder(spark, output)
    store = Store(root, tables)
    store.adopt_log(tables["prediction_log"])
    with Service(tables, _topic(tables, root), store) as service:
        service.start()
        service.settle()
    index = store.index.read(
        "address", "prediction", "origin", "model_version", "num_transactions"
    )
    index = index.withColumn("prediction", prediction_to_verdict(col("prediction")))
    created = discoveries(store).read().filter("created")
    index = with_membership_flag(index, created.select("address"), "discovered")
    index = with_membership_flag(
        index, get_distinct_addresses(work_queue(store).read()), "requested"
    )
    return index.withColumnRenamed("prediction", "verdict")
