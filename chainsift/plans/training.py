"""Model training plans and their results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, when

from chainsift.domain.contracts import extract_contract_features
from chainsift.domain.messages import get_decoded_messages
from chainsift.functions.bytecode import OPCODES
from chainsift.functions.payloads import message_fields
from chainsift.jobs.training import Trainer, load_landed_points, build_nightly_points
from chainsift.models.classifier import fit_risk_model
from chainsift.models.fits import ClusterFit, evaluate_models, build_weighted_points
from chainsift.models.registry import ModelRegistry
from chainsift.models.training import fit_clusters, fit_sweep, assign_cluster_verdicts
from chainsift.schemas import BIGINT, DATE, DOUBLE, DOUBLES, INT, STRING, build_struct
from chainsift.sources.folders import materialize, resolve_output_folder
from chainsift.sources.literals import literal_table
from chainsift.sources.tables import Data, Tables, resolve_tables
from chainsift.store import Store
from chainsift.streaming.landing import start_landing

_COORDINATE_SCHEMA = build_struct(
    cluster=INT, opcode=STRING, feature_std=DOUBLE, centre=DOUBLE, cluster_size=BIGINT
)
_NIGHTLY_COORDINATE_SCHEMA = build_struct(
    run_date=DATE,
    opcode=STRING,
    training_rows=BIGINT,
    feature_std=DOUBLE,
    centre_0=DOUBLE,
    centre_1=DOUBLE,
)
_CLUSTER_SWEEP_SCHEMA = build_struct(
    k=INT, cluster=INT, centre=DOUBLES, cluster_size=BIGINT, cost=DOUBLE
)


def _build_topic_trainer(tables: Tables, registry: ModelRegistry) -> Trainer:
    messages = get_decoded_messages(
        tables["contract_messages"], message_fields("address", "bytecode")
    )
    return Trainer(materialize(build_nightly_points(messages)), registry)


def _build_coordinates_table(spark: SparkSession, fit: ClusterFit) -> DataFrame:
    rows = (
        (cluster, *coordinate, fit.sizes[cluster])
        for cluster, centre in enumerate(fit.model.centres)
        for coordinate in zip(OPCODES, fit.model.feature_std, centre)
    )
    return literal_table(spark, rows, _COORDINATE_SCHEMA)


def train_model(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Ingest the topic, fit and save the two-cluster model, and return it as the scorer loads it."""
    store = Store(resolve_output_folder(spark, output))
    start_landing(
        resolve_tables(spark, data).stream("contract_messages"), store
    ).awaitTermination()
    trainer = Trainer(load_landed_points(store), store.models)
    trainer.train()
    return _build_coordinates_table(
        spark, *evaluate_models(trainer.points, [store.models.newest()])
    )


def kmeans_warm_start(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Warm-start k-means from the latest saved centres to keep cluster IDs stable."""
    tables = resolve_tables(spark, data)
    trainer = _build_topic_trainer(
        tables, Store(resolve_output_folder(spark, output), tables).models
    )
    return _build_coordinates_table(spark, trainer.warm_start()).drop("feature_std")


def retrain_daily(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Fit, save and return one model per midnight cutoff, trained on all data received by then."""
    trainer = _build_topic_trainer(
        resolve_tables(spark, data), Store(resolve_output_folder(spark, output)).models
    )
    cutoffs = trainer.nights()
    rows = (
        (
            datetime.fromtimestamp(cutoff, UTC).date(),
            opcode,
            fit.sizes.sum(),
            *feature_stats,
        )
        for cutoff, fit in zip(cutoffs, trainer.train_nights(cutoffs))
        for opcode, *feature_stats in zip(
            OPCODES, fit.model.feature_std, *fit.model.centres
        )
    )
    return literal_table(spark, rows, _NIGHTLY_COORDINATE_SCHEMA)


def train_and_score(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Cluster the contract registry, derive cluster verdicts from labels, and score each contract."""
    contracts = resolve_tables(spark, data)["smart_contracts"]
    features = materialize(
        extract_contract_features(contracts, "contract_id", "is_malicious")
    )
    registry = Store(resolve_output_folder(spark, output)).models
    registry.save(
        *assign_cluster_verdicts(
            features, [fit_clusters(build_weighted_points(features))]
        )
    )
    scored = registry.newest().assign(features)
    return scored.select(
        "contract_id", "cluster", sqrt("cost").alias("distance"), "verdict"
    )


def choose_cluster_count(spark: SparkSession, data: Data, max_k: int = 8) -> DataFrame:
    """Return each non-empty contract cluster's centre, size and cost, for k = 1 to ``max_k``."""
    points = build_weighted_points(
        extract_contract_features(resolve_tables(spark, data)["smart_contracts"])
    )
    rows = (
        (
            k,
            output_index,
            fit.model.centres[cluster],
            fit.sizes[cluster],
            fit.costs[cluster],
        )
        for k, fit in enumerate(fit_sweep(points, max_k), start=1)
        for output_index, cluster in enumerate(fit.sizes.nonzero()[0])
    )
    return literal_table(spark, rows, _CLUSTER_SWEEP_SCHEMA)


def malicious_classifier(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Train a fraud classifier on labelled contracts, save it, and score each contract's risk.

    Labelled contracts get held-out scores, from a model trained without their own label or the
    label of any duplicate.
    """
    contracts = resolve_tables(spark, data)["smart_contracts"]
    features = materialize(
        extract_contract_features(contracts, "contract_id", "is_malicious")
    )
    model, held_out_score = fit_risk_model(features)
    model.save(resolve_output_folder(spark, output) / "risk_model")
    score = when(col("is_malicious").isNull(), model.risk_score()).otherwise(
        held_out_score
    )
    return features.select(
        "contract_id", "is_malicious", score.alias("risk_score")
    ).withColumn("flagged", col("risk_score") >= 0.5)
