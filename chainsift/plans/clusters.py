"""Score the contract registry with the saved models and evaluate cluster quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from chainsift.domain.contracts import extract_contract_features
from chainsift.functions.bytecode import code_bytes, opcode_counts, explode_by_opcode
from chainsift.functions.verdicts import verdict_to_prediction
from chainsift.models.clusters import (
    predict_cluster_per_model,
    squared_distance,
    with_scaled_features,
)
from chainsift.models.fits import ClusterFit, evaluate_models, build_weighted_points
from chainsift.models.registry import load_all_models, load_latest_model
from chainsift.models.training import count_cluster_labels
from chainsift.operators.keyed import top_per_key
from chainsift.schemas import BIGINT, build_struct
from chainsift.sources.folders import resolve_output_folder
from chainsift.sources.literals import literal_table
from chainsift.sources.sinks import replace_table
from chainsift.sources.tables import Data, resolve_tables

_VERSION_PAIR_SCHEMA = build_struct(model_version=BIGINT, previous_version=BIGINT)


def score_batch(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Score the whole registry with the latest saved model; invalid bytecode gets no prediction."""
    tables = resolve_tables(spark, data)
    model = load_latest_model(tables["saved_models"])
    counts = opcode_counts(code_bytes(col("bytecode")))
    predictions = model.assign(
        tables["smart_contracts"].withColumn("counts", counts)
    ).select(
        "contract_id",
        "address",
        col("model.version").alias("model_version"),
        verdict_to_prediction(col("verdict")).alias("prediction"),
        "verdict",
        sqrt("cost").alias("distance"),
    )
    return replace_table(
        predictions, resolve_output_folder(spark, output) / "registry_predictions"
    )


def cluster_labels(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Label each saved model's clusters; the one with the higher malicious share is risky."""
    tables = resolve_tables(spark, data)
    models = load_all_models(tables["saved_models"])
    versions = lit([model.version for model in models]).cast("array<bigint>")
    labels = (
        count_cluster_labels(
            extract_contract_features(tables["smart_contracts"], "is_malicious"), models
        )
        .withColumn("model", versions[col("model")])
        .withColumnRenamed("model", "model_version")
    )
    return replace_table(
        labels, resolve_output_folder(spark, output) / "cluster_labels"
    )


def model_version_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Count the contracts that change cluster between consecutive model versions.

    If most contracts change cluster, the cluster IDs are likely swapped between the two versions.
    """
    tables = resolve_tables(spark, data)
    models = load_all_models(tables["saved_models"])
    versions = [model.version for model in models]
    step = col("step")
    next_clusters = F.slice("clusters", 2, len(models))
    transitions = (
        extract_contract_features(tables["smart_contracts"])
        .withColumn("clusters", predict_cluster_per_model(models))
        .select("clusters", posexplode(next_clusters).alias("step", "now"))
        .select(
            lit(versions)[step + 1].alias("model_version"),
            lit(versions)[step].alias("previous_version"),
            col("clusters")[step].alias("was"),
            "now",
        )
    )

    def count_transitions(from_cluster: int, to_cluster: int) -> Column:
        return count_if((col("was") == from_cluster) & (col("now") == to_cluster))

    version_pairs = literal_table(
        spark, zip(versions[1:], versions), _VERSION_PAIR_SCHEMA
    )
    return (
        transitions.unionByName(version_pairs, allowMissingColumns=True)
        .groupBy(*_VERSION_PAIR_SCHEMA.names)
        .agg(
            count_transitions(0, 0).alias("stayed_0"),
            count_transitions(1, 1).alias("stayed_1"),
            count_transitions(0, 1).alias("moved_0_to_1"),
            count_transitions(1, 0).alias("moved_1_to_0"),
        )
        .withColumn(
            "likely_swapped", expr("moved_0_to_1 + moved_1_to_0 > stayed_0 + stayed_1")
        )
    )


def cluster_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute mean, median and maximum unscaled opcode counts per cluster of the latest model."""
    tables = resolve_tables(spark, data)
    model = load_latest_model(tables["saved_models"])
    assignments = model.assign(extract_contract_features(tables["smart_contracts"]))
    opcode_count = col("n")
    contract_count = col("contracts")
    # Opcode counts are bounded by the bytecode length, so the median's histogram stays small.
    return (
        assignments.select("cluster", explode_by_opcode(n="counts"))
        .groupBy("cluster", "opcode", "n")
        .agg(count("*").alias("contracts"))
        .groupBy("cluster", "opcode")
        .agg(
            F.sum(contract_count).alias("contracts"),
            F.sum(when(opcode_count > 0, contract_count).otherwise(0)).alias(
                "with_opcode"
            ),
            (F.sum(opcode_count * contract_count) / F.sum(contract_count)).alias(
                "mean_count"
            ),
            percentile(opcode_count, 0.5, contract_count).alias("median_count"),
            F.max(opcode_count).alias("max_count"),
        )
    )


def _with_silhouette(assignments: DataFrame, fit: ClusterFit) -> DataFrame:
    """Add each row's ``silhouette`` coefficient.

    The mean squared distance from a row to a cluster's members equals its squared distance to the
    cluster mean plus the cluster's variance.
    """
    if not fit.sizes.all():
        return assignments.withColumn("silhouette", lit(0.0))
    variances = (fit.spreads / fit.sizes).tolist()
    distances = [
        squared_distance(f"means[{i}]") + variance
        for i, variance in enumerate(variances)
    ]
    cluster = col("cluster")
    size = lit(fit.sizes.tolist())[cluster]
    intra = try_divide(col("apart")[cluster] * size, size - 1)
    inter = col("apart")[1 - cluster]
    return (
        with_scaled_features(assignments, fit.model.column())
        .withColumn("means", lit(fit.means.tolist()))
        .withColumn("apart", array(*distances))
        .withColumn(
            "silhouette", zeroifnull(try_divide(inter - intra, greatest(intra, inter)))
        )
    )


def cluster_silhouette(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the size, cost and mean silhouette of each cluster of the latest model.

    Uses squared distance. The result is exact and takes two passes, with no pairwise comparisons.
    """
    tables = resolve_tables(spark, data)
    model = load_latest_model(tables["saved_models"])
    points = build_weighted_points(extract_contract_features(tables["smart_contracts"]))
    assignments = _with_silhouette(
        model.assign(points), *evaluate_models(points, [model])
    )
    weight = col("weight")
    return assignments.groupBy("cluster").agg(
        F.sum(weight).alias("contracts"),
        F.sum(weight * col("cost")).alias("cost"),
        (F.sum(weight * col("silhouette")) / F.sum(weight)).alias("mean_silhouette"),
    )


def centre_outliers(
    spark: SparkSession, data: Data, per_cluster: int = 100
) -> DataFrame:
    """Return the contracts farthest from their cluster centre, for manual review."""
    tables = resolve_tables(spark, data)
    features = extract_contract_features(
        tables["smart_contracts"], "contract_id", "address"
    )
    assignments = load_latest_model(tables["saved_models"]).assign(features)
    assignments = assignments.select(
        "cluster", "contract_id", "address", sqrt("cost").alias("distance")
    )
    farthest_first = [desc("distance"), "contract_id"]
    return top_per_key(
        assignments, ["cluster"], farthest_first, per_cluster, "outlier_rank"
    ).select("cluster", "outlier_rank", "contract_id", "address", "distance")
