"""Validate fitted models by recomputing scaling, cluster assignments and costs from input rows."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector

from chainsift.domain.contracts import extract_contract_features
from chainsift.functions.bytecode import OPCODES
from chainsift.models.fits import build_weighted_points
from chainsift.models.registry import load_spark_ml_model
from chainsift.models.training import fit_clusters, fit_sweep
from chainsift.plans import training
from chainsift.sources.tables import Tables
from tests import awkward, by_hand
from tests.support import collect_rows, make_topic_record, write_tables


def write_bytecode_tables(folder, bytecodes: list[str]) -> str:
    return write_tables(
        folder,
        smart_contracts=[
            {"contract_id": str(i), "bytecode": code}
            for i, code in enumerate(bytecodes)
        ],
        contract_messages=[
            make_topic_record(i, i * 86_400, bytecode=c)
            for i, c in enumerate(bytecodes)
        ],
        saved_models=awkward.saved_models(),
    )


@pytest.fixture(scope="module")
def all_equal(tmp_path_factory) -> str:
    return write_bytecode_tables(tmp_path_factory.mktemp("equal"), ["0x555550"] * 3)


@pytest.fixture(scope="module")
def one_apart(tmp_path_factory) -> str:
    return write_bytecode_tables(
        tmp_path_factory.mktemp("apart"), ["0x55"] * 4 + ["0x5555"]
    )


@pytest.fixture(
    params=["sample_data", "awkward_data", "empty_data", "all_equal", "one_apart"]
)
def data(request) -> str:
    return request.getfixturevalue(request.param)


def extract_opcode_vector(rows: list[dict], column: str, **filters) -> np.ndarray:
    """Return the ``column`` values of rows matching ``filters``, in ``OPCODES`` order."""
    values = {
        row["opcode"]: row[column] for row in rows if filters.items() <= row.items()
    }
    return np.array([values[opcode] for opcode in OPCODES])


def assert_converged(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Assert that k-means has converged and return each point's cluster and cost.

    Another iteration must reduce the cost by at most 1%, and distinct points must span at least
    two clusters when there are multiple centres.
    """
    clusters, costs = by_hand.assign_clusters(points, centres)
    updated_centres = by_hand.means(points, clusters, centres)
    assert (
        (points - updated_centres[clusters]) ** 2
    ).sum() >= 0.99 * costs.sum() - 1e-12
    assert len(set(clusters)) >= min(len(np.unique(points, axis=0)), len(centres), 2)
    return clusters, costs


def test_train_model(spark, data):
    counts = by_hand.build_count_matrix(by_hand.read_valid_messages(data))
    rows = collect_rows(training.train_model(spark, data))
    std = extract_opcode_vector(rows, "feature_std")
    assert len(rows) == 20 and std == pytest.approx(by_hand.compute_stddevs(counts))
    centres = [
        extract_opcode_vector(rows, "centre", cluster=cluster) for cluster in (0, 1)
    ]
    clusters, _ = assert_converged(by_hand.scale_counts(counts, std), centres)
    assert all(
        row["cluster_size"] == (clusters == row["cluster"]).sum() for row in rows
    )


def test_warm_start_matches_twenty_reference_iterations(spark, data):
    latest_model = max(
        by_hand.table(data, "saved_models"), key=lambda model: model["model_version"]
    )
    points = by_hand.scale_counts(
        by_hand.build_count_matrix(by_hand.read_valid_messages(data)),
        latest_model["feature_std"],
    )
    centres = [latest_model["centre_0"], latest_model["centre_1"]]
    for _ in range(20):
        centres = by_hand.means(
            points, by_hand.assign_clusters(points, centres)[0], centres
        )
    clusters, _ = by_hand.assign_clusters(points, centres)

    rows = collect_rows(training.kmeans_warm_start(spark, data))
    for cluster in (0, 1):
        assert extract_opcode_vector(rows, "centre", cluster=cluster) == pytest.approx(
            centres[cluster], rel=1e-9
        )
    assert all(
        row["cluster_size"] == (clusters == row["cluster"]).sum() for row in rows
    )


def test_daily_retraining_uses_all_messages_before_run_date(spark, data):
    messages = by_hand.read_valid_messages(data)
    run_dates = {
        message["arrived_at"].date() + timedelta(days=1) for message in messages
    }
    rows = collect_rows(training.retrain_daily(spark, data))
    assert len(rows) == len(run_dates) * len(OPCODES)
    for run_date in run_dates:
        counts = by_hand.build_count_matrix(
            [m for m in messages if m["arrived_at"].date() < run_date]
        )
        columns = "training_rows", "feature_std", "centre_0", "centre_1"
        sizes, std, *centres = (
            extract_opcode_vector(rows, column, run_date=run_date) for column in columns
        )
        assert set(sizes) == {len(counts)} and std == pytest.approx(
            by_hand.compute_stddevs(counts)
        )
        assert_converged(by_hand.scale_counts(counts, std), centres)
        assert (
            (centres[0].sum() < centres[1].sum())
            if std.any()
            else np.array_equal(*centres)
        )


def test_cluster_with_higher_malicious_rate_is_risky(spark, data):
    contracts = by_hand.read_valid_contracts(data)
    scores_by_id = {
        row["contract_id"]: row
        for row in collect_rows(training.train_and_score(spark, data))
    }
    scored_rows = [
        contract | scores_by_id.pop(contract["contract_id"]) for contract in contracts
    ]
    assert not scores_by_id

    def compute_malicious_rate(cluster: int) -> float:
        labels = [
            row["is_malicious"] for row in scored_rows if row["cluster"] == cluster
        ]
        return labels.count(True) / max(len(labels) - labels.count(None), 1)

    risky_cluster = max((0, 1), key=compute_malicious_rate)
    assert all(
        row["verdict"] == ("RISKY" if row["cluster"] == risky_cluster else "SAFE")
        for row in scored_rows
    )

    counts = by_hand.build_count_matrix(scored_rows)
    points = by_hand.scale_counts(counts, by_hand.compute_stddevs(counts))
    clusters = np.array([row["cluster"] for row in scored_rows], int)
    _, costs = assert_converged(
        points, by_hand.means(points, clusters, np.zeros((2, 10)))
    )
    assert sum(row["distance"] ** 2 for row in scored_rows) == pytest.approx(
        costs.sum(), rel=0.01
    )


def test_k_sweep_reports_correct_sizes_and_costs_below_single_cluster(spark, data):
    counts = by_hand.build_count_matrix(by_hand.read_valid_contracts(data))
    points = by_hand.scale_counts(counts, by_hand.compute_stddevs(counts))
    rows = collect_rows(
        training.choose_cluster_count(spark, data).orderBy("k", "cluster")
    )
    cost_by_k = {}
    for k in {row["k"] for row in rows}:
        rows_for_k = [row for row in rows if row["k"] == k]
        clusters, costs = assert_converged(
            points, [row["centre"] for row in rows_for_k]
        )
        assert len(rows_for_k) <= k
        for cluster, row in enumerate(rows_for_k):
            assert (row["cluster"], row["cluster_size"]) == (
                cluster,
                (clusters == cluster).sum(),
            )
            assert row["cost"] == pytest.approx(costs[clusters == cluster].sum())
        cost_by_k[k] = costs.sum()
    assert set(cost_by_k) == (set(range(1, 9)) if len(points) else set())
    assert not points.any() or all(cost_by_k[k] < cost_by_k[1] for k in range(2, 9))


@pytest.fixture
def features(spark, sample_data):
    return extract_contract_features(Tables(spark, sample_data)["smart_contracts"])


def test_fitted_models_are_independent_of_partitioning(features):
    def fit_models(points_df) -> list:
        return [
            fit_clusters(points_df),
            *(fit.model for fit in fit_sweep(points_df, 3)),
        ]

    points_df = build_weighted_points(features)
    assert fit_models(points_df) == fit_models(points_df.repartition(5))


def test_loaded_spark_ml_model_matches_original_predictions(features, tmp_path):
    vectors_df = features.withColumn("raw", array_to_vector(features["counts"]))
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(vectors_df)
    kmeans = KMeans(k=2, seed=1).fit(scaler.transform(vectors_df))
    scaler.save(str(tmp_path / "scaler"))
    kmeans.save(str(tmp_path / "kmeans"))

    model = load_spark_ml_model(str(tmp_path / "scaler"), str(tmp_path / "kmeans"))
    comparison_df = model.assign(kmeans.transform(scaler.transform(vectors_df))).select(
        "cluster", "prediction"
    )
    assert set(comparison_df.collect()) == {(0, 0), (1, 1)}
