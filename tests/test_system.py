"""End-to-end tests for a single pipeline run and the long-running service."""

import re

import numpy as np
import pytest

from chainsift.plans import discovery_sql
from chainsift.plans.shared_sql import CHAIN_CTE
from chainsift.plans.system import fraud_check_end_to_end, scheduled_system_run
from chainsift.sources.tables import Tables
from chainsift.sources.topics import FolderTopic
from chainsift.store import Store
from chainsift.streaming.requests import answers, request_outcomes
from chainsift.streaming.service import Service
from tests import awkward, by_hand
from tests.support import (
    address,
    at,
    collect_rows,
    run_sql,
    make_topic_record,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)


def get_latest_counts_by_address(data: str) -> dict[str, list[int]]:
    """Return the opcode counts of each address's latest valid message once publishing completes."""
    discovered = run_sql(discovery_sql.NEWEST_CONTRACT_MESSAGES, data)[
        "address"
    ].to_pylist()
    requested = [
        request["address"].lower()
        for request in by_hand.table(data, "score_requests")
        if request["endpoint"] == "predict"
        and re.fullmatch("0x[0-9a-fA-F]{40}", request["address"] or "")
    ]
    registered = sorted(
        (row["address"].lower(), row["bytecode"])
        for row in by_hand.table(data, "smart_contracts")
        if row["chain_id"] == "0x38" and None not in (row["address"], row["bytecode"])
    )
    counts = {
        row["address"].lower(): row["counts"]
        for row in by_hand.read_valid_messages(data)
    }
    for contract_address in filter(None, discovered + requested):
        if (
            code := by_hand.code_of(dict(registered).get(contract_address, "0x"))
        ) is not None:
            counts[contract_address] = by_hand.count_opcodes(code)
    return counts


def test_end_to_end_run_responds_to_every_result_request(spark, data, folder):
    responses = collect_sorted_tuples(fraud_check_end_to_end(spark, data, folder.path))
    store = Store(folder)
    counts = get_latest_counts_by_address(data)
    model = store.models.newest()

    def get_expected_response(raw_address: str | None) -> tuple:
        if not raw_address or raw_address.lower() not in counts:
            return "Not Found" if raw_address else "Invalid", None
        point = by_hand.scale_counts(
            np.array([counts[raw_address.lower()]], float), model.feature_std
        )
        (cluster,), _ = by_hand.assign_clusters(point, model.centres)
        return "Completed", "SAFE" if cluster else "RISKY"

    assert responses == sorted(
        (
            request["request_id"],
            request["address"],
            *get_expected_response(request["address"]),
        )
        for request in by_hand.table(data, "score_requests")
        if request["endpoint"] == "result"
    )
    processed_count = store.predictions.read().count() + store.unscorable.read().count()
    assert processed_count == store.arrivals.read().count()


def test_service_processes_backlog_and_restart_is_idempotent(
    spark, sample_data, folder
):
    index_rows = collect_rows(
        scheduled_system_run(spark, sample_data, folder.path).orderBy("address")
    )
    store = Store(folder)
    prediction_count = store.predictions.read().count()

    published = {
        message["address"].lower()
        for message in by_hand.read_valid_messages(sample_data)
    }
    prediction_log = by_hand.table(sample_data, "prediction_log")
    logged = {
        row["address"].lower() for row in prediction_log if row["address"] is not None
    }
    discovered, requested = (
        {row["address"] for row in index_rows if row[flag]}
        for flag in ("discovered", "requested")
    )
    assert discovered and requested and not requested & (published | logged)
    creations = run_sql(f"WITH {CHAIN_CTE} SELECT address FROM creations", sample_data)
    assert discovered == set(creations["address"].to_pylist())
    assert [row["address"] for row in index_rows] == sorted(
        logged | published | discovered | requested
    )
    assert all(
        row["origin"] == "topic"
        for row in index_rows
        if row["address"] in published | requested
    )
    # The last day's midnight retraining was due, so later messages were scored with its model.
    assert {row["model_version"] for row in index_rows if row["requested"]} == {
        store.models.newest().version
    }

    rerun_df = scheduled_system_run(spark, sample_data, folder.path).orderBy("address")
    assert (collect_rows(rerun_df), store.predictions.read().count()) == (
        index_rows,
        prediction_count,
    )


def test_service_handles_all_edge_case_records_and_requests(
    spark, awkward_data, folder
):
    index_rows = collect_rows(scheduled_system_run(spark, awkward_data, folder.path))
    published = {
        message["address"].lower()
        for message in by_hand.read_valid_messages(awkward_data)
    }
    assert published <= {
        row["address"] for row in index_rows if row["verdict"] in ("RISKY", "SAFE")
    }

    store = Store(folder)
    handled_requests = collect_rows(answers(store).read()) + collect_rows(
        request_outcomes(store)
    )
    input_requests = by_hand.table(awkward_data, "score_requests")
    assert sorted(row["request_id"] for row in handled_requests) == sorted(
        r["request_id"] for r in input_requests
    )
    processed_count = store.predictions.read().count() + store.unscorable.read().count()
    assert processed_count == store.arrivals.read().count()


def test_identical_bytecode_keeps_verdict_when_imported_models_swap_clusters(
    spark, tmp_path
):
    low_centre = [0.0] * 10
    high_centre = [4.0] + [0.0] * 9
    models = [
        {
            "model_version": 1,
            "saved_at": at(0),
            "centre_0": low_centre,
            "centre_1": high_centre,
        },
        {
            "model_version": 2,
            "saved_at": at(100),
            "centre_0": high_centre,
            "centre_1": low_centre,
        },
    ]
    data = write_tables(
        tmp_path / "data",
        saved_models=[model | {"feature_std": [1.0] * 10} for model in models],
        smart_contracts=[{"bytecode": "55" * n, "is_malicious": n > 0} for n in (0, 4)],
        contract_messages=[
            make_topic_record(n, 60 * n, address=address(n), bytecode="55" * 5)
            for n in (1, 2)
        ],
    )
    index_df = scheduled_system_run(spark, data).select("model_version", "verdict")
    assert collect_sorted_tuples(index_df) == [(1, "RISKY"), (2, "RISKY")]


def test_service_starts_on_empty_tables(spark, empty_data):
    assert scheduled_system_run(spark, empty_data).isEmpty()


def test_service_starts_under_continuous_topic_traffic(spark, empty_data, folder):
    class RateSourceTopic(FolderTopic):
        def stream(self):
            rate_df = spark.readStream.load(
                format="rate", rowsPerSecond=5, numPartitions=1
            )
            return rate_df.selectExpr(
                "value record_offset", "timestamp arrived_at", "X'' payload"
            )

    tables = Tables(spark, empty_data)
    with Service(
        tables, RateSourceTopic(folder / "topic"), Store(folder, tables)
    ) as running_service:
        running_service.start()
        assert [query.isActive for query in running_service.queries.values()] == [
            True
        ] * 5


@pytest.fixture
def service(spark, folder, tmp_path):
    """Yield a running service and a function that submits a request and waits for processing."""
    data = write_tables(
        tmp_path / "data",
        saved_models=awkward.saved_models(),
        smart_contracts=[
            {"chain_id": "0x38", "address": address(5), "bytecode": "0x55555050"}
        ],
    )
    (tmp_path / "data/score_requests.parquet").unlink()
    (requests_dir := tmp_path / "data/score_requests.parquet").mkdir()
    tables = Tables(spark, data)
    with Service(
        tables, FolderTopic(folder / "topic"), Store(folder, tables)
    ) as running_service:

        def submit_request(request_id: int, endpoint: str) -> None:
            request = {
                "request_id": request_id,
                "endpoint": endpoint,
                "address": address(5),
            }
            write_rows(
                requests_dir / "_draft",
                "score_requests",
                [request | {"requested_at": at(0)}],
            )
            (requests_dir / "_draft").rename(requests_dir / f"{request_id}.parquet")
            running_service.settle()

        running_service.start()
        yield running_service, submit_request


def test_running_service_returns_verdict_after_predict_request(service, folder):
    _, submit_request = service
    for request_id, endpoint in enumerate(["result", "predict", "result", "predict"]):
        submit_request(request_id, endpoint)
    store = Store(folder)
    responses_df = answers(store).read().drop("address")
    assert collect_sorted_tuples(responses_df) == [
        (0, "Not Found", None),
        (2, "Completed", "SAFE"),
    ]
    outcomes_df = request_outcomes(store).drop("address")
    assert collect_sorted_tuples(outcomes_df) == [(1, "queued"), (3, "already_scored")]


def test_service_runs_all_jobs_concurrently_and_exits_when_one_stops(service):
    running_service, _ = service
    active_jobs = {
        job for job, query in running_service.queries.items() if query.isActive
    }
    assert active_jobs == {"landing", "scoring", "requests", "discovery", "retraining"}
    running_service.queries["landing"].stop()
    running_service.wait()
