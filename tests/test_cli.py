import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chainsift.cli import main
from chainsift.deployment import Deployment, read_settings
from chainsift.plans.catalog import queries
from chainsift.sources.topics import KafkaTopic
from chainsift.streaming.catalog import STREAMS
from tests.support import address, at, make_topic_record, make_transaction, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Provide a helper that runs a CLI command on a per-test store and returns any result rows."""

    def run_command(data_dir: str, *args: str) -> list[dict] | None:
        path_args = ["--data", data_dir, "--store", str(tmp_path / "store")]
        if args[0] == "stream":
            return main([*args, *path_args])
        output_dir = tmp_path / uuid.uuid4().hex
        main([*args, *path_args, "--save", str(output_dir)])
        return pq.read_table(output_dir).to_pylist()

    return run_command


def test_end_to_end_from_empty_store_to_verdict(run, tmp_path, capsys):
    contracts = [
        {"chain_id": "0x38", "address": address(size), "bytecode": "0x" + "5550" * size}
        for size in (1, 2, 40, 41)
    ]
    data_dir = write_tables(tmp_path / "data", smart_contracts=contracts)
    for premature_command in (["train"], ["stream", "scoring"]):
        with pytest.raises(SystemExit):
            run(data_dir, *premature_command)
    assert capsys.readouterr().err.splitlines() == [
        "chainsift: no usable message has been landed yet",
        "chainsift: no model has been saved yet",
    ]

    assert len(run(data_dir, "backfill")) == 4
    run(data_dir, "stream", "landing")
    assert [
        len(run(data_dir, "train", *flags)) for flags in ([], ["--warm-start"])
    ] == [1, 2]
    run(data_dir, "stream", "scoring")
    assert [
        row["address"] for row in run(data_dir, "intake", address(1), address(7))
    ] == [address(7)]
    lookup_rows = run(data_dir, "lookup", address(1), address(41).upper(), address(7))
    assert sorted(
        (row["request_id"], row["status"], row["verdict"]) for row in lookup_rows
    ) == [
        (1, "Completed", "RISKY"),
        (2, "Completed", "SAFE"),
        (3, "Not Found", None),
    ]
    dashboard_rows = run(data_dir, "dashboards", str(tmp_path / "feeds"))
    assert [
        row["value"] for row in dashboard_rows if row["metric"] == "contract_share"
    ] == [0.5, 0.5]


def test_all_streaming_jobs_run_concurrently(run, awkward_data, tmp_path):
    run(awkward_data, "stream", *STREAMS)
    committed_streams = {
        path.parent.parent.name
        for path in tmp_path.glob("store/checkpoints/*/commits/0")
    }
    assert committed_streams == {*STREAMS, "addresses"}


def test_alerts_and_reports_read_scoring_job_output(run, tmp_path):
    payment = {
        "from_address": address(9),
        "to_address": address(1),
        "receipt_status": 1,
    }
    model = {"feature_std": [1.0] * 10, "centre_0": [9.0] * 10, "centre_1": [0.0] * 10}
    labelled_contract = {
        "contract_id": "c",
        "chain_id": "0x38",
        "bytecode": "0x55",
        "is_malicious": True,
    }
    data_dir = write_tables(
        tmp_path / "data",
        saved_models=[model | {"model_version": 1, "saved_at": at(0)}],
        smart_contracts=[labelled_contract | {"address": address(2)}],
        contract_messages=[make_topic_record(0)],
        chain_transactions=[
            make_transaction(int(time.time()), 0, value_wei="5", **payment)
        ],
        score_requests=[
            {"request_id": 1, "endpoint": "predict", "address": address(2)}
        ],
    )
    for job in ("scoring", "payment_alerts", "requests"):
        run(data_dir, "stream", job)
    (alert,) = pq.read_table(tmp_path / "store/alerts/g0/batch0").to_pylist()
    (riskiest_contract,) = run(data_dir, "query", "top_risky_contracts")
    assert alert["contract_address"] == riskiest_contract["address"] == address(1)
    assert [row["verdict"] for row in run(data_dir, "query", "score_batch")] == [
        "RISKY"
    ]
    assert [len(row["tx"]) for row in run(data_dir, "message", address(1))] == [1]


def test_cli_options_are_passed_to_jobs(run, awkward_data, tmp_path):
    counts = run(awkward_data, "extract", str(tmp_path / "extract"), "--chains", "0x89")
    assert {row["chain_id"] for row in counts} == {"0x89", "all"}
    assert len(run(awkward_data, "discover", "--contracts", "3")) == 3


def test_query_prints_result_rows(awkward_data, capsys):
    main(["query", "wallet_last_active", "--data", awkward_data, "--show", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_reports_missing_table_or_existing_output_directory(tmp_path, capsys):
    for extra_args, expected_error in [
        ([], "wallets.parquet"),
        (["--save", str(tmp_path)], "exists already"),
    ]:
        with pytest.raises(SystemExit):
            main(["query", "wallet_last_active", "--data", str(tmp_path), *extra_args])
        assert expected_error in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in queries())


def test_example_deployment_reads_secrets_from_environment(spark, monkeypatch):
    # The host and password are dummy test values.
    monkeypatch.setenv("DOCUMENTS_URI", "mongodb://documents.example")
    monkeypatch.setenv("TRANSFERS_PASSWORD", "not-a-secret")
    deployment = Deployment(
        spark, read_settings(str(Path(__file__).parents[1] / "examples/site.toml"))
    )
    (source,) = deployment.tables.sources("token_transfers")
    assert (source.chain_id, source.options["password"]) == ("0x1", "not-a-secret")
    assert "not-a-secret" not in repr(source)
    assert (
        isinstance(deployment.topic, KafkaTopic)
        and deployment.indexes[0].format == "es"
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('stroe = "/x"', "unknown names"),
        ("[[sources.walets]]", "walets"),
        ('[[sources.wallets]]\npth = "/x"', "pth"),
        ('store = "${CHAINSIFT_UNSET}"', "CHAINSIFT_UNSET"),
        ("store =", "can't read"),
        ("", "needs a store"),
    ],
)
def test_invalid_config_is_reported_without_traceback(
    tmp_path, capsys, text, complaint
):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(SystemExit) as exc_info:
        main(["lookup", "--config", str(tmp_path / "site.toml")])
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
