import random

import numpy as np
import pytest

from chainsift.models.classifier import RiskModel
from chainsift.plans.training import malicious_classifier
from tests import awkward, by_hand
from tests.support import collect_rows, write_tables


def get_scores_by_contract(
    spark, data_dir: str, output_dir: str | None = None
) -> dict[str, dict]:
    return {
        row["contract_id"]: row
        for row in collect_rows(malicious_classifier(spark, data_dir, output_dir))
    }


@pytest.fixture
def noisy_data(tmp_path) -> str:
    """Write a dataset in which malicious contracts tend to have more SSTORE opcodes.

    Includes incorrect labels, missing labels and edge-case bytecode.
    """
    rng = random.Random(6)
    samples = [(code, rng.choice([True, False, None])) for code in awkward.CODES]
    for is_malicious in rng.choices([True, False], k=300):
        sstore_count = rng.randint(8, 30) if is_malicious else rng.randint(0, 10)
        code = "55" * sstore_count + "50" * rng.randrange(40)
        samples.append(
            (code, rng.choice([is_malicious] * 18 + [not is_malicious, None]))
        )
    contracts = [
        {"contract_id": str(i), "bytecode": code, "is_malicious": label}
        for i, (code, label) in enumerate(samples + samples[::7])
    ]
    return write_tables(tmp_path / "noisy", smart_contracts=contracts)


@pytest.fixture(params=["sample_data", "noisy_data"])
def labelled_data(request) -> str:
    return request.getfixturevalue(request.param)


def test_holdout_scores_rank_malicious_contracts_first(spark, labelled_data, folder):
    rows = get_scores_by_contract(spark, labelled_data, folder.path).values()
    assert len(rows) == len(by_hand.read_valid_contracts(labelled_data))
    assert all(row["flagged"] == (row["risk_score"] >= 0.5) for row in rows)
    malicious_scores, benign_scores = (
        [row["risk_score"] for row in rows if row["is_malicious"] is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(malicious_scores, benign_scores)).mean() + 1) / 2
    assert auc >= 0.8
    assert RiskModel.load(folder / "risk_model").held_out_auc == pytest.approx(auc)


def test_no_label_leakage_from_duplicate_bytecode(spark, sample_data, tmp_path):
    def score_with_label(label: bool) -> float:
        base_contract = {"bytecode": "0x" + "5552" * 40, "is_malicious": label}
        duplicates = [base_contract | {"contract_id": f"copy {n}"} for n in range(50)]
        contracts = by_hand.table(sample_data, "smart_contracts") + duplicates
        data_dir = write_tables(tmp_path / str(label), smart_contracts=contracts)
        return get_scores_by_contract(spark, data_dir)["copy 0"]["risk_score"]

    assert score_with_label(True) == pytest.approx(score_with_label(False), rel=1e-9)


@pytest.mark.parametrize(
    "labelled_codes",
    [
        [],
        [("55", None)],
        [("55", True), ("50", True), ("52", None)],
        [("55", True), ("55", False), ("52", None)],
        [("", True), ("", False), ("52", None)],
        [("55" * n, n > 10) for n in range(20)],
    ],
    ids=["no rows", "no labels", "one label", "one code", "no code", "separable"],
)
def test_degenerate_training_data_yields_valid_scores(spark, tmp_path, labelled_codes):
    contracts = [
        {"contract_id": str(i), "bytecode": code, "is_malicious": label}
        for i, (code, label) in enumerate(labelled_codes)
    ]
    rows = get_scores_by_contract(
        spark, write_tables(tmp_path, smart_contracts=contracts)
    ).values()
    assert len(rows) == len(contracts) and all(
        0 <= row["risk_score"] <= 1 for row in rows
    )
