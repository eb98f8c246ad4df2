import random

import numpy as np
import pytest

from chainsift.llm.kernels.gru import Network
from chainsift.llm.queries import toxicity
from chainsift.llm.toxicity import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    compute_holdout_recall,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic word stem used as a placeholder for an insult.
TOXIC_STEM = "zorgl"


def insert_toxic_word(text: str, suffix: str, position: int) -> str:
    words = text.split(" ")
    return " ".join([*words[:position], TOXIC_STEM + suffix, *words[position:]])


@pytest.fixture
def network_and_windows() -> tuple[Network, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    network = Network(*(5 * param.astype(float) for param in Network.random(3, 2, rng)))
    return network, rng.standard_normal((5, 3, 4)), np.arange(5)[:, None] < [5, 1, 3, 5]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(n, rng.randint(5, 120)) for n in range(400)]
    texts[::4] = [
        insert_toxic_word(text, rng.choice(SYLLABLES["aa"]), rng.randrange(99))
        for text in texts[::4]
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels_df)


def test_gradient_matches_finite_differences(network_and_windows):
    network, inputs, mask = network_and_windows
    labels = np.array([1, 0, 1, 0])

    def compute_loss() -> float:
        return np.logaddexp(0, network.logits(inputs, mask) * (1 - 2 * labels)).mean()

    base_loss, (network_grads, input_grad) = compute_loss(), network.gradient(
        inputs, mask, labels
    )
    for param, grad in zip([*network, inputs], [*network_grads, input_grad]):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                grad[index], abs=1e-5
            )
            param[index] -= 1e-6


def test_padding_does_not_affect_logits(network_and_windows):
    network, inputs, mask = network_and_windows
    unpadded_logits = network.logits(inputs[:3, :, 2:3], mask[:3, 2:3])
    assert network.logits(inputs, mask)[2] == pytest.approx(unpadded_logits[0])


def test_holdout_recall_exceeds_threshold(spark, sample_data):
    large_sample_dir = sample_data.replace("sf0.01", "sf0.1")
    recall_by_label = compute_holdout_recall(
        toxicity(spark, large_sample_dir), large_sample_dir, "toxic"
    )
    assert recall_by_label[0] > 0.96 and recall_by_label[1] > 0.9


def test_detects_unseen_inflection_anywhere_in_long_text(spark, model):
    clean_text = generate_text(999, 5_000)
    positions = [0, STRIDE_WORDS, WINDOW_WORDS, 2_500, 5_000]
    texts = [
        clean_text,
        *(insert_toxic_word(clean_text, "OCK!", position) for position in positions),
    ]
    scores = dict(score_toxicity(documents(spark, enumerate(texts)), model).collect())
    assert [scores[doc_id] >= 0.5 for doc_id in range(len(texts))] == [False] + [
        True
    ] * 5


def test_training_and_scoring_handle_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(row[0], n % 2) for n, row in enumerate(EDGE_CASE_ROWS)], LABEL_SCHEMA
    )
    for fitted_model in (fit_toxicity(docs, labels_df), model):
        scores = score_toxicity(docs, fitted_model).collect()
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert max(score for _, score in scores) < 0.5


def test_empty_training_set_yields_non_toxic_scores(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
    assert score_toxicity(documents(spark, [(1, None)]), untrained_model).collect() == [
        (1, 0.0)
    ]
    assert (
        score_toxicity(documents(spark, [(1, generate_text(1))]), untrained_model)
        .first()
        .score
        < 0.5
    )
