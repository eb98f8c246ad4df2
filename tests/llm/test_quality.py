from itertools import product

import numpy as np
import pytest

from chainsift.llm.kernels.crf import ChainField
from chainsift.llm.quality import fit_quality, label_lines, score_quality
from chainsift.llm.queries import line_quality
from chainsift.llm.sampling import SamplingConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    compute_holdout_recall,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, label int"
LENGTHS = np.array([3, 0, 1, 4])


def generate_low_quality_text(seed: int, num_words: int = 60) -> str:
    # Deliberately corrupt the text to simulate low-quality content.
    return generate_text(seed, num_words).upper().replace(" ", "$$ ").replace(".", "")


def compute_path_weights(crf: ChainField, features: np.ndarray) -> dict[tuple, float]:
    """Compute the unnormalised CRF weight of every label sequence by brute force."""
    sequence_ids = np.repeat(np.arange(len(LENGTHS)), LENGTHS)
    weights = {}
    for labels in product((0, 1), repeat=len(sequence_ids)):
        score = 0.0
        for i, j in product(range(len(sequence_ids)), repeat=2):
            if sequence_ids[i] == sequence_ids[j] and abs(i - j) <= 1:
                score += labels[i] * features[j] @ crf.weights[:, j - i + 1]
                score += (j == i + 1) * crf.transitions[labels[i], labels[j]]
        weights[labels] = np.exp(score)
    return weights


@pytest.fixture
def field_and_features() -> tuple[ChainField, np.ndarray]:
    randn = np.random.default_rng(0).standard_normal
    return ChainField(randn((2, 3)), randn((2, 2))), randn((LENGTHS.sum(), 2))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
            for n in range(80)
        ],
    )
    return fit_quality(
        docs, spark.createDataFrame([(n, n % 2) for n in range(80)], LABEL_SCHEMA)
    )


def test_marginals_match_brute_force_enumeration(field_and_features):
    crf, features = field_and_features
    weights = compute_path_weights(crf, features)
    expected = np.average(list(weights), axis=0, weights=list(weights.values()))
    assert np.allclose(crf.marginals(features, LENGTHS), expected)


def test_gradient_matches_finite_differences(field_and_features):
    crf, features = field_and_features
    labels = (1, 0, 0, 1, 1, 1, 0, 1)

    def compute_loss() -> float:
        weights = compute_path_weights(crf, features)
        return np.log(sum(weights.values()) / weights[labels])

    base_loss = compute_loss()
    for param, grad in zip(crf, crf.gradient(features, LENGTHS, np.array(labels))):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                grad[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_holdout_recall_exceeds_threshold(spark, sample_data):
    recall_by_label = compute_holdout_recall(
        line_quality(spark, sample_data), sample_data, "quality"
    )
    assert min(recall_by_label.values()) > 0.9


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = generate_text(900, 210)
    bad_text = generate_low_quality_text(901, 63)
    docs = documents(spark, [(1, f"{good_text}\n\n{bad_text}")])
    lines = label_lines(docs, model).collect()
    assert [line.good > 0.5 for line in lines] == [True] * 10 + [False] * 3
    assert (lines[9].end, lines[10].start) == (len(good_text), len(good_text) + 2)
    (scored_doc,) = score_quality(docs, model).collect()
    lengths = [line.end - line.start for line in lines]
    assert scored_doc.score == pytest.approx(
        np.average([line.good for line in lines], weights=lengths)
    )


def test_training_and_scoring_handle_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(row[0], n % 2) for n, row in enumerate(EDGE_CASE_ROWS)], LABEL_SCHEMA
    )
    for fitted_model in (fit_quality(docs, labels_df), model):
        scores = score_quality(docs, fitted_model).collect()
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert dict(scores)[6] > 0.5


def test_empty_training_set_yields_neutral_line_scores(spark):
    untrained_model = fit_quality(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
    assert score_quality(documents(spark, [(1, None)]), untrained_model).collect() == [
        (1, 0.0)
    ]
    assert score_quality(
        documents(spark, [(1, generate_text(1))]), untrained_model
    ).collect() == [(1, 0.5)]


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(50)])
    invalid_labels = [(0, 1), (48, None), (49, 7), (99, 1), (None, 1)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(48)] + invalid_labels, LABEL_SCHEMA
    )
    assert sorted(
        int(row.text) for row in SamplingConfig().draw(docs, labels_df).collect()
    ) == [*range(1, 48)]
    config = SamplingConfig(documents=5, text_bytes=35)
    sample_df = config.draw(docs, labels_df)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        config.draw(docs.coalesce(1), labels_df)
    )
    assert (sample_df.count(), sorted(config.fetch(sample_df)[1])) == (
        10,
        [0, 0, 0, 1, 1, 1],
    )
