import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chainsift.llm.id_filter import split_by_ids
from chainsift.llm.kernels.arrays import mix64
from chainsift.llm.kernels.darts import WeightedSets
from chainsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from chainsift.llm.queries import near_duplicates
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)
from tests.support import collect_sorted_tuples


def compute_exact_clusters(texts: dict[int, str]) -> list[tuple[int, int]]:
    """Cluster texts by exact weighted Jaccard similarity, comparing all pairs that share a shingle."""
    shingle_counts, postings = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.casefold().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, ids in postings.items():
        for left, right in combinations(ids, 2):
            overlaps[left, right] += min(
                shingle_counts[left][shingle], shingle_counts[right][shingle]
            )
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in overlaps.items():
        if (
            overlap
            / (shingle_counts[left].total() + shingle_counts[right].total() - overlap)
            >= 0.8
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("elements", [1, 5, 3_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).lognormal(0, 1.5, elements)
    weight_matrix = np.stack(
        [weights, weights * np.linspace(0.6, 2, elements), weights]
    )
    hashes = mix64(np.tile(np.arange(elements, dtype=np.uint64), 3))
    sets = WeightedSets(
        hashes, weight_matrix.ravel(), np.repeat(np.arange(3), elements)
    )
    exact_jaccard = (
        weight_matrix[:2].min(axis=0).sum() / weight_matrix[:2].max(axis=0).sum()
    )
    first, second, third = sets.signatures(4_096, seed=1)
    assert np.mean(first == second) == pytest.approx(exact_jaccard, abs=0.03)
    assert (first == third).all() and np.isfinite(first).all()
    assert sets.comparer()(0) == pytest.approx([1, exact_jaccard, 1])


def test_sample_clusters_match_exact_comparison(spark, sample_data):
    expected = compute_exact_clusters(
        {r["doc_id"]: r["text"] for r in read_rows(sample_data, "documents")}
    )
    assert collect_sorted_tuples(near_duplicates(spark, sample_data)) == [
        (doc_id, cluster_id, doc_id != cluster_id) for doc_id, cluster_id in expected
    ]


@pytest.mark.parametrize("block_bytes", [12_000, 1 << 19])
def test_clusters_are_exact_with_hot_buckets_chains_and_outliers(spark, block_bytes):
    rng = random.Random(0)
    frequent_text = generate_text(1, 200)
    chain = [generate_text(2, 200)]
    texts = [frequent_text] * 50 + [
        apply_random_edits(frequent_text, rng.randint(1, 8), rng) for _ in range(150)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in texts[-40:]]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts += chain + [
        f"{generate_text(3, 100)} {generate_text(seed, 14)}" for seed in range(100, 160)
    ]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    clusters = find_duplicate_classes(docs, SimilarityConfig(block_bytes=block_bytes))
    assert collect_sorted_tuples(clusters) == compute_exact_clusters(
        dict(enumerate(texts))
    )


def test_clusters_texts_sharing_a_template_without_cross_block_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_text(1, 200)
    variants = [f"{template} {generate_text(seed, 45)}" for seed in (2, 3)]
    texts = [apply_random_edits(text, 1, rng) for text in variants * 100]
    texts += [
        f"{template} {generate_text(seed, 35 + seed % 30)}" for seed in range(100, 300)
    ]
    monkeypatch.delattr("chainsift.llm.near_duplicates._links_across_blocks")
    clusters = find_duplicate_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_bytes=20_000)
    )
    assert collect_sorted_tuples(clusters) == compute_exact_clusters(
        dict(enumerate(texts))
    )


def test_pairs_colliding_only_in_hot_buckets_are_linked_across_blocks(spark):
    # Each text has one near-duplicate, and almost all texts hash to the same few buckets.
    template = generate_text(1, 300)
    rng = random.Random(0)
    texts = [
        f"{template} {apply_random_edits(generate_text(n // 2, 60), 1, rng)}"
        for n in range(10, 130)
    ]
    config = SimilarityConfig(bands=4, band_rows=1, block_bytes=12_000)
    clusters = find_duplicate_classes(documents(spark, enumerate(texts)), config)
    assert collect_sorted_tuples(clusters) == [
        (doc_id, doc_id - doc_id % 2) for doc_id in range(120)
    ]


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [
        words,
        words[:12],
        words[3:],
        ["x"] * 14,
        ["x"] * 12,
        ["X"] * 40,
        ["y", "z"],
        ["y"],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert [row[1] for row in collect_sorted_tuples(find_duplicate_classes(docs))] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
    ]


def test_deduplicates_blank_texts_and_identical_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        expected
    )


def test_null_id_rows_are_clustered_with_exact_duplicates(spark):
    clusters = find_duplicate_classes(
        documents(spark, [(None, "a"), (4, "a"), (None, "b")])
    )
    assert Counter(clusters.collect()) == {(None, 4): 1, (4, 4): 1, (None, None): 1}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(-20_000, 20_000).toDF("doc_id")
    candidates, unmatched = split_by_ids(docs, docs.filter("doc_id % 4 = 0"))
    assert unmatched.filter("doc_id % 4 = 0").isEmpty()
    assert (
        candidates.count() + unmatched.count() == 40_000 and candidates.count() < 10_010
    )
