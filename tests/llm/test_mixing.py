import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit

from chainsift.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    sample_mixture,
    plan_mixture,
)
from chainsift.llm.queries import source_mixture, token_counts
from chainsift.llm.recipes import DOMAIN_WEIGHTS
from tests.llm.support import documents, make_edge_case_documents
from tests.support import get_final_plan, collect_sorted_tuples

HIERARCHY_SCHEMA = "doc_id bigint, domain string, lang string, source string, n bigint"
WEIGHTS = {"web": 3, "code": 0.5, "en": 4, "big": 2, "closed": 0}


def make_recipe(**options) -> MixtureRecipe:
    return MixtureRecipe(
        [MixtureLevel(col(name), WEIGHTS) for name in ("domain", "lang", "source")],
        **options,
    )


def compute_reference_budgets(
    capacities: dict[tuple, Fraction], budget: Fraction, depth: int = 0
) -> dict:
    """Allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if depth == 3:
        return dict.fromkeys(capacities, budget)
    pending = {path[depth] for path in capacities}
    subtrees = {
        name: {p: n for p, n in capacities.items() if p[depth] == name}
        for name in pending
    }
    allocated = {}
    while pending:
        weights = {name: Fraction(WEIGHTS.get(name, 1)) for name in pending}
        quotas = {
            name: budget * weights[name] / sum(weights.values()) for name in pending
        }
        capped = {
            name: capacity
            for name in pending
            if (capacity := sum(subtrees[name].values())) <= quotas[name]
        }
        allocated |= capped or quotas
        pending, budget = pending - allocated.keys(), budget - sum(capped.values())
    subtree_budgets = [
        compute_reference_budgets(subtrees[name], allocated[name], depth + 1)
        for name in allocated
    ]
    return {
        path: leaf_budget
        for budgets in subtree_budgets
        for path, leaf_budget in budgets.items()
    }


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    levels = (
        ["web"] * 9 + ["code", None],
        ["de"] * 5 + ["en"],
        ["big"] * 9 + ["small", "closed"],
    )
    rows = [(n, *map(rng.choice, levels), rng.randint(1, 99)) for n in range(6_000)]
    return spark.createDataFrame(rows, HIERARCHY_SCHEMA)


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    sizes = [
        ("a", "x", "s", 10),
        ("a", "x", "t", 900),
        ("a", "y", "s", 20),
        ("b", "x", "s", 900),
    ]
    docs = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(sizes)], HIERARCHY_SCHEMA
    )
    plan = plan_mixture(docs, make_recipe(tokens=400), col("n")).orderBy("path")
    assert [row.budget for row in plan.collect()] == [10, 170, 20, 200]


@pytest.mark.parametrize(("share", "max_epochs"), [(0.3, 1), (1.5, 2.5), (9, 2)])
def test_samples_shortest_prefix_that_meets_each_leaf_budget(corpus, share, max_epochs):
    rows = corpus.collect()
    capacities = Counter()
    for row in rows:
        capacities[row[1:4]] += Fraction(max_epochs) * row.n * (row.source != "closed")
    budgets = compute_reference_budgets(
        +capacities, Fraction(share) * sum(row.n for row in rows)
    )

    recipe = make_recipe(share=share, max_epochs=max_epochs, seed=7)
    epochs = corpus.withColumn("epochs", explode(lit([0, 1, 2]).cast("array<bigint>")))
    planned = {
        tuple(r.path): r.budget
        for r in plan_mixture(corpus, recipe, col("n")).collect()
    }
    assert planned == pytest.approx(
        {path: float(n) for path, n in budgets.items()}, abs=0.5
    )
    expected = []
    for row in epochs.orderBy("epochs", recipe.lot()).collect():
        if planned.get(row[1:4], 0) > 0:
            planned[row[1:4]] -= row.n
            expected.append((row.doc_id, row.epochs))
    sampled = sample_mixture(corpus.repartition(5), recipe, col("n")).select(
        "document.doc_id", "epoch"
    )
    assert collect_sorted_tuples(sampled) == sorted(expected)


def test_path_specific_weight_overrides_general_weight(spark):
    docs = spark.createDataFrame(
        [(0, d, lang, "s", 99) for d in "ab" for lang in "xy"], HIERARCHY_SCHEMA
    )
    levels = [
        MixtureLevel(col("domain")),
        MixtureLevel(col("lang"), {"a/x": 3, "x": 9}),
    ]
    plan = plan_mixture(docs, MixtureRecipe(levels, tokens=80), col("n")).orderBy(
        "path"
    )
    assert [row.budget for row in plan.collect()] == [30, 10, 36, 4]


def test_sampled_token_shares_match_domain_weights(spark, sample_data):
    larger_data_dir = sample_data.replace("sf0.01", "sf0.1")
    (corpus_tokens,) = (
        token_counts(spark, larger_data_dir).agg(F.sum("n_tokens")).first()
    )
    domain_totals = (
        source_mixture(spark, larger_data_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: tokens / (0.6 * corpus_tokens) for domain, tokens in domain_totals
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.02)


def test_samples_edge_case_rows_unchanged_without_shuffling_text(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    two_epoch_recipe = MixtureRecipe(
        [MixtureLevel(col("lang")), MixtureLevel(col("source"))], share=5, max_epochs=2
    )
    sampled = sample_mixture(docs, two_epoch_recipe, length("text")).select(
        "document.*"
    )
    nonempty_leaf_docs = docs.filter("NOT doc_id <=> 1")
    assert collect_sorted_tuples(sampled) == collect_sorted_tuples(
        nonempty_leaf_docs.union(nonempty_leaf_docs)
    )
    assert "Exchange hashpartitioning" not in get_final_plan(sampled)


def test_rows_with_same_id_are_sampled_together(spark):
    docs = spark.createDataFrame(
        [(n % 10, "a", "b", "c", 5) for n in range(30)], HIERARCHY_SCHEMA
    )
    id_counts = Counter(
        row.document.doc_id
        for row in sample_mixture(docs, make_recipe(tokens=20), docs.n).collect()
    )
    assert list(id_counts.values()) == [3, 3]


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(
        documents(spark, []), MixtureRecipe([MixtureLevel(col("lang"))]), lit(1)
    ).isEmpty()
