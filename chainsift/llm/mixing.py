"""Mix sources to target weights using hierarchical token budgets.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings first, and to the ancestors only if the siblings can't cover it. A leaf fills its
budget with full epochs over its documents, then the shortest sufficient prefix of one more epoch.

That prefix is defined by a cutoff on a seeded hash, so texts are neither sorted nor shuffled: each
document's repeat count is computed independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from chainsift.operators.keyed import lookup
from chainsift.sources.folders import materialize

# The cutoff is refined in three passes: its top 8 bits, then 20, then all 63. A leaf's running sums
# therefore cover 256 rows, then 4,096, and then a millionth of its documents.
_OPEN_BITS = 63, 55, 43, 0


def mapped(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up ``key`` in ``mapping``, returning its value as ``value_type`` or null if missing."""
    map_col = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return map_col.cast(f"map<string, {value_type}>")[key]


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree. The ``name`` expression assigns each document to a node.

    ``weights`` are relative among siblings and are looked up by path (e.g. ``web/en``), then by
    name. Unlisted nodes, such as those with a null name, use ``default``. Weight 0 excludes a node.
    """

    name: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        keys = array_join(path, "/", ""), element_at(path, -1)
        configured_weights = (mapped(key, self.weights, "double") for key in keys)
        return coalesce(*configured_weights, lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture settings. The target size is ``tokens`` if set, else a ``share`` of corpus tokens.

    No leaf contributes more than ``max_epochs`` times its token count.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def path(self) -> Column:
        return array(*(level.name.cast("string") for level in self.levels)).alias(
            "path"
        )

    def lot(self) -> Column:
        """Return the 63-bit hash that orders documents in the epoch after the full ``epochs``."""
        hashed = xxhash64(lit(self.seed), "epochs", col("doc_id").cast("bigint"))
        return shiftrightunsigned(hashed, 1)


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capped at their ``supply``.

    Uses water-filling: siblings saturate in order of supply per unit weight. The rest get the
    highest rate (tokens per unit weight) over all possible numbers of saturated siblings.
    """
    window = Window.partitionBy("parent")
    order = [col("supply") / col("weight"), "path"]
    preceding_supply = F.sum("supply").over(window.orderBy(*order)) - col("supply")
    remaining_weight = F.sum("weight").over(window.orderBy(*map(desc, order)))
    rates = nodes.withColumn(
        "rate", (col("budget") - preceding_supply) / remaining_weight
    )
    budget = least(F.max("rate").over(window) * col("weight"), "supply")
    return rates.select("path", budget.alias("budget"))


def _allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    target_tokens = recipe.tokens
    if target_tokens is None:
        target_tokens = (
            recipe.share * leaves.agg(zeroifnull(F.sum("tokens"))).first()[0]
        )
    leaves = leaves.filter(col("tokens") > 0)
    for depth, level in enumerate(recipe.levels, 1):
        leaves = leaves.filter(level.weight(F.slice("path", 1, depth)) > 0)

    budgets = None
    for depth, level in enumerate(recipe.levels, 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("tokens") * float(recipe.max_epochs)).alias("supply"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
            .withColumn("weight", level.weight(col("path")))
        )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("budget", lit(float(target_tokens)))
            if budgets is None
            else nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("bigint")
    )


def plan_mixture(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Build a sampling plan with one row per leaf that has a positive token count and weight.

    Each row has the leaf's ``path``, ``tokens`` and ``budget``. The budget is filled by ``epochs``
    full passes plus the documents whose sampling hash is at most ``cut_off``, which is null if no
    partial epoch is needed. ``token_count`` is a document's size; null and negative values count
    as 0.
    """
    size = greatest(token_count.cast("bigint"), lit(0)).alias("size")
    doc_sizes = materialize(docs.select(recipe.path(), "doc_id", size))
    leaves = materialize(doc_sizes.groupBy("path").agg(F.sum("size").alias("tokens")))
    plan = materialize(
        _allocate_leaf_budgets(leaves, recipe).withColumn(
            "epochs", expr("budget DIV tokens")
        )
    )

    missing = (col("budget") % col("tokens")).alias("missing")
    cutoffs = plan.select("path", "epochs", missing, lit(0).alias("cut_off")).filter(
        "missing > 0"
    )
    prefix_sum = F.sum("size").over(
        Window.partitionBy("path").orderBy("cut_off")
    ) - col("size")
    for prev_shift, next_shift in pairwise(_OPEN_BITS):
        cutoffs = materialize(
            lookup(doc_sizes, cutoffs, ["path"], "inner")
            .filter(shiftright(recipe.lot(), prev_shift) == col("cut_off"))
            .withColumn("cut_off", shiftright(recipe.lot(), next_shift))
            .groupBy(*cutoffs.columns)
            .agg(F.sum("size").alias("size"))
            .withColumn("missing", col("missing") - prefix_sum)
            .filter(col("missing").between(1, col("size")))
            .drop("size")
        )
    return materialize(plan.join(cutoffs.select("path", "cut_off"), "path", "left"))


def sample_mixture(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Return one row per sampled occurrence, with the full ``document``, ``path`` and ``epoch``.

    The result depends on the ids and the seed, not on partitioning. Within a leaf, rows with the
    same id (including null) have the same hash and are sampled together. Zero-token documents are
    sampled normally, unless their whole leaf has no tokens. If the corpus is too small for the
    target, every leaf contributes its maximum. Documents are never truncated, so a very long one
    may push its leaf over budget. Extra columns are preserved inside ``document`` regardless of
    name. Empty input produces empty output.
    """
    keyed_docs = docs.select(struct("*").alias("document"), recipe.path(), "doc_id")
    in_partial_epoch = coalesce(recipe.lot() <= col("cut_off"), lit(False))
    return (
        lookup(keyed_docs, plan_mixture(docs, recipe, token_count), ["path"], "inner")
        .withColumn("times", (col("epochs") + in_partial_epoch.cast("int")).cast("int"))
        .filter(col("times") > 0)
        .withColumn("epoch", explode(sequence(lit(0), col("times") - 1)))
        .select("document", "path", "epoch")
    )
