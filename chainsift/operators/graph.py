"""Reachability and connected components over an edge table with the columns ``src`` and ``dst``.

Both algorithms iterate to convergence. Each iteration is checkpointed to scratch space, which
truncates lineage and limits recomputation after executor loss to part of one iteration. High-degree
vertices only go through ``min`` aggregates and splittable joins; adjacency lists are never built.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chainsift.operators.keyed import lookup
from chainsift.operators.unions import union_all
from chainsift.sources.folders import IterationCheckpointer, materialize

# Number of BFS levels between pruning edges into visited vertices, so that the small frontiers
# late in the search don't scan the whole graph at every level.
_PRUNE_INTERVAL = 4

# Payment graphs are shallow apart from long chains. From this depth, traverse those with shortcuts.
_SHORTCUT_AFTER_HOPS = 3 * _PRUNE_INTERVAL

_MAX_HOPS = 2**31 - 1


def _with_shortcuts(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Shortcut edges by pointer jumping over unvisited vertices with in-degree 1.

    Each call halves the steps along a chain without changing distances or increasing the edge
    count. Edges that can't be on a shortest path are dropped.
    """
    in_edges = edges.toDF("earlier", "src", "lead").unionByName(
        visited.select(col("vertex").alias("src")), allowMissingColumns=True
    )
    single_in_edge = when(count("*") == 1, F.min(struct("earlier", "lead"))).alias(
        "way"
    )
    return (
        lookup(edges, in_edges.groupBy("src").agg(single_in_edge), ["src"], "inner")
        .groupBy(coalesce("way.earlier", "src").alias("src"), "vertex")
        .agg(F.min(col("length") + zeroifnull("way.lead")).alias("length"))
        .filter((col("src") != col("vertex")) & (col("length") <= _MAX_HOPS))
    )


def _search_with_shortcuts(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run Bellman-Ford with shortcuts, returning ``frontier`` and all vertices it can reach."""
    edges = edges.select("src", "vertex", lit(1).cast("bigint").alias("length"))
    distances = frontier.withColumn("improved", lit(True))
    edge_checkpointer = IterationCheckpointer()
    distance_checkpointer = IterationCheckpointer()
    while not distances.filter("improved").isEmpty():
        edges = edge_checkpointer.advance(_with_shortcuts(edges, distances))
        improved = distances.filter("improved").withColumnRenamed("vertex", "src")
        candidates = lookup(edges, improved, ["src"], "inner").select(
            "vertex", (col("hops") + col("length")).alias("hops"), "source", "improved"
        )
        distances = distance_checkpointer.advance(
            candidates.unionByName(distances.withColumn("improved", lit(False)))
            .groupBy("vertex")
            .agg(F.min(struct("hops", "source", "improved")).alias("least"))
            .select("vertex", "least.*")
        )
    return distances.select("vertex", "source", col("hops").cast("int"))


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source BFS along directed edges from ``sources`` (column ``vertex``).

    Returns every reachable ``vertex`` with its minimum number of ``hops`` and the smallest
    ``source`` at that distance.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(
        edges.select("src", col("dst").alias("vertex")).distinct()
    )
    frontier = materialize(
        sources.select("vertex", col("vertex").alias("source")).distinct()
    )
    levels, unpruned_levels = [], []
    for hops in range(_SHORTCUT_AFTER_HOPS):
        levels.append(frontier.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return union_all(levels)
        unpruned_levels.append(frontier.select("vertex"))
        visited = union_all(unpruned_levels)
        neighbours = lookup(
            edges, frontier.withColumnRenamed("vertex", "src"), ["src"], "inner"
        )
        candidates = neighbours.groupBy("vertex").agg(F.min("source").alias("source"))
        frontier = materialize(lookup(candidates, visited, ["vertex"], "left_anti"))
        if len(unpruned_levels) == _PRUNE_INTERVAL:
            edges = checkpointer.advance(
                lookup(edges, visited, ["vertex"], "left_anti")
            )
            unpruned_levels = []
    remaining = _search_with_shortcuts(
        edges, frontier.withColumn("hops", lit(_SHORTCUT_AFTER_HOPS))
    )
    return union_all([*levels, remaining])


def _relabel(edges: DataFrame, end: str, leaders: DataFrame) -> DataFrame:
    joined = lookup(edges, leaders.withColumnRenamed("vertex", end), [end], "inner")
    return joined.drop(end).withColumnRenamed("leader", end)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``vertex`` to the lowest-hash ``leader`` among itself and its neighbours."""
    priorities = [
        struct(xxhash64(end, lit(seed)).alias("lot"), col(end).alias("id"))
        for end in ("src", "dst")
    ]
    return (
        edges.withColumn("drawn", least(*priorities))
        .withColumn("vertex", explode(array("src", "dst")))
        .groupBy("vertex")
        .agg(F.min("drawn")["id"].alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` that has an edge to another vertex with its ``component``.

    A component's ID is the ID of one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every vertex merges into
    its leader. Each new hash seed removes a constant fraction of the vertices, so even long chains
    take a logarithmic number of iterations. Each seed is used twice, because a high-degree vertex
    takes the minimum hash of its neighbours in the first round and absorbs them all in the second.
    """
    checkpointer = IterationCheckpointer()
    contractions = []
    edges = checkpointer.advance(_simplify_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions) // 2))
        contractions.append(leaders)
        relabelled = _relabel(_relabel(edges, "src", leaders), "dst", leaders)
        edges = checkpointer.advance(_simplify_edges(relabelled))

    components = edges.toDF("vertex", "component")
    for leaders in reversed(contractions):
        merged = lookup(
            leaders, components.withColumnRenamed("vertex", "leader"), ["leader"]
        )
        components = merged.select(
            "vertex", coalesce("component", "leader").alias("component")
        )
    return materialize(components)
