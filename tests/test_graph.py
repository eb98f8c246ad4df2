import random
from itertools import count, pairwise

import pytest

from chainsift.operators import graph
from chainsift.operators.graph import connected_components, nearest_sources
from chainsift.sources.folders import materialize
from tests.support import collect_sorted_tuples


def run_reference_bfs(edges, sources) -> list[tuple]:
    visited, frontier = {}, {source: source for source in sources}
    for hops in count():
        if not frontier:
            return sorted((vertex, *label) for vertex, label in visited.items())
        visited |= {vertex: (hops, source) for vertex, source in frontier.items()}
        candidates = [(dst, frontier[src]) for src, dst in edges if src in frontier]
        frontier = {
            dst: source
            for dst, source in sorted(candidates)[::-1]
            if dst not in visited
        }


def run_spark_bfs(spark, edges, sources) -> list[tuple]:
    reachable_df = nearest_sources(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame(zip(sources), "vertex long"),
    )
    return collect_sorted_tuples(reachable_df.select("vertex", "hops", "source"))


def collect_components(spark, edges) -> set[frozenset]:
    components = {}
    edges_df = spark.createDataFrame(edges, ["src", "dst"])
    for vertex, component_id in connected_components(edges_df).collect():
        components.setdefault(component_id, set()).add(vertex)
    return set(map(frozenset, components.values()))


@pytest.fixture
def written(monkeypatch) -> list:
    """Record the tables the graph algorithms materialize, as a proxy for iteration count."""
    tables = []

    def materialize_spy(df):
        tables.append(materialize(df))
        return tables[-1]

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return tables


def test_bfs_handles_hubs_cycles_and_duplicates(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(400)]
    edges += [(7, rng.randrange(300)) for _ in range(200)]
    sources = [250, 30, 30, 90, 999]
    assert run_spark_bfs(spark, edges, sources) == run_reference_bfs(edges, sources)


def test_bfs_traverses_long_paths_in_few_iterations(spark, written):
    # Two long converging paths (the longer has fewer junctions), a tie and an unreachable cycle.
    edges = [
        *pairwise(range(500)),
        *pairwise(range(1_000, 1_300)),
        (1_299, 450),
        (499, 40),
    ]
    edges += [(1_050, 1_052), (1_100, 2_000), (2_000, 1_102), (1_200, 1_150)]
    edges += [
        (30, 3_000),
        (1_030, 3_000),
        *pairwise([4_000, 4_001, 4_002, 4_000]),
        (4_000, 200),
    ]
    assert run_spark_bfs(spark, edges, [0, 1_000]) == run_reference_bfs(
        edges, [0, 1_000]
    )
    assert len(written) < 50


def test_connected_components_match_reference(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(0, leaf) for leaf in range(300, 380)] + [(500, 500)]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    reachable = [
        run_reference_bfs(undirected_edges, [src]) for src, dst in edges if src != dst
    ]
    assert collect_components(spark, edges) == {
        frozenset(row[0] for row in rows) for rows in reachable
    }


def test_sorted_path_graph_contracts_in_few_iterations(spark, written):
    assert collect_components(spark, list(pairwise(range(600)))) == {
        frozenset(range(600))
    }
    assert len(written) < 30
