"""Compare graph algorithms with brute-force implementations on adversarial topologies."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tillhouse.crosscheck import build_duckdb_sql
from tillhouse.lineage import jobs
from tillhouse.operators import graph
from tillhouse.operators.graph import paths
from tillhouse.operators.graph.passes import IterationStore


def random_edges(
    first_node: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(first_node)
    return [
        (first_node + rng.randrange(num_nodes), first_node + rng.randrange(num_nodes))
        for _ in range(num_edges)
    ]


CHAIN = [(node, node + 1) for node in range(140)]
LADDER = [(node, node + step) for node in range(200, 240) for step in (1, 2)]
LONG_CYCLE = [(300 + step, 300 + (step + 1) % 37) for step in range(37)] + [
    (305, 340),
    (341, 306),
]
CHAINED_CYCLES = [
    edge
    for n in range(400, 420, 2)
    for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
]
HUB = [(node, 500) for node in range(501, 520)] + [
    (500, node) for node in range(520, 540)
]
SELF_LOOP = [(600, 601), (601, 601), (601, 602)]
EDGES = sorted(
    {
        *CHAIN,
        *LADDER,
        *LONG_CYCLE,
        *CHAINED_CYCLES,
        *HUB,
        *SELF_LOOP,
        *random_edges(700, 50, 75),
    }
)


def make_edges_df(spark, edges):
    return make_df(spark, "src int, dst int", edges)


def shortest_path_lengths(edges) -> dict[int, dict[int, int]]:
    """Return the minimum hop count from each node to every reachable node, including 0 to itself."""
    children = defaultdict(list)
    for src, dst in edges:
        children[src].append(dst)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for child in children[node]:
                if child not in hops:
                    hops[child] = hops[node] + 1
                    queue.append(child)
        distances[start] = hops
    return distances


def reference_page_rank(edges) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


@pytest.fixture(params=["long shortcuts", "short shortcuts"])
def shortcut_budget(request, monkeypatch):
    if request.param == "short shortcuts":
        monkeypatch.setattr(paths, "SHORTCUTS_PER_EDGE", 1)
        monkeypatch.setattr(paths, "BYPASSES_PER_EDGE", 4)
        monkeypatch.setattr(paths, "PASSES_PER_TABLE", 3)


def test_all_pairs_hops(spark, shortcut_budget):
    expected = [
        (src, dst, hops)
        for src, reachable in shortest_path_lengths(EDGES).items()
        for dst, hops in reachable.items()
        if hops
    ]
    assert collect_sorted_rows(
        graph.all_pairs_hops(make_edges_df(spark, EDGES))
    ) == sort_rows(expected)


def test_nearest_origins(spark, shortcut_budget):
    seeds = [
        ("a", node) for node in (0, 100, 200, 201, 305, 320, 501, 502, 700, 999)
    ] + [("b", 0), ("b", 401)]
    nearest = {}
    distances = shortest_path_lengths(EDGES)
    for label, origin in seeds:
        for node, hops in distances.get(origin, {origin: 0}).items():
            nearest[label, node] = min(
                nearest.get((label, node), (hops, origin)), (hops, origin)
            )
    result_df = graph.nearest_origins(
        make_edges_df(spark, EDGES), make_df(spark, "label string, node int", seeds)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*key, *value) for key, value in nearest.items()
    )


def test_hub_traversal_avoids_cross_product_of_parents_and_children(spark):
    """Materializing shortcut edges across the hub would produce 400 million rows."""
    spokes_df = spark.range(2, 20_002)
    edges_df = spokes_df.selectExpr("0L AS src", "id AS dst").union(
        spokes_df.selectExpr("id", "1L")
    )
    edges_df = edges_df.union(spokes_df.selectExpr("1L", "-id"))
    result_df = graph.nearest_origins(
        edges_df, make_df(spark, "label string, node bigint", [("a", 0)])
    )
    assert collect_sorted_rows(result_df.groupBy("hops").count()) == [
        (0, 1),
        (1, 20_000),
        (2, 1),
        (3, 20_000),
    ]


def test_disconnected_hub_adds_no_iterations_and_only_new_nodes_are_stored(
    spark, monkeypatch
):
    chain_df = make_edges_df(spark, CHAIN[:40])
    stored_counts = []
    original_store = IterationStore.store

    def store_and_record_count(self, df, metric):
        df, count = original_store(self, df, metric)
        stored_counts.extend([count] if "label" in df.columns else [])
        return df, count

    monkeypatch.setattr(IterationStore, "store", store_and_record_count)
    hub_df = spark.range(1001, 3001).selectExpr(
        "stack(2, int(id), 1000, 1000, int(-id)) AS (src, dst)"
    )
    assert (
        graph.nearest_origins(
            chain_df.union(hub_df), make_df(spark, "label string, node int", [("a", 0)])
        ).count()
        == 41
    )
    assert stored_counts == [1, 2, 4, 8, 16, 9, 0]


def test_longest_paths(spark, shortcut_budget):
    rng = random.Random(8)
    weights = {
        node: rng.randint(-2, 9)
        for node in sorted({999, *(node for edge in EDGES for node in edge)})
    }
    parents, lengths = defaultdict(set), {}
    for src, dst in EDGES:
        parents[dst].add(src)
    while ready := [
        node
        for node in weights
        if node not in lengths and parents[node] <= lengths.keys()
    ]:
        for node in ready:
            lengths[node] = weights[node] + max(
                (lengths[parent] for parent in parents[node]), default=0
            )
    result_df = graph.longest_paths(
        make_df(spark, "node int, weight int", weights.items()),
        make_edges_df(spark, EDGES),
    )
    assert collect_sorted_rows(result_df) == sort_rows(lengths.items())


def test_connected_components(spark):
    distances = shortest_path_lengths(EDGES + [(dst, src) for src, dst in EDGES])
    expected = [
        (node, min(reachable), len(reachable)) for node, reachable in distances.items()
    ]
    assert collect_sorted_rows(
        graph.connected_components(make_edges_df(spark, EDGES))
    ) == sort_rows(expected)


def test_strong_components(spark):
    distances = shortest_path_lengths(EDGES)
    components = {
        node: [other for other in reachable if node in distances[other]]
        for node, reachable in distances.items()
    }
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert collect_sorted_rows(
        graph.strong_components(make_edges_df(spark, EDGES))
    ) == sort_rows(expected)


def test_finds_large_strongly_connected_component_without_enumerating_pairs(spark):
    """All spokes are mutually reachable through the hub, so the transitive closure has 400 million pairs."""
    edges_df = spark.range(1, 20_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)"
    )
    assert collect_sorted_rows(
        graph.strong_components(edges_df).groupBy("group_id", "group_size").count()
    ) == [(0, 20_001, 20_001)]


@pytest.mark.parametrize("edges", [EDGES, HUB], ids=["with cycles", "shallow"])
def test_page_rank(spark, edges):
    assert_same_rows(
        collect_sorted_rows(graph.page_rank(make_edges_df(spark, edges))),
        sort_rows(reference_page_rank(edges).items()),
    )


def test_table_importance_matches_page_rank_on_reversed_lineage(spark, untidy_dir):
    edges = collect_sorted_rows(
        run_duckdb_sql(untidy_dir, build_duckdb_sql("observed_edges"))
    )
    reader_counts = Counter(src for src, _ in edges)
    ranks = reference_page_rank([(dst, src) for src, dst in edges])
    expected = sort_rows(
        (name, reader_counts[name], rank) for name, rank in ranks.items()
    )
    assert_same_rows(
        collect_sorted_rows(jobs.table_importance(spark, untidy_dir)), expected
    )
