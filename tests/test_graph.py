import random
from collections import defaultdict

import pytest

from firmario.operators.frames import literal_frame
from firmario.operators.graph import distances
from firmario.operators.graph.components import connected_components, relabel_components
from firmario.operators.graph.cycles import strong_components
from firmario.operators.graph.distances import nearest_sources, root_distances
from firmario.operators.graph.influence import page_rank
from tests.comparison import assert_same_rows


def chain(start, length):
    return [(node, node + 1) for node in range(start, start + length)]


def generate_edges():
    """Generate random edges, a long chain, a long cycle with no incoming edges, linked cycles and a hub."""
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    edges += chain(100, 150) + [(120, 240)] + chain(300, 90) + [(390, 300), (350, 400)]
    edges += [
        (499, 500),
        (500, 501),
        (501, 500),
        (501, 502),
        (502, 503),
        (503, 504),
        (504, 503),
    ]
    edges += [(600, leaf) for leaf in range(601, 700)]
    return sorted({edge for edge in edges if edge[0] != edge[1]})


def make_edges_df(spark, edges):
    return literal_frame(spark, edges, "src BIGINT, dst BIGINT")


def reference_distances(edges, sources=()):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    path_lengths = {}
    for source in sources or {node for edge in edges for node in edge}:
        path_lengths[source], queue = {source: 0}, [source]
        for node in queue:
            for successor in successors[node] - path_lengths[source].keys():
                path_lengths[source][successor] = path_lengths[source][node] + 1
                queue.append(successor)
    return path_lengths


@pytest.fixture
def passes(monkeypatch):
    calls, original_extend = [], distances._extend
    monkeypatch.setattr(
        distances, "_extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    return calls


def test_connected_components_merge_across_chunks(spark, as_if_large):
    edges = generate_edges()
    random.Random(6).shuffle(edges)
    reachable = reference_distances(edges + [edge[::-1] for edge in edges])
    actual_df = relabel_components(
        connected_components(make_edges_df(spark, edges), edges_per_chunk=60)
    )
    assert_same_rows(
        actual_df,
        [(node, min(members), len(members)) for node, members in reachable.items()],
    )


def test_strong_components_group_mutually_reachable_nodes(spark):
    reachable = reference_distances(generate_edges())
    components = {
        node: [dst for dst in targets if node in reachable[dst]]
        for node, targets in reachable.items()
    }
    actual_df = relabel_components(
        strong_components(make_edges_df(spark, generate_edges()))
    ).filter("size > 1")
    assert_same_rows(
        actual_df,
        [
            (node, min(scc), len(scc))
            for node, scc in components.items()
            if len(scc) > 1
        ],
    )


def test_strong_components_finds_cycles_through_hub_with_salted_joins(
    spark, as_if_large
):
    edges = [(0, spoke) for spoke in range(1, 40)] + [
        (spoke, 0) for spoke in range(1, 30)
    ]
    actual_df = relabel_components(
        strong_components(make_edges_df(spark, edges))
    ).filter("size > 1")
    assert_same_rows(actual_df, [(node, 0, 30) for node in range(30)])


def test_root_distances_are_shortest_paths(spark, as_if_large):
    edges = generate_edges()
    path_lengths = reference_distances(generate_edges())
    roots = {src for src, _ in edges} - {dst for _, dst in edges}
    expected = [
        (node, root, depth)
        for root in roots
        for node, depth in path_lengths[root].items()
        if depth
    ]
    assert_same_rows(root_distances(make_edges_df(spark, edges)), expected)


def test_nearest_sources_breaks_ties_by_smallest_id(spark, as_if_large):
    groups = {
        0: [1, 2],
        1: [2, 3],
        2: [3, 4],
        3: [4, 5],
        4: [3, *range(10, 40)],
        5: [50, 51],
    }
    memberships_df = literal_frame(
        spark,
        [(n, g) for g, nodes in groups.items() for n in nodes],
        "node INT, group INT",
    )
    actual_df = nearest_sources(
        memberships_df, literal_frame(spark, [(1,), (5,), (9,)], "node INT")
    )
    expected = [(1, 0, 1), (5, 0, 5), (9, 0, 9), (2, 1, 1), (4, 1, 5), (3, 2, 1)]
    assert_same_rows(actual_df, expected + [(node, 3, 1) for node in range(10, 40)])


def test_root_distances_converges_quickly_on_deep_co_ownership_graph(spark, passes):
    edges = [(node - offset, node) for node in range(2, 2000) for offset in (1, 2)] + [
        (1500, 700)
    ]
    path_lengths = reference_distances(edges, [0, 1])
    expected = [
        (node, root, depth)
        for root in path_lengths
        for node, depth in path_lengths[root].items()
        if depth
    ]
    assert_same_rows(root_distances(make_edges_df(spark, edges)), expected)
    assert len(passes) < 10


def test_nearest_sources_converges_quickly_on_long_chains_in_oversized_component(
    spark, passes
):
    links = [(node + offset, node) for node in range(2000) for offset in (0, 1)]
    links += [(node, -1) for node in [1000, *range(3000, 9000)]]
    memberships_df = literal_frame(spark, links, "node INT, group INT")
    actual_df = nearest_sources(
        memberships_df,
        literal_frame(spark, [(0,), (1600,)], "node INT"),
        links_per_block=10_000,
    )
    expected = [
        (node, *min((node, 0), (abs(node - 1600), 1600))) for node in range(2001)
    ]
    assert_same_rows(
        actual_df, expected + [(node, 601, 1600) for node in range(3000, 9000)]
    )
    assert len(passes) < 10


def test_page_rank_matches_reference_power_iteration(spark, as_if_large):
    edges = generate_edges()
    scores = dict.fromkeys({node for edge in edges for node in edge}, 1.0)
    targets = {
        node: [dst for src, dst in edges if src == node] or list(scores)
        for node in scores
    }
    for _ in range(6):
        contributions = dict.fromkeys(scores, 0.0)
        for node, score in scores.items():
            for target in targets[node]:
                contributions[target] += score / len(targets[node])
        scores = {node: 0.15 + 0.85 * total for node, total in contributions.items()}
    assert_same_rows(
        page_rank(make_edges_df(spark, edges), iterations=6), scores.items()
    )


@pytest.mark.parametrize(
    "algorithm", [connected_components, strong_components, root_distances, page_rank]
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_edges_df(spark, [])).isEmpty()
