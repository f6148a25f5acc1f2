"""Compare graph algorithms with Python references on chains, stars, cycles and random graphs."""

import random
from collections import defaultdict

from feedlake.operators import graphs
from tests.support import create_df, collect_sorted_tuples


def test_connected_components(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 160)]
    random_edges = [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    edges = chain + star + random_edges + random_edges[:5]
    expected: list[set] = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [group for group in expected if group not in overlapping]
        expected.append(set(edge).union(*overlapping))

    components_df = graphs.connected_components(create_df(spark, "a int, b int", edges))
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_finds_nearest_origin_through_low_and_high_degree_hubs(spark):
    rng = random.Random(2)
    edges = {(rng.randrange(60), rng.randrange(40)) for _ in range(70)}
    edges |= {(node, 99) for node in range(50, 80)}
    origins = [3, 17, 200]
    expected, frontier = {}, {origin: origin for origin in origins}
    for n_hops in range(len(edges)):
        expected |= {node: (node, origin, n_hops) for node, origin in frontier.items()}
        candidates = [
            (frontier[a], b)
            for a, x in edges
            if a in frontier
            for b, y in edges
            if x == y
        ]
        frontier = {
            node: origin
            for origin, node in sorted(candidates)[::-1]
            if node not in expected
        }

    result_df = graphs.find_nearest_origins(
        create_df(spark, "node int, hub int", list(edges)),
        create_df(spark, "node int", [(origin,) for origin in origins]),
    )
    assert max(n_hops for _, _, n_hops in expected.values()) > 2
    assert collect_sorted_tuples(result_df, "node", "origin", "n_hops") == sorted(
        expected.values()
    )


def test_resolves_long_link_chains_and_detects_cycles(spark):
    links = {n: n + 1 for n in range(70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 102,
        104: 30,
    }

    def resolve_chain(start):
        current, n_hops = start, 0
        while current in links and n_hops <= len(links):
            current, n_hops = links[current], n_hops + 1
        return (None, None, True) if current in links else (current, n_hops, False)

    resolved_df = graphs.resolve_link_chains(
        create_df(spark, "name int, target int", list(links.items()))
    )
    assert collect_sorted_tuples(resolved_df) == [
        (name, target, *resolve_chain(name)) for name, target in links.items()
    ]
