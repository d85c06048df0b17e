"""Test graph operators against a reference breadth-first search."""

import random
from collections import Counter

import pytest

from loadmark.operators.graph import (
    transitive_closure,
    strongly_connected_components,
    node_depths,
    min_upstream_labels,
)
from tests.support import collect_row_multiset

rng = random.Random(5)
GRAPHS = {
    "none": [],
    "chain into a cycle": [(n, n + 1) for n in range(40)] + [(40, 30), (7, 7), (0, 1)],
    "dense": [(node, rng.randrange(150)) for node in range(150) for _ in range(4)],
}


def compute_distances(links, start):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            upstream for node, upstream in links if node in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_transitive_closure_returns_shortest_distances(frame, links):
    nodes = {node for node, _ in links}
    expected = Counter(
        (node, *path)
        for node in nodes
        for path in compute_distances(links, node).items()
    )
    assert (
        collect_row_multiset(transitive_closure(frame("node int, upstream int", links)))
        == expected
    )


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_min_label_propagates_through_unlabeled_nodes(frame, links):
    labels = {node: (node * 37 + 11) % 101 for node in range(0, 160, 8)}
    expected = Counter()
    for node in range(160):
        if reachable_labels := [
            labels[n] for n in (node, *compute_distances(links, node)) if n in labels
        ]:
            expected[node, min(reachable_labels)] += 1
    labels_df = frame("node int, label int", labels.items())
    assert (
        collect_row_multiset(
            min_upstream_labels(frame("node int, upstream int", links), labels_df)
        )
        == expected
    )


def test_mutually_reachable_nodes_share_component(frame):
    cycle_links = [(n, n + 1 if n % 3 < 2 else n - 2) for n in range(12)]
    links = [*cycle_links, (2, 3), (5, 20), (20, 6), (8, 9), (10, 7), (21, 21), (22, 0)]
    components = collect_row_multiset(
        strongly_connected_components(frame("node int, upstream int", links))
    )
    assert components == Counter((node, min(node // 3 * 3, 6)) for node in range(12))


def test_node_depth_is_longest_path_length(frame):
    links = [(n, n + 1) for n in range(20)]
    links += [(0, 20), (30, 18), (30, 19), (31, 5), (31, 32), (32, 0)]
    expected = {n: 20 - n for n in range(20)} | {30: 3, 31: 22, 32: 21}
    assert collect_row_multiset(
        node_depths(frame("node int, upstream int", links))
    ) == Counter(expected.items())
