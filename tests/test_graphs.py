"""Test the hierarchy and connected components operators against naive Python implementations."""

import random
from collections import Counter

import pytest

from tallyboard.operators.components import connected_components
from tallyboard.operators.forest import find_roots, compute_subtree_totals
from tests.helpers import assert_rows, table


def tangle(num_nodes: int) -> dict:
    choice = random.Random(1).choice
    return {
        node: choice([*[None] * 5, -1, -2, *range(num_nodes)])
        for node in range(num_nodes)
    }


def build_cycles(*lengths: int) -> dict:
    """Build a parent map of cycles of the given lengths, each with a 20-node chain attached."""
    parents = {}
    for length in lengths:
        offset = 1000 * length
        parents |= {offset + n: offset + (n + 1) % length for n in range(length)}
        parents |= {offset + n: offset + n - 1 for n in range(length, length + 20)}
    return parents


FORESTS = {
    "deep chain": {0: None} | {node: node - 1 for node in range(1, 300)},
    "one parent of all": {0: -1} | dict.fromkeys(range(1, 300), 0),
    "loops": build_cycles(1, 2, 3, 4, 16, 17, 70),
    "tangle": tangle(300),
}

parametrize_forests = pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@parametrize_forests
def test_roots_and_depths(spark, small_tasks, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        if next_parent in parents:
            expected.append(
                (node, "in_loop" if next_parent == node else "below_loop", None, None)
            )
        else:
            outcome = "rooted" if next_parent is None else "orphaned"
            expected.append((node, outcome, path[-1], len(path) - 1))
    assert_rows(
        find_roots(table(spark, "id int, parent int", parents.items())), expected
    )


@parametrize_forests
def test_subtree_totals(spark, small_tasks, parents):
    weights = {node: node % 7 - 2 for node in parents}
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), weights[node]))
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes = table(spark, "id int, parent int, weight long", rows)
    assert_rows(compute_subtree_totals(nodes, ["weight"]), totals.items())


def test_connected_components(spark):
    randrange = random.Random(2).randrange
    path_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, node) for node in range(900, 1100)]
    random_edges = [(2000 + randrange(300), 2000 + randrange(300)) for _ in range(200)]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges[:20], (5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_rows(connected_components(table(spark, "a int, b int", edges)), expected)
