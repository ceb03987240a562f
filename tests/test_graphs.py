"""Tests for hierarchy and connected component operators against naive Python implementations."""

import random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.exports import create_dataframe
from tillstar.operators.graphs import (
    connected_components,
    find_roots,
    compute_subtree_totals,
)


def generate_complex_graph():
    """Build a parent map with a long chain, a large star, cycles of several lengths with tails, and a random forest."""
    rng = random.Random(1)
    parents = {f"chain{n}": f"chain{n - 1}" for n in range(70)}
    parents |= {f"star{n}": "chain3" for n in range(150)}
    for length in (1, 2, 8, 13):
        parents |= {
            f"loop{length}-{n}": f"loop{length}-{(n + 1) % length}"
            for n in range(length)
        }
        parents |= {f"a{length}-{n}": f"a{length}-{n - 1}" for n in range(1, 20)}
        parents[f"a{length}-0"] = f"loop{length}-0"
    candidate_parents = [None, *(f"any{n}" for n in range(70))]
    return parents | {f"any{n}": rng.choice(candidate_parents) for n in range(60)}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


FORESTS = {
    "tangled": generate_complex_graph(),
    "only a loop": {"a": "b", "b": "c", "c": "a"},
    "only roots": {"a": None, "b": "unknown"},
}


@pytest.mark.parametrize("forest", FORESTS)
def test_roots_and_depths(shuffling, forest):
    parents, expected = FORESTS[forest], []
    for node, parent in parents.items():
        path = get_ancestor_path(parents, node)
        has_cycle = parents[path[-1]] in parents
        expected.append(
            (node, parent, *((None, None) if has_cycle else (path[-1], len(path) - 1)))
        )
    nodes_df = create_dataframe(
        shuffling, "id string, parent string", list(parents.items())
    )
    assert_same_rows(find_roots(nodes_df), expected)


@pytest.mark.parametrize("forest", FORESTS)
def test_subtree_totals_count_each_node_once(shuffling, forest):
    parents = FORESTS[forest]
    values = {node: i * 3 - 100 for i, node in enumerate(parents)}
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            totals[ancestor] += values[node]
    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    actual_df = compute_subtree_totals(
        create_dataframe(shuffling, "id string, parent string, n bigint", rows), ["n"]
    )
    assert_same_rows(
        actual_df, [(node, values[node], totals[node]) for node in parents]
    )


def test_component_id_is_minimum_node_id(shuffling):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 300)), (400, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_dataframe(shuffling, "a int, b int", edges)),
        expected,
    )
