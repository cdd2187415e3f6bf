import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallyward.operators.graph import find_connected_components, resolve_chains
from tallyward.schema import MAPPING_SCHEMA
from tallyward.sources.tables import create_local_table
from tests.helpers import collect_row_counts


def generate_graph_edges():
    """Generate a long shuffled chain with a high-degree node, cycles of several lengths and random edges."""
    rng = random.Random(5)
    chain = [str(number) for number in rng.sample(range(1000), 150)]
    edges = [
        *pairwise(chain),
        *((f"spoke{number}", chain[100]) for number in range(300)),
    ]
    for length in (2, 3, 8):
        edges += [
            (f"r{length}-{n}", f"r{length}-{(n + 1) % length}") for n in range(length)
        ]
    edges += [
        (f"n{a}", f"n{b}") for a, b in (rng.sample(range(200), 2) for _ in range(150))
    ]
    return [*edges, ("tail", "r8-3"), *edges[:5]]


@pytest.fixture(params=["broadcast", "salted"])
def links(request, spark):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")
    return create_local_table(spark, generate_graph_edges(), MAPPING_SCHEMA)


def test_resolve_chains_matches_sequential_traversal(links):
    adjacency = defaultdict(set)
    for source, target in generate_graph_edges():
        adjacency[source].add(target)

    def traverse(node):
        for hops in range(len(adjacency) + 1):
            successors = adjacency.get(node, ())
            if len(successors) != 1:
                return node, hops, "conflict" if successors else "resolved"
            (node,) = successors
        return None, None, "cycle"

    expected = Counter((node, *traverse(node)) for node in adjacency)
    assert {outcome for *_, outcome in expected} == {"resolved", "conflict", "cycle"}
    assert collect_row_counts(resolve_chains(links)) == expected


def test_connected_components_match_brute_force(links):
    components = {}
    for left, right in generate_graph_edges():
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    assert collect_row_counts(find_connected_components(links)) == Counter(
        (node, min(ids)) for node, ids in components.items()
    )
