"""Test connected components and shortest paths against a reference breadth-first search."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support.compare import assert_rows, to_multiset
from tierworks.operators.graph import resolve_identities, shortest_paths


def bfs_distances(start, adjacency):
    distances, frontier = {}, {start}
    while (
        frontier := {
            neighbor for node in frontier for neighbor in adjacency.get(node, ())
        }
        - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, max(distances.values(), default=0) + 1)
    return distances


def expected_components(edges):
    adjacency = defaultdict(set)
    for member, identifier in edges:
        adjacency[member] |= {member} | {
            other
            for other, other_identifier in edges
            if identifier is not None and other_identifier == identifier
        }
    components = {member: bfs_distances(member, adjacency) for member in adjacency}
    return Counter(
        (member, min(component), len(component))
        for member, component in components.items()
    )


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_identities_resolve_transitively_across_long_chains(
    frame, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = random.Random(3)
    chain = rng.sample(range(-20, 200), 60)
    edges = [
        (member, f"link {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [
        (2**62 + rng.randrange(40), rng.choice([None, *"abcdefghijklmnopqrst"]))
        for _ in range(45)
    ]
    edges_df = frame("account long, number string", *edges, *edges[::7], (None, "a"))
    assert to_multiset(
        resolve_identities(edges_df, "account", "number")
    ) == expected_components(edges)


def test_hot_identifier_is_not_expanded_into_pairs(spark):
    edges_df = spark.range(5, 200_005).selectExpr("id", "'shared' AS number")
    components_df = resolve_identities(edges_df, "id", "number")
    assert_rows(
        components_df.groupBy("group_id", "group_size").count(), (5, 200_000, 200_000)
    )


def test_resolve_identities_handles_empty_input(frame):
    assert resolve_identities(
        frame("account long, number string"), "account", "number"
    ).isEmpty()


def test_shortest_paths_match_bfs_and_include_cycles(frame):
    edges = [
        *zip("abcdefghij", "bcdefghijk"),
        ("c", "f"),
        ("k", "h"),
        ("x", "x"),
        ("a", "b"),
    ]
    adjacency = {
        start: {dst for src, dst in edges if src == start} for start, _ in edges
    }
    paths_df = shortest_paths(
        frame("upstream string, downstream string", *edges, ("a", None), (None, "a"))
    )
    assert to_multiset(paths_df) == Counter(
        (start, *entry)
        for start in adjacency
        for entry in bfs_distances(start, adjacency).items()
    )
