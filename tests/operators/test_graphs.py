"""Tests for the graph operators, using breadth-first search as a reference."""

import random
from collections import defaultdict

import pytest

from tallylake.operators.frames import create_local_df
from tallylake.operators.graphs import (
    find_roots,
    connected_components,
    distances_from,
    shortest_distances,
)
from tests.comparison import values


def compute_bfs_distances(edges: list[tuple], start: int) -> dict[int, int]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys() - {None}:
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    rng = random.Random(1)
    random_edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(70)]
    cycle_edges = [(100 + i, 100 + (i + 1) % 17) for i in range(17)]
    return [*random_edges, *random_edges[:5], *cycle_edges, (200, 200), (201, None)]


def test_shortest_distances_with_cycles_duplicate_edges_and_self_loops(spark, edges):
    expected = [
        (start, node, distance)
        for start in {source for source, _ in edges}
        for node, distance in compute_bfs_distances(edges, start).items()
        if node != start
    ]
    edges_df = create_local_df(spark, edges, "source int, target int")
    assert values(shortest_distances(edges_df)) == sorted(expected)


def test_single_source_distances_match_bfs(spark, edges):
    start = edges[0][0]
    expected = [
        (start, *entry)
        for entry in compute_bfs_distances(edges, start).items()
        if entry[1]
    ]
    edges_df = create_local_df(spark, edges, "source int, target int")
    assert values(distances_from(edges_df, start)) == sorted(expected)


def test_find_roots_with_long_chains_hubs_and_cycles(spark):
    chain = {node: node + 1 for node in range(70)}
    hub = {node: 35 for node in range(100, 400)}
    cyclic = {500: 500, 501: 502, 502: 503, 503: 501, 504: 501}
    pointers_df = create_local_df(
        spark, (chain | hub | cyclic).items(), "node int, target int"
    )

    assert values(find_roots(pointers_df)) == [
        *((node, 70, 70 - node) for node in chain),
        *((node, 70, 36) for node in hub),
        *((node, None, None) for node in cyclic),
    ]


def test_connected_components_of_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1060), 60)
    edge_list = [
        *zip(path, path[1:], strict=False),
        *((2500, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
        (3000, 3000),
    ]
    symmetric_edges = edge_list + [(b, a) for a, b in edge_list]
    component_ids = {
        node: min(compute_bfs_distances(symmetric_edges, node))
        for node, _ in symmetric_edges
    }

    components_df = connected_components(
        create_local_df(spark, edge_list, "a int, b int")
    )
    assert values(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
