"""Tests for the graph operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, deque
from random import Random

import numpy as np
import pytest

from cagewatch.operators.components import connected_components
from cagewatch.operators.distances import find_nearest_seeds
from cagewatch.operators.pagerank import page_rank
from cagewatch.operators.pointers import resolve_pointers
from cagewatch.operators.skew import HOT_KEY_ROWS_SETTING
from cagewatch.plans.tickets import ticket_flow_rank
from tests.builders import configured, version
from tests.comparison import rows_of


def _make_edges(chain_length: int) -> list[tuple[int, int]]:
    """Build a graph with a shuffled chain, a hub, a self-loop, a duplicate edge and random edges."""
    rng = Random(5)
    chain = rng.sample(range(1_000, 2_000), chain_length)
    return [
        *itertools.pairwise(chain),
        *[(-(2**63), spoke) for spoke in range(100, 130)],
        *[(rng.randrange(40), rng.randrange(40)) for _ in range(30)],
        *[(500, 500), (600, 601), (601, 600)],
    ]


def _reference_distances(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in {
            endpoint for edge in edges if node in edge for endpoint in edge
        } - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def _reference_pagerank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
        )
    )


@pytest.mark.parametrize("block_edges", [16, 10_000])
def test_connected_components_are_independent_of_block_size(
    spark, any_key_size, block_edges
):
    edges = _make_edges(chain_length=150)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_edges)}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, ["a", "b"]), block_batches=1
        )
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {endpoint for edge in edges for endpoint in edge}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(_reference_distances(edges, component))


def test_finds_nearest_seed_and_breaks_ties_by_lowest_id(spark, any_key_size):
    edges = _make_edges(chain_length=11)
    seeds = [edges[0][0], 3, 3, 17, 120, 110, 7_777]
    expected = {}
    for seed in seeds:
        for node, hops in _reference_distances(edges, seed).items():
            expected[node] = min(expected.get(node, (hops, seed)), (hops, seed))
    actual_df = find_nearest_seeds(
        spark.createDataFrame(edges, ["a", "b"]),
        spark.createDataFrame(zip(seeds), ["node"]),
    )
    assert rows_of(actual_df) == Counter(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_pointers_resolve_to_root_or_min_node_in_cycle(spark, any_key_size):
    rng = Random(7)
    pointers = {node: rng.randrange(60) for node in range(50)}
    pointers |= {node: node + 1 for node in range(100, 170)}
    pointers |= {node: node + 1 for node in range(200, 223)} | {
        223: 211,
        300: 301,
        301: 300,
    }
    pointers = {node: target for node, target in pointers.items() if node != target}
    expected = Counter()
    for node in pointers:
        path = [node]
        while path[-1] in pointers and pointers[path[-1]] not in path:
            path.append(pointers[path[-1]])
        has_cycle = path[-1] in pointers
        root = min(path[path.index(pointers[path[-1]]) :]) if has_cycle else path[-1]
        expected[node, root, path.index(root), has_cycle] = 1
    df = spark.createDataFrame(pointers.items(), ["node", "target"])
    assert rows_of(resolve_pointers(df)) == expected


def test_page_rank_converges_with_closed_cycles(spark):
    hub_edges = [(1, spoke, spoke) for spoke in range(10, 30)]
    edges = [*hub_edges, (10, 1, 1), (11, 2, 3), (2, 3, 1), (3, 2, 1), (4, 5, 2)]
    with configured(spark, {HOT_KEY_ROWS_SETTING: "7"}):
        ranks_df = page_rank(
            spark.createDataFrame(edges, ["source", "target", "weight"])
        )
    scores = dict(ranks_df.select("node", "score").collect())
    assert scores == pytest.approx(_reference_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
