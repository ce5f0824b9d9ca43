"""Batched construction and search of BK-trees over 64-bit fingerprints.

A tree is stored as parallel arrays of distinct fingerprints (root first) and slots. A node's slot
encodes the edge from its parent: ``parent_index * 65 + hamming_distance(node, parent)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cagewatch.llm.arrays import iter_bounded_slices, expand_ranges

_BITS = 64
_SLOTS_PER_NODE = _BITS + 1
# Queries are batched so that each batch visits at most this many nodes in the worst case.
_VISITS_PER_BATCH = 2**20


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert each tree's ``nodes`` in order and return their slots."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    slots = roots * _SLOTS_PER_NODE
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while pending.size:
        slots[pending] = parents * _SLOTS_PER_NODE + hamming_distance(
            nodes[pending], nodes[parents]
        )
        _, first_indices, inverse = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        inserted = pending[first_indices][inverse]
        has_collision = inserted != pending
        pending = pending[has_collision]
        parents = inserted[has_collision]
    return (slots - roots * _SLOTS_PER_NODE).astype(np.int32)


def search_trees(
    nodes: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    query_offsets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of matches within ``radius``. Each tree has its own queries.

    By the triangle inequality, only the edges d - radius through d + radius need to be followed
    from a node at distance d.
    """
    sizes = np.diff(offsets)
    edges = slots + np.repeat(offsets[:-1], sizes) * _SLOTS_PER_NODE
    children = np.argsort(edges)
    edges = edges[children]
    tree_indices = np.repeat(np.arange(len(sizes)), np.diff(query_offsets))
    for batch in iter_bounded_slices(sizes[tree_indices], _VISITS_PER_BATCH):
        query_indices = np.arange(batch.start, batch.stop)
        node_indices = offsets[tree_indices[batch]]
        while query_indices.size:
            distance = hamming_distance(queries[query_indices], nodes[node_indices])
            yield query_indices[distance <= radius], node_indices[distance <= radius]
            base_slots = node_indices * _SLOTS_PER_NODE
            starts = edges.searchsorted(base_slots + np.maximum(distance - radius, 1))
            stops = edges.searchsorted(
                base_slots + np.minimum(distance + radius, _BITS), "right"
            )
            frontier_indices, edge_indices = expand_ranges(
                starts, np.maximum(stops - starts, 0)
            )
            query_indices = query_indices[frontier_indices]
            node_indices = children[edge_indices]
