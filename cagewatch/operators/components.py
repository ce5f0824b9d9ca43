"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.skew import salted_join
from cagewatch.workspace import scratch_table

# Arrow batches per contraction block: one million edges at Spark's default batch size.
BLOCK_BATCHES = 100


def connected_components(
    edges: DataFrame, block_batches: int = BLOCK_BATCHES
) -> DataFrame:
    """Label every ``node`` of the undirected bigint edges (``a``, ``b``) with its ``component``.

    Each iteration contracts bounded blocks of edges to one root per local component. Edges between
    roots that share a node form the next, smaller graph. Roots are chosen by hash priorities that
    are reseeded each time, so every iteration eliminates a constant fraction of the nodes, even in
    a path graph, and reduces a high-degree node to one edge per block. The label is an arbitrary
    node of the component.
    """
    levels = []
    for iteration in itertools.count():
        memberships = _contract_blocks(edges, iteration, block_batches)
        level = scratch_table(
            memberships.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        first_root = F.col("roots")[0]
        levels.append(level.select("node", first_root.alias("component")))
        boundary_nodes = level.filter(F.size("roots") > 1)
        if boundary_nodes.isEmpty():
            break
        root_edges = boundary_nodes.select(
            first_root.alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.filter(F.col("a") != F.col("b")).distinct()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("top")
        )
        labels = salted_join(
            level, parent_labels, ["component"], "left", spread_by=["node"]
        ).select("node", F.coalesce("top", "component").alias("component"))
    return labels


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find ``roots`` and return each node's lowest connected index."""
    left, right = roots[left], roots[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _contract_blocks(edges: DataFrame, seed: int, block_batches: int) -> DataFrame:
    """Map each ``node`` in a block to ``root``, the lowest-priority node in its local component."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(itertools.islice(batches, block_batches)):
            a, b, priority_a, priority_b = map(
                np.asarray, pa.Table.from_batches(block).columns
            )
            nodes, first_idx, inverse = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            priority_order = np.argsort(
                np.r_[priority_a, priority_b][first_idx], kind="stable"
            )
            nodes = nodes[priority_order]
            left, right = np.split(np.argsort(priority_order)[inverse], 2)
            roots = merge_roots(np.arange(len(nodes)), left, right)
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    prioritized_edges = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"priority_{endpoint}")
            for endpoint in "ab"
        ],
    )
    owner = F.when(F.col("priority_a") > F.col("priority_b"), F.col("a")).otherwise(
        F.col("b")
    )
    # Rebalance to split skewed partitions; sort so blocks are deterministic across task retries.
    return (
        prioritized_edges.withColumn("owner", owner)
        .hint("rebalance", "owner")
        .sortWithinPartitions("owner", "a", "b")
        .drop("owner")
        .mapInArrow(contract, "node bigint, root bigint")
    )
