"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then bucketed
so that any two within the search radius share a bucket. Each bucket is split into bounded shards,
each shard is indexed as a BK-tree, and the shards of a bucket query one another's trees. In hot
buckets, members of a large near-duplicate group stop searching once they are connected.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.functions.names import make_unique_column_name
from cagewatch.llm.arrays import (
    iter_bounded_slices,
    flatten_list_array,
    build_list_array,
)
from cagewatch.llm.bk_tree import build_trees, search_trees
from cagewatch.llm.texts import document_key, map_texts
from cagewatch.operators.components import connected_components, merge_roots
from cagewatch.operators.key_filter import flag_possible_matches
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import salted_join, get_shuffle_partitions
from cagewatch.workspace import scratch_table

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15
_NODES_PER_BATCH = 2**17
# Each pass over a hot bucket multiplies the total number of trees searched by this factor.
_SEARCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class TreeLayout:
    """Partitioning settings for the search. They affect performance only, not the result.

    Each tree holds up to roughly ``tree_nodes`` nodes. The trees are broadcast if they total at
    most ``broadcast_nodes`` nodes; otherwise they are joined to the queries without a broadcast
    hint. A bucket with more than ``ring_shards`` shards is treated as a hot bucket.
    """

    tree_nodes: int = 1024
    broadcast_nodes: int = 250_000
    ring_shards: int = 8


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed bigint.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_words) for t in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    component id is the minimum ``doc_id`` in the component, and is null only if all its ids are.
    Null and empty texts are matched like any others. Duplicate rows are preserved.
    """
    return _with_group_representatives(
        docs, shingle_words, max_distance, layout
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties on both id and text are broken
    arbitrarily. Only rows that are candidates for removal are shuffled.
    """
    key_col = make_unique_column_name(docs, "key")
    flag_col = make_unique_column_name(docs, "may_go")
    duplicate_keys = scratch_table(
        _with_group_representatives(docs, shingle_words, max_distance, layout)
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("count > 1 OR NOT leads")
    )
    flagged = flag_possible_matches(
        docs, duplicate_keys.select("key.doc_id"), ["doc_id"], flag_col
    )
    # Cast to the exact type of the stored keys so the ranking and the join share one shuffle.
    doc_key = document_key().cast(duplicate_keys.schema["key"].dataType)
    deduplicated = first_per_key(
        flagged.filter(flag_col).withColumn(key_col, doc_key), [key_col], [key_col]
    )
    representatives = deduplicated.join(
        duplicate_keys.filter("NOT leads").select("key").toDF(key_col),
        key_col,
        "left_anti",
    )
    return (
        flagged.filter(f"NOT {flag_col}")
        .union(representatives.drop(key_col))
        .drop(flag_col)
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values within ``max_distance`` bits.

    The edges yield the same connected components as the full set of matching pairs. Each task
    reduces its matches to a spanning forest, so it never emits all pairs of a dense near-duplicate
    group. ``distinct_fingerprints`` is read more than once.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    count = distinct_fingerprints.count()
    masks = build_bucket_masks(count, max_distance, layout.tree_nodes)
    forest = scratch_table(
        _build_shard_trees(distinct_fingerprints, masks, layout.tree_nodes)
    )
    is_hot_bucket = F.col("shards") > layout.ring_shards
    should_broadcast = count * len(masks) <= layout.broadcast_nodes
    edges = _searched(
        _build_ring_tiles(forest.filter(~is_hot_bucket), should_broadcast), max_distance
    )
    hot_bucket_trees = forest.filter(is_hot_bucket)
    if hot_bucket_trees.isEmpty():
        return edges
    return edges.union(
        _find_hot_bucket_edges(hot_bucket_trees, max_distance, layout.tree_nodes)
    )


def build_bucket_masks(count: int, max_distance: int, bucket_size: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    The 64 bits are assigned round-robin to groups, of which at most ``max_distance`` can differ;
    each mask omits one combination of that many groups. There are just enough groups for ``count``
    uniformly distributed fingerprints to give buckets of ``bucket_size``, which keeps the search
    from growing quadratically with the corpus.
    """
    required_bits = min(math.log2(max(count / bucket_size, 1)), 32)
    num_groups = min(
        max(math.ceil(64 * max_distance / (64 - required_bits)), max_distance + 1), 64
    )
    group_masks = [
        sum(1 << bit for bit in range(group, 64, num_groups))
        for group in range(num_groups)
    ]
    masks = [
        sum(subset)
        for subset in itertools.combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, layout: TreeLayout
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``leader``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = scratch_table(docs.select(document_key().alias("key"), fingerprint))
    distinct_fingerprints = scratch_table(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("leader"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, layout)
    )
    members = scratch_table(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_key = F.min("leader").alias("leader")
    component_min_keys = members.groupBy("component").agg(min_key)
    assigned = salted_join(
        members.drop("leader"),
        component_min_keys,
        ["component"],
        spread_by=["fingerprint"],
    )
    representatives = (
        distinct_fingerprints.unionByName(assigned.drop("component"))
        .groupBy("fingerprint")
        .agg(min_key)
    )
    return salted_join(
        fingerprints, scratch_table(representatives), ["fingerprint"], spread_by=["key"]
    )


def _build_shard_trees(
    distinct_fingerprints: DataFrame, masks: list[int], tree_nodes: int
) -> DataFrame:
    """Build one BK-tree per row: ``bucket``, ``shards``, ``shard``, ``nodes`` and ``slots``."""
    buckets = F.transform(
        F.lit(masks).cast("array<bigint>"),
        lambda mask: F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)),
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(buckets).alias("bucket")
    )
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tree_nodes).alias("shards"))
        .filter("shards > 1")
    )

    @F.arrow_udf("array<int>")
    def build_tree_slots(shards: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(
            shards.value_lengths().to_numpy(), _NODES_PER_BATCH
        )
        slots = [build_trees(*flatten_list_array(shards[chunk])) for chunk in chunks]
        return build_list_array(np.concatenate(slots), flatten_list_array(shards)[1])

    return (
        salted_join(
            entries,
            scratch_table(oversized_buckets),
            ["bucket"],
            "left",
            ["fingerprint"],
        )
        .fillna({"shards": 1})
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .filter("shards > 1 OR size(nodes) > 1")
        .withColumn("slots", build_tree_slots("nodes"))
    )


def _build_ring_tiles(forest: DataFrame, should_broadcast: bool) -> DataFrame:
    """Pair each shard, as ``queries``, with its own tree and the next half of its bucket's trees.

    Shard indices wrap around, so every pair of shards in a bucket is compared.
    """
    trees = forest.select("bucket", F.col("shard").alias("tree"), "nodes", "slots")
    target_trees_expr = (
        "transform(sequence(shard, shard + shards div 2), other -> other % shards)"
    )
    return (
        forest.selectExpr(
            "bucket", f"explode({target_trees_expr}) AS tree", "nodes AS queries"
        )
        .repartition(get_shuffle_partitions(forest.sparkSession), "bucket", "tree")
        .join(F.broadcast(trees) if should_broadcast else trees, ["bucket", "tree"])
    )


def _find_hot_bucket_edges(
    forest: DataFrame, radius: int, block_nodes: int
) -> DataFrame:
    """Find edges within hot buckets while avoiding pairwise comparison of large groups.

    All nodes search their bucket's first tree, and the largest resulting component becomes the
    bucket's core. Only nodes outside the core go on to search progressively more trees.
    Connectivity is preserved: for any matching pair, either both nodes end up in the core, or one
    of them searches every tree.
    """
    query_nodes = forest.select("bucket", "shards", F.explode("nodes").alias("node"))
    edges = core_roots = None
    tree_range = range(1)
    while not query_nodes.isEmpty():
        new_edges = scratch_table(
            _searched(
                _build_hot_bucket_tiles(query_nodes, forest, tree_range, block_nodes),
                radius,
            )
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        labels = scratch_table(connected_components(edges))
        labelled = scratch_table(query_nodes.join(labels, "node", "left"))
        if core_roots is None:
            sizes = labelled.groupBy("bucket", "component").agg(
                F.count("component").alias("size")
            )
            largest_component = F.max_by("component", "size").alias("node")
            core_roots = scratch_table(sizes.groupBy("bucket").agg(largest_component))
        core_components = core_roots.join(labels, "node").select("bucket", "component")
        non_core_nodes = salted_join(
            labelled, core_components, ["bucket", "component"], "left_anti", ["node"]
        )
        query_nodes = scratch_table(
            non_core_nodes.filter(F.col("shards") > tree_range.stop).drop("component")
        )
        tree_range = range(tree_range.stop, tree_range.stop * _SEARCH_GROWTH_FACTOR)
    return edges


def _build_hot_bucket_tiles(
    query_nodes: DataFrame, forest: DataFrame, tree_range: range, block_nodes: int
) -> DataFrame:
    """Batch nodes into ``queries`` and join each block to its bucket's trees in ``tree_range``."""
    block_counts = query_nodes.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_nodes).alias("blocks")
    )
    shard_ids = F.sequence(
        F.lit(tree_range.start), F.least("shards", F.lit(tree_range.stop)) - 1
    )
    query_blocks = (
        salted_join(query_nodes, block_counts, ["bucket"], spread_by=["node"])
        .groupBy(
            "bucket", "shards", F.pmod(F.xxhash64("node"), "blocks").alias("block")
        )
        .agg(F.sort_array(F.collect_list("node")).alias("queries"))
        .withColumn("shard", F.explode(shard_ids))
    )
    target_trees = (
        forest.filter(F.col("shard").between(tree_range.start, tree_range.stop - 1))
        .join(block_counts, "bucket")
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    )
    join_keys = ["bucket", "block", "shard"]
    return query_blocks.repartition(
        get_shuffle_partitions(forest.sparkSession), *join_keys
    ).join(target_trees.hint("merge"), join_keys)


def _searched(tiles: DataFrame, radius: int) -> DataFrame:
    """Search each row's tree (``nodes``, ``slots``) for its ``queries``; return spanning edges."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                batch["nodes"].value_lengths().to_numpy(), _NODES_PER_BATCH
            ):
                yield _find_spanning_edges(batch[chunk], radius)

    return tiles.select("nodes", "slots", "queries").mapInArrow(
        search, "a bigint, b bigint"
    )


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    nodes, offsets = flatten_list_array(batch["nodes"])
    slots, _ = flatten_list_array(batch["slots"])
    queries, query_offsets = flatten_list_array(batch["queries"])
    values, inverse = np.unique(np.concatenate([nodes, queries]), return_inverse=True)
    roots = np.arange(len(values))
    for query_idx, node_idx in search_trees(
        nodes, slots, offsets, queries, query_offsets, radius
    ):
        roots = merge_roots(roots, inverse[len(nodes) + query_idx], inverse[node_idx])
    non_root_idx = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"a": values[non_root_idx], "b": values[roots[non_root_idx]]}
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, n, None) for n in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(
            hashes, "<u8", min(num_shingles - offset, _SHINGLES_PER_BATCH)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
