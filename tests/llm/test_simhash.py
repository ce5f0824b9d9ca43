"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute force."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import numpy as np
import pytest
import xxhash

from cagewatch.llm import bk_tree, simhash as simhash_module
from cagewatch.llm.queries import near_duplicate_documents
from cagewatch.llm.simhash import (
    TreeLayout,
    build_bucket_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)
from cagewatch.operators.components import connected_components
from cagewatch.sources.tables import inline_table
from tests.builders import LARGE_SCALE_CONFIG, configured
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows


def _reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def _clustered_fingerprints(count: int) -> list[int]:
    """Generate chains and dense clusters by flipping one to six bits of earlier fingerprints."""
    rng = Random(5)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def test_fingerprints_match_reference(spark):
    texts = [text for _, text in edge_case_rows()]
    texts += ["one", "A b\x0bC\x0cd", "a b c d e", "É é\xa0x\x1cy z", "a a a a a a b"]
    actual = documents(spark, enumerate(texts)).select(simhash("text")).collect()
    assert [value % 2**64 for (value,) in actual] == list(
        map(_reference_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 4, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    nodes = np.array(_clustered_fingerprints(300))
    offsets = np.array([0, 1, 100, len(nodes)])
    slots = bk_tree.build_trees(nodes, offsets)
    hits = bk_tree.search_trees(nodes, slots, offsets, nodes, offsets, radius)
    assert sorted(
        pair for queries, matches in hits for pair in zip(queries, matches)
    ) == [
        (a, b)
        for start, stop in itertools.pairwise(offsets)
        for a, b in itertools.product(range(start, stop), repeat=2)
        if _hamming_distance(int(nodes[a]), int(nodes[b])) <= radius
    ]


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(count):
    masks = build_bucket_masks(count, 4, 1024)
    rng = Random(count)
    assert count / 2 ** min(_hamming_distance(mask, 0) for mask in masks) <= 2048
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "layout",
    [
        TreeLayout(),
        TreeLayout(8, ring_shards=400),
        TreeLayout(5, broadcast_nodes=0),
        TreeLayout(3, ring_shards=0),
    ],
)
def test_hamming_edge_components_match_brute_force(spark, layout):
    fingerprints = _clustered_fingerprints(400)
    df = inline_table(
        spark, [{"fingerprint": value} for value in fingerprints], "fingerprint bigint"
    )
    with configured(spark, LARGE_SCALE_CONFIG):
        edges = find_hamming_edges(df, 4, layout).collect()
    reference_edges = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if _hamming_distance(*pair) <= 4
    ]
    assert _reference_components(fingerprints, edges) == _reference_components(
        fingerprints, reference_edges
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    near_duplicates = list(range(2**12))
    outliers = [0xFFFF << 20, 0xFFFE << 20]
    records = [{"fingerprint": value} for value in near_duplicates + outliers]
    original_search = simhash_module._searched
    pair_counts = []

    def search_and_count_pairs(tiles, radius):
        pair_counts.append(
            tiles.selectExpr("sum(size(nodes) * size(queries))").first()[0] or 0
        )
        return original_search(tiles, radius)

    monkeypatch.setattr(simhash_module, "_searched", search_and_count_pairs)
    df = inline_table(spark, records, "fingerprint bigint")
    edges_df = find_hamming_edges(df, 4, TreeLayout(16))
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [
        2,
        len(near_duplicates),
    ]
    assert sum(pair_counts) < 200 * len(near_duplicates)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: _reference_fingerprint(row["text"]) for row in rows}
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if _hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = _reference_components(fingerprints, edges)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    assert sorted(near_duplicate_documents(spark, sample_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_each_edge_case_row_is_assigned_a_group(odd_docs):
    actual = (
        find_near_duplicate_groups(odd_docs).select("doc_id", "component_id").collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, 1 if doc_id in (2, 3) else doc_id) for doc_id, _ in edge_case_rows()
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(
        odd_docs.union(odd_docs.filter("doc_id IS NULL"))
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 6, None, None, -7]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
