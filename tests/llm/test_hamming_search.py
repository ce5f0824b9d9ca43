"""Tests for multi-index hashing against brute-force search."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from cagewatch.llm import multi_index
from cagewatch.llm.arrays import expand_ranges
from cagewatch.llm.hamming_search import find_nearest_neighbors, sign_code
from cagewatch.llm.multi_index import MultiIndex
from cagewatch.llm.queries import nearest_embeddings
from cagewatch.portable_sql import load_sql
from cagewatch.sources.tables import inline_table
from tests.builders import LARGE_SCALE_CONFIG, configured
from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_clashing_columns


def _searched(
    spark, queries: list[tuple], corpus: list[tuple], k: int, **options: int
) -> list:
    input_dfs = (
        inline_table(
            spark, [{"id": n, "code": code} for n, code in rows], "id int, code binary"
        )
        for rows in (queries, corpus)
    )
    return sorted(
        find_nearest_neighbors(
            *map(with_clashing_columns, input_dfs), k, **options
        ).collect()
    )


@pytest.mark.parametrize(
    ("rows", "width"), [(3, 8), (300, 1), (300, 16), (5_000, 3), (5_000, 8)]
)
def test_single_shard_search_is_exact_and_breaks_ties_by_row(rows, width):
    rng = np.random.default_rng(width)
    codes, queries = (
        rng.integers(256, size=(n, width), dtype=np.uint8) for n in (rows, 70)
    )
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    actual_rows, actual_distances = MultiIndex(codes).nearest(queries, 7)
    assert np.array_equal(actual_rows, distances.argsort(kind="stable")[:, :7])
    assert np.array_equal(actual_distances, np.sort(distances)[:, :7])


def test_close_neighbor_search_verifies_few_candidates(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(20_000, 8), dtype=np.uint8)
    candidate_counts = []

    def expand_ranges_spy(
        starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_counts.append(sizes.sum())
        return expand_ranges(starts, sizes)

    monkeypatch.setattr(multi_index, "expand_ranges", expand_ranges_spy)
    rows, distances = MultiIndex(codes).nearest(codes[:1] ^ 1, 1)
    assert (rows.item(), distances.item()) == (0, 8)
    assert sum(candidate_counts) < len(codes) / 100


def test_multi_shard_search_is_exact_with_skewed_codes(spark):
    rng = Random(1)
    corpus = [
        (n, b"\xf0\x0f" if n % 3 == 0 else rng.randbytes(2)) for n in range(-50, 400)
    ]
    queries, expected = corpus[::5], []
    for query_id, query_code in queries:
        by_distance = sorted(
            (sum((a ^ b).bit_count() for a, b in zip(query_code, code)), n)
            for n, code in corpus
        )
        expected += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(by_distance[:6], start=1)
        ]
    with configured(spark, LARGE_SCALE_CONFIG):
        assert (
            _searched(spark, queries, corpus, 6, shard_rows=40, block_rows=20)
            == expected
        )


def test_skips_invalid_rows_and_deduplicates_input(spark):
    rows = [
        (1, b"\xff"),
        (1, b"\xff"),
        (2, b"\x00\x01"),
        (3, None),
        (4, b""),
        (None, b"\xff"),
    ]
    expected = [(1, 1, 1, 0), (1, 2, 2, 9), (2, 1, 2, 0), (2, 2, 1, 9)]
    assert _searched(spark, rows, rows, 5) == expected
    assert _searched(spark, rows, [], 5) == _searched(spark, [], rows, 5) == []


def test_sign_code_sets_bit_for_each_positive_component(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, math.nan, math.inf, -0.0, 1e-30, 2.0]]
    df = inline_table(
        spark, [{"vector": vector} for vector in vectors], "vector array<float>"
    )
    assert df.select(sign_code("vector")).collect() == [
        (None,),
        (None,),
        (b"\x85\x80",),
    ]


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    result_df = nearest_embeddings(spark, sample_dir)
    assert assert_matches_sql(result_df, load_sql("nearest_embeddings"), sample_dir) > 0
