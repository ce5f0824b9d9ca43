"""Tests for tokenization, splitting and packing: no token loss, no overlap and high utilization."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from cagewatch.llm.packing import (
    PackingTreeConfig,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from cagewatch.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    packed_documents,
    build_packing_plan,
)
from cagewatch.llm.token_ids import token_bytes
from cagewatch.sources.tables import inline_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER))


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _check_sequence_lengths(placements: list[Row], capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity; return the sequence lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def _assert_pieces(
    placements: list[Row], texts: list[tuple], tokenizer: Tokenizer
) -> None:
    expected = Counter()
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected[
                doc_id, piece_index, start, len(piece), zlib.crc32(_as_bytes(piece))
            ] += 1
    assert Counter(row[:5] for row in placements) == expected


def _run_packing(
    spark, lengths: list[int | None], tree_config: PackingTreeConfig
) -> list[Row]:
    pieces_df = inline_table(
        spark, [{"length": length} for length in lengths], "length int"
    )
    return pack_pieces(with_clashing_columns(pieces_df), 100, tree_config).collect()


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    assert pack_best_fit([6, 8, 2, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 8, 6, 0])


def test_underfull_bins_are_merged_up_the_tree(spark):
    tree_config = PackingTreeConfig(node_items=4, fan_in=4)
    assert _check_sequence_lengths(
        _run_packing(spark, [1] * 100, tree_config), 100
    ) == [100]


@pytest.mark.parametrize("seed", range(3))
def test_no_two_underfull_sequences_can_be_merged(spark, seed):
    lengths = Random(seed).choices(range(35, 62), k=60)
    placements = _run_packing(spark, lengths, PackingTreeConfig(node_items=4, fan_in=4))
    assert Counter(row.length for row in placements) == Counter(lengths)
    assert sum(sorted(_check_sequence_lengths(placements, 100))[:2]) > 100


def test_tree_merge_terminates_when_most_bins_cannot_merge(spark):
    placements = _run_packing(
        spark, [40, 55, *[70] * 60], PackingTreeConfig(node_items=4, fan_in=4)
    )
    assert Counter(_check_sequence_lengths(placements, 100)) == {95: 1, 70: 60}


def test_deep_tree_packs_all_items_with_high_utilization(spark):
    lengths = Random(1).choices(range(1, 60), k=3_000)
    placements = _run_packing(
        spark, lengths, PackingTreeConfig(node_items=300, fan_in=4)
    )
    assert Counter(row.length for row in placements) == Counter(lengths)
    assert len(_check_sequence_lengths(placements, 100)) <= 1.01 * sum(lengths) / 100


def test_invalid_lengths_get_null_sequence_id(spark):
    placements = _run_packing(
        spark, [None, -1, 101, 0, 100, 50, 50], PackingTreeConfig()
    )
    assert {row.length for row in placements if row.sequence_id is None} == {
        None,
        -1,
        101,
    }
    assert _check_sequence_lengths(
        [row for row in placements if row.length in (50, 100)], 100
    ) == [100, 100]
    assert {row["_item"] for row in placements} == {"mine"}


def test_documents_round_trip_through_assembled_sequences(spark):
    sizes = 0, 1, 7, 8, 9, 16, 20
    ids_by_doc = {
        n: list(range(100 * n, 100 * n + size)) for n, size in enumerate(sizes)
    }
    records = [
        {"doc_id": n, "ids": _as_bytes(ids)} for n, ids in ids_by_doc.items()
    ] + [{"doc_id": 0}]
    pieces_df = split_into_pieces(
        inline_table(spark, records, "doc_id bigint, ids binary"), 8
    )
    actual = {doc_id: [] for doc_id in ids_by_doc}
    for row in assemble_sequences(pack_pieces(pieces_df, 8)).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        for doc_id, piece in zip(row.doc_ids, pieces, strict=True):
            actual[doc_id].append(piece.tolist())
    assert {n: sorted(pieces) for n, pieces in actual.items()} == {
        n: [ids[start : start + 8] for start in range(0, len(ids), 8)]
        for n, ids in ids_by_doc.items()
    }


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_match_reference_for_edge_case_texts(spark, tokenizer_dir, name):
    rng = Random(2)
    characters = list(map(chr, itertools.chain(range(0x530), range(0x2000, 0x2030))))
    fragments = [
        *" \n'aZ19.é数🎰Σ\u0301",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "x" * 70,
    ]
    texts = [f"A{character}'s{character}" for character in characters] + [
        "".join(rng.choices(rng.choice([fragments, characters]), k=rng.randrange(12)))
        for _ in range(2_000)
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    docs_df = documents(spark, enumerate(texts))
    assert dict(
        docs_df.select("text", token_bytes("text", tokenizer_dir / name)).collect()
    ) == {
        text: _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    }


def test_packs_all_edge_case_rows(spark, odd_docs, library):
    placements = build_packing_plan(odd_docs).collect()
    _assert_pieces(placements, edge_case_rows(), library)
    _check_sequence_lengths(placements, 2048)
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_sample_corpus_sequence_count_is_near_optimal(spark, sample_dir, library):
    placements = packed_documents(spark, sample_dir).collect()
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    _assert_pieces(placements, texts, library)
    sequence_lengths = _check_sequence_lengths(placements, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
