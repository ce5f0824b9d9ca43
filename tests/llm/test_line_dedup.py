"""Tests for content-defined chunking and line deduplication against a pure-Python reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cagewatch.llm.line_dedup import split_into_chunks, remove_repeated_chunks
from cagewatch.llm.queries import deduplicated_lines
from cagewatch.operators.key_filter import FILTER_WORDS_SETTING
from tests.builders import configured
from tests.llm.corpus import documents, lines, edge_case_rows, read_sample_rows, words


def _non_blank_lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip()]


def _attach_blank_lines(chunk: str) -> list[str]:
    """Group each non-blank line with its trailing blanks; leading blanks join the first group."""
    groups = [[]]
    for line in chunk.split("\n"):
        if line.strip() and any(map(str.strip, groups[-1])):
            groups.append([])
        groups[-1].append(line)
    return ["\n".join(group) for group in groups]


def _reference_dedup(
    texts: dict[int, str], paragraph_words: int | None = 50
) -> dict[int, str]:
    """Drop duplicate paragraphs and line pairs that have an earlier non-overlapping occurrence."""
    first_seen, seen_lines, deduped = {}, set(), {}
    for doc_id, text in sorted(texts.items()):
        duplicate_indices, retained_groups = set(), []
        for i, pair in enumerate(pairwise(_non_blank_lines(text))):
            if first_seen.setdefault(pair, (doc_id, i)) < (doc_id, i - 1):
                duplicate_indices |= {i, i + 1}
        for i, (line, group) in enumerate(
            zip(_non_blank_lines(text) or [""], _attach_blank_lines(text))
        ):
            is_paragraph = len(line.split()) > (paragraph_words or math.inf)
            if i not in duplicate_indices and not (is_paragraph and line in seen_lines):
                retained_groups.append(group)
            seen_lines.add(line)
        deduped[doc_id] = "\n".join(retained_groups)
    return deduped


def _run_dedup(spark, rows: list[tuple], **options: int | None) -> dict[int, str]:
    result_df = remove_repeated_chunks(documents(spark, rows), **options)
    return dict(result_df.select("doc_id", "text").collect())


@pytest.mark.parametrize(("window", "reach"), [(1, 1), (2, 1), (4, 3)])
def test_chunks_span_multiple_lines_and_are_shift_resistant(window, reach):
    rng = Random(1)
    passage = "\n\n".join(lines(rng, 200))
    chunks = split_into_chunks(passage.encode(), window, reach)
    assert b"\n".join(chunks).decode() == passage
    assert min(chunk.count(b".") for chunk in chunks) > reach
    assert len(chunks) == pytest.approx(200 / (2 * reach + 1), rel=0.25)
    for shift in range(1, 8):
        shifted = "\n".join([*lines(rng, shift), passage, *lines(rng, 2)])
        assert set(chunks[2:-1]) <= set(
            split_into_chunks(shifted.encode(), window, reach)
        )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    rng = Random(2)
    passage = lines(rng, 40)
    unique_lines = {doc_id: lines(rng, doc_id) for doc_id in (7, 3, 4)}
    texts = {
        doc_id: [*doc_lines[1:], *passage, doc_lines[0]]
        for doc_id, doc_lines in unique_lines.items()
    }
    actual = _run_dedup(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
    )
    assert actual[3].split("\n") == texts[3]
    for doc_id in 4, 7:
        assert actual[doc_id].split("\n") == [
            *unique_lines[doc_id][1:],
            unique_lines[doc_id][0],
        ]


@pytest.mark.usefixtures("any_key_size")
def test_fully_removes_short_duplicate_passages_at_any_offset(spark):
    rng = Random(3)
    passages = [lines(rng, count) for count in (2, 3, 4, 5)]
    rows, expected = [], []
    for doc_id in range(80):
        unique_lines = lines(rng, 4)
        offset = rng.randint(0, 4)
        text = "\n".join(
            [*unique_lines[:offset], *passages[doc_id % 4], *unique_lines[offset:]]
        )
        num_copies = 40 if doc_id in (0, 9) else 1
        rows += [(doc_id, text)] * num_copies
        expected += [
            (doc_id, text if doc_id < 4 else "\n".join(unique_lines))
        ] * num_copies
    result_df = remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    assert sorted(result_df.collect()) == expected


def test_deduplicates_large_cluster_of_edited_and_truncated_copies(spark, tmp_path):
    rng = Random(8)
    # A synthetic document and its near-duplicates. Any two lines total more than 50 words.
    original = [words(rng, 26) for _ in range(60)]
    texts = [original]
    for _ in range(300):
        edited, start = original.copy(), rng.randrange(59)
        edited[rng.randrange(60)] = words(rng, 26)
        texts += [edited, original[start : rng.randint(start + 2, 60)], original]
    rows = {doc_id: "\n".join(text) for doc_id, text in enumerate(texts)}
    table = pa.table({"doc_id": list(rows), "text": list(rows.values())})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = {
        row.doc_id: row.text
        for row in deduplicated_lines(spark, str(tmp_path)).collect()
    }
    pair_counts = Counter(
        pair for text in actual.values() for pair in pairwise(_non_blank_lines(text))
    )
    assert max(pair_counts.values()) == 1
    assert actual[0].split("\n") == original
    assert {doc_id for doc_id, text in actual.items() if text} == {
        0,
        *range(1, len(texts), 3),
    }
    assert actual == _reference_dedup(rows)


@pytest.mark.parametrize(("window", "reach"), [(1, 1), (4, 3)])
def test_result_is_independent_of_chunk_boundaries(spark, window, reach):
    rng = Random(9)
    runs = [
        f"{letter}\n" * repeats
        for letter in "abcdefghijklmnop "
        for repeats in (1, 1, 2, 3, 5)
    ]
    texts = {n: "".join(rng.choices(runs, k=rng.randint(0, 8))) for n in range(150)}
    actual = _run_dedup(spark, list(texts.items()), window=window, reach=reach)
    assert actual == _reference_dedup(texts)


def test_overlapping_and_periodic_passages_match_reference(spark):
    rng = Random(4)
    choices = [*"abcdefghijklmnopqrstuvwxyzé数", "", " ", "a\r"]
    texts = {
        n: "\n".join(rng.choices(choices, k=rng.randint(0, 14))) for n in range(150)
    }
    texts |= {200: "again\n" * 50, 201: "\n\ntick\ntock" * 30, 202: "\n" + texts[7]}
    assert _run_dedup(spark, list(texts.items())) == _reference_dedup(texts)


@pytest.mark.usefixtures("any_key_size")
def test_removes_duplicate_single_line_paragraphs(spark):
    rng = Random(6)
    paragraph = words(rng, 51)
    short_line = words(rng, 50)
    unique = lines(rng, 6)
    cases = {
        1: (
            [unique[0], paragraph, unique[1], short_line],
            [unique[0], paragraph, unique[1], short_line],
        ),
        2: (
            [short_line, unique[2], paragraph, "", unique[3]],
            [short_line, unique[2], unique[3]],
        ),
        3: ([paragraph, unique[4], paragraph], [unique[4]]),
        4: ([paragraph], []),
        5: ([paragraph + "!", unique[5]], [paragraph + "!", unique[5]]),
        6: ([unique[0], paragraph, unique[1], short_line], []),
    }
    rows = [
        (doc_id, "\n".join(input_lines)) for doc_id, (input_lines, _) in cases.items()
    ]
    expected = {
        doc_id: "\n".join(expected_lines)
        for doc_id, (_, expected_lines) in cases.items()
    }
    assert _run_dedup(spark, rows + [(4, paragraph)] * 40) == expected


@pytest.mark.parametrize("paragraph_words", [2, None])
def test_paragraphs_within_and_adjacent_to_chunks_match_reference(
    spark, paragraph_words
):
    rng = Random(7)
    choices = [*"abcdefgh", "", " ", *(words(rng, count) for count in [2, 3, 4] * 4)]
    texts = {
        n: "\n".join(rng.choices(choices, k=rng.randint(0, 12))) for n in range(150)
    }
    texts |= {200 + n: texts[n] for n in range(20)}
    actual = _run_dedup(spark, list(texts.items()), paragraph_words=paragraph_words)
    assert actual == _reference_dedup(texts, paragraph_words)


def test_collapses_repeated_line_to_one_chunk(spark):
    text = "\n".join(["start", *["again"] * 1_000, "end"])
    assert _run_dedup(spark, [(1, text)]) == {1: "start\nagain\nagain\nend"}


def test_long_near_duplicate_keeps_only_unique_lines(spark):
    rng = Random(5)
    original = lines(rng, 30_000)
    edited_lines = lines(rng, 3_000)
    near_duplicate = original.copy()
    near_duplicate[::10] = edited_lines
    actual = _run_dedup(
        spark, [(1, "\n".join(original)), (2, "\n".join(near_duplicate))]
    )
    assert actual == {1: "\n".join(original), 2: "\n".join(edited_lines)}


def test_keeps_single_line_duplicates_and_empties_multiline_duplicates(spark):
    rows = [
        (1, "same"),
        (2, "same"),
        (3, "same\nthree"),
        (None, "a\n\nb\n"),
        (5, "a\n\nb\n"),
    ]
    assert _run_dedup(spark, rows) == dict(rows) | {None: ""}


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    with configured(spark, {FILTER_WORDS_SETTING: "1"}):
        duplicates = [(doc_id, "c\nd") for doc_id in range(10, 200)]
        actual = _run_dedup(spark, rows + duplicates)
    assert {doc_id: text for doc_id, text in actual.items() if text} == dict(rows[:2])


@pytest.mark.parametrize("filter_words", ["1", "1000000"])
def test_sample_corpus_matches_reference(spark, sample_dir, filter_words):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (n, deduped, len(texts[n]) - len(deduped))
        for n, deduped in _reference_dedup(texts).items()
    ]
    assert sum(removed_chars > 0 for _, _, removed_chars in expected) > 50
    with configured(spark, {FILTER_WORDS_SETTING: filter_words}):
        assert sorted(deduplicated_lines(spark, sample_dir).collect()) == expected


def test_edge_case_rows_are_unchanged(spark, odd_docs):
    result_df = remove_repeated_chunks(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert Counter(
        result_df.select("doc_id", "text", "removed_chars", "_key").collect()
    ) == Counter((*row, 0, "mine") for row in edge_case_rows())
    assert _run_dedup(spark, []) == {}
