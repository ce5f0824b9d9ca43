"""Corpus-wide deduplication of multi-line passages using content-defined chunking.

A rolling hash is computed over each text's line hashes. A run of lines whose rolling hashes repeat
in the corpus is a shared passage, which is split into short chunks at the hash's local minima.
Boundaries depend only on nearby lines, so most chunks of a duplicate passage match earlier chunks
and are removed in full.

A duplicate that starts, ends or was edited mid-chunk produces a new chunk there, so the first
occurrence of each chunk is compared again by line pairs. Adjacent chunks overlap by one line, so
every pair falls within a chunk and no duplicate passage is missed, regardless of the boundaries.

An unwrapped paragraph is still a passage even though it is a single line, so a very long line is
also treated as a chunk of its own.

Candidate chunks are found from hashes alone. Only these are shuffled and compared byte for byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from cagewatch.functions.names import make_unique_column_name
from cagewatch.llm.arrays import iter_bounded_slices
from cagewatch.llm.texts import BLOCK_BYTES, document_key, map_texts, to_valid_utf8
from cagewatch.operators.key_filter import (
    flag_possible_matches,
    filter_possible_matches,
)
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import HotKeys, get_shuffle_partitions
from cagewatch.workspace import scratch_table

PARAGRAPH_WORDS = 50

_BASE, _MODULUS = 0x100000001B3, 2**61 - 1
# Matches a text with at least two non-blank lines.
_MULTILINE_PATTERN = r"\A\s*+\S[^\n]*+\n\s*+\S"
_SHINGLES_TYPE = pa.list_(
    pa.struct({"at": pa.int32(), "is_paragraph": pa.bool_(), "hash": pa.int64()})
)
_CHUNKS_TYPE = pa.list_(
    pa.struct({"edges": pa.list_(pa.int32()), "chunk": pa.binary()})
)
_SPAN_COLUMNS = ["key", "start", "end"]


def compute_rolling_hashes(lines: Sequence[bytes], window: int) -> list[int]:
    """Return a polynomial rolling hash of the ``window`` line hashes ending at each line."""
    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    outgoing_weight = pow(_BASE, window, _MODULUS)
    rolling_hashes, state = [], 0
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        state = (state * _BASE + incoming - outgoing * outgoing_weight) % _MODULUS
        rolling_hashes.append(state)
    return rolling_hashes


def split_into_chunks(text: bytes, window: int = 2, reach: int = 1) -> list[bytes]:
    """Split a text into content-defined chunks that reproduce it when joined with newlines.

    A rolling hash covers the last ``window`` line hashes. A chunk starts at each line whose hash is
    a minimum within ``reach`` lines on either side, unless a chunk started in the previous
    ``reach`` lines. Chunks therefore average 2 * reach + 1 lines and have more than ``reach``
    lines, unless one covers the entire text. A run of identical lines splits into equal chunks.
    Blank lines are not counted and stay attached to the preceding line.
    """
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    hashes = compute_rolling_hashes(
        [lines[index] for index in nonblank_indices], window
    )
    boundaries, last_start = [0], 0
    for pos in range(reach + 1, len(nonblank_indices) - reach):
        if pos - last_start > reach and hashes[pos] == min(
            hashes[pos - reach : pos + reach + 1]
        ):
            boundaries.append(nonblank_indices[pos])
            last_start = pos
    return [
        b"\n".join(lines[a:b]) for a, b in itertools.pairwise([*boundaries, len(lines)])
    ]


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    reach: int = 1,
    paragraph_words: int | None = PARAGRAPH_WORDS,
) -> DataFrame:
    """Deduplicate passages of ``text`` across the corpus, keeping the first occurrence of each.

    A passage is two or more lines, or one line of more than ``paragraph_words`` words (None
    disables this). It is removed if a byte-identical copy occurs entirely before it. Blank lines
    are ignored when matching and are removed with the preceding line. Occurrences are ordered by
    ``doc_id`` (nulls last), then by position in the text. ``window`` and ``reach`` control the
    chunking in `split_into_chunks` but do not affect the result.

    All rows and columns are preserved, though texts may be shortened or emptied, and
    ``removed_chars`` is added or replaced. Null texts, blank texts and texts of one short line are
    unchanged. Rows with the same id and text count as one document and all get the same result.
    """
    if window < 1 or reach < 1 or (paragraph_words is not None and paragraph_words < 1):
        raise ValueError("window, reach and paragraph_words must be at least 1.")
    shingles = scratch_table(_build_line_shingles(docs, paragraph_words))
    passages = scratch_table(_find_repeated_shingles(shingles))
    chunks = scratch_table(_extract_shared_chunks(docs, passages, window, reach))
    unique_chunks = scratch_table(
        first_per_key(chunks, ["hash", "chunk"], _SPAN_COLUMNS)
    )
    duplicate_chunks = chunks.select(_SPAN_COLUMNS).join(
        unique_chunks.select(_SPAN_COLUMNS), _SPAN_COLUMNS, "left_anti"
    )
    # Sorting starts and ends independently preserves the gaps between spans, even with overlaps.
    spans = F.struct(
        *[
            F.sort_array(F.collect_list(bound)).alias(bound)
            for bound in ("start", "end")
        ]
    )
    duplicate_spans = scratch_table(
        duplicate_chunks.union(_find_duplicate_line_pairs(unique_chunks))
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    return _remove_spans(
        docs, duplicate_spans, shingles.filter("at = 0").select("key"), paragraph_words
    )


def _build_line_shingles(docs: DataFrame, paragraph_words: int | None) -> DataFrame:
    """Return the rolling ``hash`` of each two-line shingle, per document ``key``.

    A shingle covers the non-blank line at index ``at`` and the next one. Each paragraph-length line
    gets an extra row, flagged ``is_paragraph``, with the hash of that line alone.
    """

    def iter_shingles(text: bytes) -> Iterator[tuple[int, bool, int]]:
        lines = list(filter(bytes.strip, text.split(b"\n")))
        yield from zip(
            itertools.count(),
            itertools.repeat(False),
            compute_rolling_hashes(lines, 2)[1:],
        )
        for pos, line in enumerate(lines if paragraph_words else ()):
            if len(line.split(maxsplit=paragraph_words)) > paragraph_words:
                yield pos, True, xxhash.xxh64_intdigest(line) % _MODULUS

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_shingles(text)) for text in texts.to_pylist()], _SHINGLES_TYPE
        )

    result_type = "array<struct<at: int, is_paragraph: boolean, hash: bigint>>"
    shingles = map_texts("text", hash_shingles, result_type)
    hashed = docs.select(document_key().alias("key"), shingles.alias("seams"))
    return hashed.select("key", F.inline_outer("seams")).dropna()


def _has_shingles(paragraph_words: int | None) -> Column:
    """Check whether a text yields shingles: it has two non-blank lines or a paragraph line."""
    paragraph_pattern = (
        rf"|\A\s*+(?:\S++\s++){{{paragraph_words}}}+\S" if paragraph_words else ""
    )
    return to_valid_utf8().rlike(_MULTILINE_PATTERN + paragraph_pattern)


def _find_repeated_shingles(shingles: DataFrame) -> DataFrame:
    """Return the positions of repeated line pairs (``inner``) and ``paragraphs`` per ``key``."""

    def collect_positions(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("at"))))

    repeated_hashes = shingles.groupBy("hash").count().filter("count > 1")
    candidates = filter_possible_matches(shingles, repeated_hashes, ["hash"])
    is_paragraph = F.col("is_paragraph")
    return (
        _with_frequencies(candidates)
        .filter("frequency > 1")
        .groupBy("key")
        .agg(
            collect_positions(~is_paragraph).alias("inner"),
            collect_positions(is_paragraph).alias("paragraphs"),
        )
    )


def _with_frequencies(shingles: DataFrame) -> DataFrame:
    """Deduplicate the shingle rows and add the ``frequency`` of each hash among them.

    Hashes are salted to avoid skew: even for a hot key, only the per-salt counts are combined.
    """
    salt = F.pmod(
        F.xxhash64("key", "at"), F.lit(get_shuffle_partitions(shingles.sparkSession))
    )
    salted = scratch_table(shingles.distinct().withColumn("salt", salt))
    frequency = F.sum("count").over(Window.partitionBy("hash")).alias("frequency")
    totals = salted.groupBy("hash", "salt").count().select("hash", "salt", frequency)
    return salted.join(totals, ["hash", "salt"])


def _extract_shared_chunks(
    docs: DataFrame, passages: DataFrame, window: int, reach: int
) -> DataFrame:
    """Return each shared passage ``chunk`` with its ``hash``, ``key``, ``start`` and ``end``.

    ``edges`` holds the start of each non-blank line in the chunk, followed by the chunk's end.
    """

    @F.arrow_udf("array<struct<edges: array<int>, chunk: binary>>")
    def chunk_passages(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, pair_positions, paragraph_positions in batches:
            for block in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), BLOCK_BYTES
            ):
                rows = zip(
                    *(
                        column[block].to_pylist()
                        for column in (texts, pair_positions, paragraph_positions)
                    )
                )
                yield pa.array(
                    [list(_iter_passage_chunks(*row, window, reach)) for row in rows],
                    _CHUNKS_TYPE,
                )

    candidates = filter_possible_matches(
        docs.select("doc_id", "text"), passages.select("key.*"), ["doc_id"]
    )
    keyed = candidates.select(_cast_document_key(passages).alias("key"), "text")
    return (
        first_per_key(keyed, ["key"], ["key"])
        .join(passages, "key")
        .select(
            "key",
            F.inline_outer(
                chunk_passages(to_valid_utf8().cast("binary"), "inner", "paragraphs")
            ),
        )
        .withColumns({"start": F.array_min("edges"), "end": F.array_max("edges")})
        .withColumn("hash", F.xxhash64("chunk"))
    )


def _iter_passage_chunks(
    text: bytes,
    pair_positions: list[int],
    paragraph_positions: list[int],
    window: int,
    reach: int,
) -> Iterator[tuple[list[int], bytes]]:
    """Yield the line boundaries and non-blank text of each repeated paragraph and passage chunk."""
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    nonblank_lines = [lines[index] for index in nonblank_indices]
    boundaries = [0, *nonblank_indices[1:], len(lines)]
    for pos in paragraph_positions:
        yield boundaries[pos : pos + 2], nonblank_lines[pos]
    for _, run in itertools.groupby(
        enumerate(pair_positions), lambda entry: entry[1] - entry[0]
    ):
        run_positions = [position for _, position in run]
        start = run_positions[0]
        end = run_positions[-1] + 2
        for chunk in split_into_chunks(
            b"\n".join(nonblank_lines[start:end]), window, reach
        ):
            next_start = start + chunk.count(b"\n") + 1
            stop = min(next_start + 1, end)
            yield boundaries[start : stop + 1], b"\n".join(nonblank_lines[start:stop])
            start = next_start


def _find_duplicate_line_pairs(chunks: DataFrame) -> DataFrame:
    """Return the span of each line pair in ``chunks`` with an earlier, non-overlapping copy."""
    pairs = (
        chunks.select(
            "key", "edges", F.split(F.col("chunk").cast("string"), "\n").alias("lines")
        )
        .selectExpr("*", "posexplode(slice(lines, 2, size(lines))) AS (at, lower)")
        .selectExpr(
            "key",
            "edges[at] AS start",
            "edges[at + 1] AS middle",
            "edges[at + 2] AS end",
            "lines[at] AS upper",
            "lower",
        )
        .withColumns(
            {"hash": F.xxhash64("upper", "lower"), "is_echo": F.expr("upper = lower")}
        )
    )
    # With three identical lines, the second pair overlaps the first, so it is not a duplicate.
    start = F.explode(F.expr("if(is_echo, array(start, middle), array(start))")).alias(
        "start"
    )
    first_occurrences = first_per_key(
        pairs, ["hash", "upper", "lower"], _SPAN_COLUMNS
    ).select("key", "is_echo", start)
    return pairs.join(first_occurrences, first_occurrences.columns, "left_anti").select(
        _SPAN_COLUMNS
    )


def _remove_spans(
    docs: DataFrame,
    duplicate_spans: DataFrame,
    row_keys: DataFrame,
    paragraph_words: int | None,
) -> DataFrame:
    """Remove each key's line ``spans`` from its text. Unaffected texts are rarely shuffled."""
    key_col = make_unique_column_name(docs, "key")
    spans_col = make_unique_column_name(docs, "spans")
    lines_col = make_unique_column_name(docs, "lines")
    flag_col = make_unique_column_name(docs, "may_repeat")
    flagged = flag_possible_matches(
        docs, duplicate_spans.select("key.doc_id"), ["doc_id"], flag_col
    )
    is_candidate = F.col(flag_col) & _has_shingles(paragraph_words)
    candidates = flagged.filter(is_candidate).withColumn(
        key_col, _cast_document_key(duplicate_spans)
    )
    retained_slices = F.zip_with(
        F.array_prepend(F.col(spans_col)["end"], 0),
        F.array_append(F.col(spans_col)["start"], F.size(lines_col)),
        lambda start, end: F.slice(
            lines_col, start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    retained_text = F.coalesce(F.array_join(F.flatten(retained_slices), "\n"), "text")
    deduplicated = (
        HotKeys.find(row_keys.toDF(key_col), [key_col])
        .join(candidates, duplicate_spans.toDF(key_col, spans_col), [key_col], "left")
        .withColumn(lines_col, F.split(to_valid_utf8(), "\n"))
        .withColumns(
            {
                "text": retained_text,
                "removed_chars": F.length("text") - F.length(retained_text),
            }
        )
        .drop(key_col, spans_col, lines_col)
    )
    unchanged = flagged.filter(~is_candidate).withColumn("removed_chars", F.lit(0))
    return unchanged.union(deduplicated).drop(flag_col)


def _cast_document_key(reference_df: DataFrame) -> Column:
    """Cast the document key to the exact key type of ``reference_df``, so joins need no cast."""
    return document_key().cast(reference_df.schema["key"].dataType)
