"""Text statistics used by the quality rules, computed over full texts in one pass."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cagewatch.llm.texts import map_texts

REPEAT_WINDOW = 5

# Byte values counted by each statistic. Only the leading byte of a multi-byte character counts.
_COUNTED_BYTES = {
    "word_chars": set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": set(b"0123456789"),
}
_BYTE_WEIGHTS = np.array(
    [
        [byte in byte_values for byte in range(256)]
        for byte_values in _COUNTED_BYTES.values()
    ],
    np.int64,
)

STATISTICS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_stutters",
    "n_repeat_words",
    *_COUNTED_BYTES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `STATISTICS`, all 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, ``n_dup_lines`` those that duplicate an earlier line, ``n_stutters``
    words that repeat the previous word, and ``n_repeat_words`` words covered by any word 5-gram
    that occurs more than once.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_statistics(text) for text in texts.to_pylist()], np.int64
        )
        return pa.StructArray.from_arrays(list(counts.T), STATISTICS)

    return map_texts(
        text,
        compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        sum(map(bytes.__eq__, words, itertools.islice(words, 1, None))),
        _count_repeated_words(words),
        *_BYTE_WEIGHTS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(itertools.islice(words, offset, None) for offset in range(REPEAT_WINDOW))
        )

    # Hashing rules out most texts and n-grams; the remaining candidates are compared by value.
    hashes = np.fromiter(map(hash, iter_ngrams()), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes)
    counts = Counter(itertools.compress(iter_ngrams(), is_candidate))
    is_repeated = [
        counts[ngram] > 1 for ngram in itertools.compress(iter_ngrams(), is_candidate)
    ]
    starts = np.flatnonzero(is_candidate)[is_repeated]
    return int(np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum())
