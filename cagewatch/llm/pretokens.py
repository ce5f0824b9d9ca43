"""Pre-tokenization: find where byte-level tokenizers split text before applying BPE merges.

A pre-token is a run of letters, digits or other symbols, with an optional leading space; an English
contraction; or the remaining whitespace. Each boundary depends only on a few surrounding
characters, so any range of a text can be split without reading the rest.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"
# No code point at or above this value is a letter, number or whitespace.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000
# Covers four characters before a boundary and two after it, plus a partial UTF-8 sequence.
_CONTEXT_BYTES = 24


def get_character_classes() -> np.ndarray:
    """Return each code point's character class, using the `tokenizers` library's Unicode tables."""
    classes = np.full(_NUM_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _NUM_CLASSIFIED_CODE_POINTS)])
    )
    for char_class, exclude_regex in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_regex), "").normalize_str(
            characters
        )
        classes[_to_code_points(members)] = char_class
    return classes


def find_pretoken_starts(
    data: np.ndarray, breaks: np.ndarray, classes: np.ndarray, lone_digits: bool = False
) -> np.ndarray:
    """Return a mask of the bytes in UTF-8 ``data`` that start a pre-token.

    The byte offsets in ``breaks`` are forced boundaries that no pre-token spans.
    """
    code_points = _to_code_points(data.tobytes().decode())
    is_char_start = (data & 0xC0) != 0x80
    num_chars = len(code_points)
    byte_mask = np.zeros(len(data), bool)
    byte_mask[:1] = byte_mask[breaks[breaks < len(data)]] = True
    is_break = np.append(byte_mask[is_char_start], True)

    char_classes = classes.take(code_points, mode="clip")
    is_start = is_break.copy()
    is_start[1:num_chars] |= char_classes[1:] != char_classes[:-1]
    if lone_digits:
        is_start[:num_chars] |= char_classes == _NUMBER
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_break[1:num_chars]
    )
    is_start[: len(is_last_space)] |= is_last_space
    is_start[1:num_chars] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:num_chars] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_break[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    byte_mask[is_char_start] = is_start[:num_chars]
    return byte_mask


def find_pretoken_starts_in_range(
    data: np.ndarray, start: int, stop: int, breaks: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the `find_pretoken_starts` mask for bytes ``start:stop``. ``breaks`` must be sorted."""
    low = max(start - _CONTEXT_BYTES, 0)
    high = min(stop + _CONTEXT_BYTES, len(data))
    while data[low] & 0xC0 == 0x80:
        low += 1
    while high < len(data) and data[high] & 0xC0 == 0x80:
        high -= 1
    window_breaks = breaks[breaks.searchsorted(low) : breaks.searchsorted(high)]
    return find_pretoken_starts(data[low:high], window_breaks - low, classes)[
        start - low : stop - low
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
