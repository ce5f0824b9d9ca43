"""Utilities for inclusive integer ranges."""

from __future__ import annotations

from collections.abc import Iterable

Range = tuple[int, int]

# Maximum number of ranges pushed down to a scan for data skipping based on file statistics.
MAX_PUSHDOWN_RANGES = 64


def merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping and adjacent ranges and return them in sorted order."""
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def coarsen_ranges(
    ranges: Iterable[Range], max_ranges: int = MAX_PUSHDOWN_RANGES
) -> list[Range]:
    """Return at most ``max_ranges`` ranges that cover the input, preserving the widest gaps."""
    ranges = merge_ranges(ranges)
    if len(ranges) <= max_ranges:
        return ranges
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted(indices_by_gap[: max_ranges - 1])
    return [
        (ranges[a][0], ranges[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(ranges)])
    ]
