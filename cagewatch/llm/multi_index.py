"""Multi-index hashing over one shard of binary codes.

Each code is split into m segments, each indexed in its own hash table. Once the tables up to j have
been probed within radius r, and the rest within r - 1, any unseen code is at a Hamming distance
greater than m * r + j from the query. Each step therefore extends the search radius by one bit.
"""

from __future__ import annotations

import itertools

import numpy as np

from cagewatch.llm.arrays import iter_bounded_slices, expand_ranges, sizes_to_offsets

MAX_CODE_BYTES = 4096

# Segments should have about log2(rows) bits: use one byte below this row count, otherwise two.
_ROWS_FOR_WIDE_SEGMENTS = 2**12
_QUERIES_PER_BATCH = 64
_CANDIDATE_WORDS_PER_BATCH = 2**19
# Each hit is packed into one integer that sorts by query, then distance, then row.
_QUERY_SHIFT = 48
_DISTANCE_SHIFT = 32
_NOT_FOUND = 0xFFFF


class MultiIndex:
    """Hamming nearest-neighbor index over ``codes``, a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray) -> None:
        self._segment_bytes = 2 if len(codes) >= _ROWS_FOR_WIDE_SEGMENTS else 1
        self._words, segments = self._views(codes)
        keys = np.arange(256**self._segment_bytes)
        radii = range(8 * self._segment_bytes + 1)
        self._flips = [keys[np.bitwise_count(keys) == radius] for radius in radii]
        self._tables = [
            (
                np.argsort(segment, kind="stable"),
                sizes_to_offsets(np.bincount(segment, None, len(keys))),
            )
            for segment in segments.T
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and distances of each query's ``k`` nearest codes; ties break by row."""
        k = min(k, len(self._words))
        batches = np.array_split(queries, -(-len(queries) // _QUERIES_PER_BATCH))
        hits = np.concatenate([self._search(batch, k) for batch in batches])
        return hits & (2**_DISTANCE_SHIFT - 1), _unpack_distances(hits)

    def _search(self, queries: np.ndarray, k: int) -> np.ndarray:
        words, segments = self._views(queries)
        active = np.arange(len(queries))
        query_prefixes = active << _QUERY_SHIFT
        top_k = query_prefixes[:, None] | _NOT_FOUND << _DISTANCE_SHIFT | np.arange(k)
        steps = itertools.product(self._flips, enumerate(self._tables))
        for search_radius, (flip_masks, (segment, (rows, offsets))) in enumerate(steps):
            keys = (segments[active, segment, None] ^ flip_masks).ravel()
            starts = offsets[keys]
            sizes = offsets[keys + 1] - starts
            for batch in iter_bounded_slices(
                sizes, _CANDIDATE_WORDS_PER_BATCH // words.shape[1]
            ):
                probe, position = expand_ranges(starts[batch], sizes[batch])
                query = active[(probe + batch.start) // len(flip_masks)]
                row = rows[position]
                distance = np.bitwise_count(words[query] ^ self._words[row]).sum(
                    1, dtype=np.int64
                )
                hits = query_prefixes[query] | distance << _DISTANCE_SHIFT | row
                merged = np.union1d(top_k, hits[hits < top_k[:, -1][query]])
                top_k = merged[
                    merged.searchsorted(query_prefixes)[:, None] + np.arange(k)
                ]
            active = active[_unpack_distances(top_k[active, -1]) > search_radius]
            if not active.size:
                break
        return top_k

    def _views(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the zero-padded codes as 64-bit words and as segments."""
        width = codes.shape[1]
        padded = np.pad(codes, [(0, 0), (0, -width % 8)])
        segments = padded.view(f"u{self._segment_bytes}")[
            :, : -(-width // self._segment_bytes)
        ]
        return padded.view(np.uint64), segments


def _unpack_distances(hits: np.ndarray) -> np.ndarray:
    return hits >> _DISTANCE_SHIFT & _NOT_FOUND
