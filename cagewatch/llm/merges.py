"""Vectorized application of byte-level BPE merge rules to batches of pre-tokens."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from cagewatch.llm.arrays import flatten_binary_array, build_list_array

# Vocabulary files encode printable bytes as themselves and the rest as characters from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _UNPRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel that separates pre-tokens and never matches a merge rule.
_GAP = np.int32(2**31 - 1)


class MergeList:
    """BPE merge rules loaded from the ``model`` section of a tokenizer file.

    No rule may use a token produced by a later rule, which holds for any trained merge list.
    """

    def __init__(self, model: Mapping) -> None:
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported_options)} are supported."
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[c] for c in BYTE_CHARACTERS], np.int32)
        self._last_byte_ids = np.array(
            [vocab[c + word_suffix] for c in BYTE_CHARACTERS], np.int32
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = np.array(rules, np.int32).reshape(-1, 3)
        self._no_rule = len(rules)

        left, right, merged = self._rules.T
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        ranks = np.arange(len(rules))
        np.maximum.at(rank_by_token, merged, ranks)
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes.")

        # Build a linear-probing hash table that maps token pairs to merge ranks.
        self._slot_bits = (8 * len(rules) + 1).bit_length()
        self._pairs = np.append(_pack_pair_keys(left, right), -1)
        home_slots = self._home_slots(self._pairs[:-1])
        slot_order = np.argsort(home_slots, kind="stable")
        self._slots = np.full(2**self._slot_bits + len(rules), self._no_rule, np.int32)
        self._slots[np.maximum.accumulate(home_slots[slot_order] - ranks) + ranks] = (
            slot_order
        )

    def lookahead(self, token_sizes: np.ndarray) -> int:
        """Return an upper bound, in bytes, on how far ahead input can affect a token.

        Appending input can only change the tokens after some boundary. A rule moves that boundary
        left by the size of its left token if its right token can directly follow the boundary. One
        pass over the rules in rank order finds how far back each token can occur in that position.
        """
        sizes = token_sizes.tolist()
        lookaheads = [0] * len(sizes)
        for left, right, merged in self._rules.tolist():
            lookaheads[left] = max(lookaheads[left], lookaheads[right] + sizes[left])
            lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
        return max(lookaheads)

    def apply(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids for each pre-token. Pre-tokens must be non-empty.

        Each pass applies the highest-priority matching rule to every unfinished pre-token.
        """
        data, offsets = flatten_binary_array(pretokens)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols = np.insert(symbols, offsets[1:], _GAP)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        source_indices = np.arange(len(symbols), dtype=np.int32)
        result = np.full(len(symbols), -1, np.int32)
        while symbols.size:
            bounds = np.concatenate([[0], np.flatnonzero(symbols == _GAP) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), bounds[1:] - bounds[:-1]
            )
            is_active = min_ranks != self._no_rule
            finished = np.flatnonzero(~is_active)
            result[source_indices[finished]] = symbols[finished]

            left = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[left], ranks[left], is_active[left + 1] = (
                self._rules[ranks[left], 2],
                -1,
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            source_indices = source_indices[active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        result = result[result >= 0]
        separators = np.flatnonzero(result == _GAP)
        return build_list_array(
            result[result != _GAP],
            np.append(0, separators - np.arange(len(separators))),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        slots = self._home_slots(keys)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (ranks != self._no_rule) & (self._pairs.take(ranks) != keys)
        )
        while collisions.size:
            slots[collisions] += 1
            ranks[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (probed != self._no_rule) & (self._pairs[probed] != keys[collisions])
            ]
        return ranks

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * _FIBONACCI_MULTIPLIER
        hashes >>= np.uint64(64 - self._slot_bits)
        return hashes.view(np.int64)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, as in "aaaa"."""
    overlaps = np.concatenate([[False], positions[1:] == positions[:-1] + 1])
    if not overlaps.any():
        return positions
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, positions))
    return positions[(positions - run_starts) % 2 == 0]
