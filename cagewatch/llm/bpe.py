"""Streaming byte-level BPE encoder with bounded lookahead, and the matching decoder.

Each task streams all its texts through one encoder, one window of bytes at a time. Between windows
the encoder buffers only the bytes whose tokens could still change, so it uses constant memory
regardless of word length. No shuffle is required.
"""

from __future__ import annotations

import codecs
import itertools
import json
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    sizes_to_offsets,
)
from cagewatch.llm.merges import BYTE_CHARACTERS, MergeList
from cagewatch.llm.pretokens import get_character_classes, find_pretoken_starts_in_range
from cagewatch.llm.texts import map_texts

WINDOW_BYTES = 2**21

# Longer pre-tokens are fed in chunks of this many bytes, since merging them whole would be slow.
_STRIDE_BYTES = 2**13
_TOKENS_PER_BATCH = 2**16


class Vocabulary:
    """The tokens, merges and lookahead of a byte-level tokenizer file."""

    def __init__(self, description: Mapping) -> None:
        _require_byte_level(description)
        special_tokens = {
            token["id"]: token["content"].encode()
            for token in description["added_tokens"]
        }
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in description["model"]["vocab"].items()
            if token_id not in special_tokens
        } | special_tokens
        self.merges = MergeList(description["model"])
        # The last entry is an empty sentinel that all unknown ids map to.
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self.specials = {
            token_bytes: token_id for token_id, token_bytes in special_tokens.items()
        }
        self.lookahead = max(
            1, self.merges.lookahead(self.sizes), *map(len, self.specials)
        )

    def tokenize(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids. Duplicates are merged once; special tokens map directly."""
        encoded = pretokens.dictionary_encode()
        special_indices = pc.index_in(
            encoded.dictionary, pa.array(self.specials, pa.binary())
        )
        special_ids = pa.array(
            [[n] for n in self.specials.values()], pa.list_(pa.int32())
        )
        regular_indices = np.arange(len(encoded.dictionary), dtype=np.int32) + len(
            self.specials
        )
        indices = pc.coalesce(special_indices, regular_indices).take(encoded.indices)
        return pa.concat_arrays(
            [special_ids, self.merges.apply(encoded.dictionary)]
        ).take(indices)


class StreamEncoder:
    """Encodes a byte stream as token ids, emitting each token as soon as it is stable.

    A token is stable once its pre-token has ended, or the vocabulary's lookahead has been read
    after it. The only state is the ``pending`` buffer, shorter than that lookahead plus one token.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pending = np.empty(0, np.uint8)

    def feed(self, data: np.ndarray, start_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Consume bytes and yield stable token ids. ``start_mask`` marks where pre-tokens begin."""
        bounds = np.concatenate([[0], np.flatnonzero(start_mask), [len(data)]])
        split_points = [
            split_point
            for i in np.flatnonzero(np.diff(bounds) > _STRIDE_BYTES)
            for split_point in range(
                bounds[i] + _STRIDE_BYTES, bounds[i + 1], _STRIDE_BYTES
            )
        ]
        for start, stop in itertools.pairwise([0, *split_points, len(data)]):
            yield self._advance(
                data[start:stop], start_mask[start:stop], self.vocabulary.lookahead
            )

    def finish(self) -> np.ndarray:
        """End the stream and flush the pending tokens."""
        return self._advance(np.empty(0, np.uint8), np.empty(0, bool), lookahead=0)

    def _advance(
        self, data: np.ndarray, start_mask: np.ndarray, lookahead: int
    ) -> np.ndarray:
        buffer = np.concatenate([self.pending, data])
        if not buffer.size:
            return np.empty(0, np.int32)
        starts = np.flatnonzero(start_mask) + len(self.pending)
        pretokens = build_binary_array(
            buffer, np.concatenate([[0], starts[starts > 0], [len(buffer)]])
        )
        tokens = self.vocabulary.tokenize(pretokens)
        tail_sizes = self.vocabulary.sizes[tokens[-1].values.to_numpy()]
        unstable_sizes = tail_sizes[tail_sizes.sum() - tail_sizes.cumsum() < lookahead]
        self.pending = buffer[len(buffer) - unstable_sizes.sum() :].copy()
        ids = tokens.flatten().to_numpy()
        return ids[: len(ids) - len(unstable_sizes)]


class StreamDecoder:
    """Decodes a stream of token ids into text.

    Buffers up to three bytes of an incomplete UTF-8 character between calls. Invalid byte sequences
    are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.spellings = vocabulary.spellings
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume token ids and return the characters they complete."""
        unknown_id = len(self.spellings) - 1
        data, _ = flatten_binary_array(
            self.spellings.take(np.minimum(ids.astype(np.uint64), unknown_id))
        )
        return self._advance(data.tobytes(), final=False)

    def finish(self) -> str:
        """Flush the pending bytes and reset the decoder for the next text."""
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text


class BpeCodec:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library.

    Special token strings in the input are encoded as those tokens. Special tokens are never added
    when encoding or skipped when decoding.
    """

    def __init__(
        self, tokenizer_file: str | Path, window_bytes: int = WINDOW_BYTES
    ) -> None:
        self.vocabulary = Vocabulary(json.loads(Path(tokenizer_file).read_bytes()))
        self.window_bytes = window_bytes
        self._classes = get_character_classes()

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        return map_texts(text, self.encode_texts, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null ids are skipped; a null array returns an empty string."""

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_ids(id_lists)

        return decode_ids(F.array_compact(F.coalesce(ids, F.array())))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, computed in one pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return map_texts(text, encode_and_decode, "ids array<int>, decoded string")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Stream a task's texts through one encoder, then split the token ids by text."""
        data, offsets = flatten_binary_array(texts)
        special_spans = self._special_spans(data, offsets)
        boundaries = np.sort(np.concatenate([offsets, special_spans.ravel()]))
        encoder = StreamEncoder(self.vocabulary)
        id_chunks = []
        for start in range(0, len(data), self.window_bytes):
            stop = min(start + self.window_bytes, len(data))
            start_mask = find_pretoken_starts_in_range(
                data, start, stop, boundaries, self._classes
            )
            for span_start, span_stop in special_spans[
                (special_spans[:, 0] < stop) & (special_spans[:, 1] > start)
            ]:
                start_mask[max(span_start + 1 - start, 0) : span_stop - start] = False
            id_chunks += encoder.feed(data[start:stop], start_mask)
        ids = np.concatenate([*id_chunks, encoder.finish()])
        return build_list_array(
            ids, sizes_to_offsets(self.vocabulary.sizes[ids]).searchsorted(offsets)
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Stream a task's id lists through one decoder."""
        ids, offsets = flatten_list_array(id_lists)
        decoder = StreamDecoder(self.vocabulary)
        texts = []
        for list_start, list_stop in itertools.pairwise(offsets.tolist()):
            batch_bounds = itertools.pairwise(
                [*range(list_start, list_stop, _TOKENS_PER_BATCH), list_stop]
            )
            parts = [decoder.feed(ids[start:stop]) for start, stop in batch_bounds]
            texts.append("".join([*parts, decoder.finish()]))
        return pa.array(texts, pa.string())

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of (start, end) byte offsets for each special token in the texts."""
        spans = []
        if longest_first := sorted(self.vocabulary.specials, key=len, reverse=True):
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, stop in itertools.pairwise(offsets.tolist()):
                spans += (
                    match.span() for match in pattern.finditer(data.data, start, stop)
                )
        return np.array(spans, np.int64).reshape(-1, 2)


def encode_and_decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add each text's token ``ids`` and the text ``decoded`` from them.

    Null text has no ids and decodes to an empty string. All rows are preserved, including
    duplicates, and existing columns with these names are replaced.
    """
    round_trip = codec.round_trip("text")
    return docs.withColumns(
        {"ids": round_trip["ids"], "decoded": round_trip["decoded"]}
    )


def _require_byte_level(description: Mapping) -> None:
    pre_tokenizer = description.get("pre_tokenizer") or {}
    is_standard = (
        description.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not description["model"].get("end_of_word_suffix")
    )
    unsupported_flags = "single_word", "lstrip", "rstrip"
    if not is_standard or any(
        t.get(flag) for t in description["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported."
        )
