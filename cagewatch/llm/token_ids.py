"""Tokenize text for packing with any tokenizer file, storing ids as little-endian uint32."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer

from cagewatch.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    sizes_to_offsets,
)
from cagewatch.llm.merges import MergeList
from cagewatch.llm.pretokens import get_character_classes, find_pretoken_starts
from cagewatch.llm.texts import map_texts

ID_BYTES = 4

# Normalization and pre-tokenization steps used by lowercasing word-level BPE tokenizers.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Outside these ranges (Latin, Cyrillic, dashes and quotes), NFC normalization and lowercasing
# can depend on adjacent characters or on the Unicode version.
_COMPLEX_CHAR_PATTERN = "[^!-~¡-įı-ſЀ-џ‐-‧]"
_MAX_PLAIN_WORD_BYTES = 128


def token_bytes(
    text: Column | str, tokenizer_file: str | Path, end_id: int | None = None
) -> Column:
    """Encode the full text to the same ids as the ``tokenizers`` library, followed by ``end_id``.

    No other tokens are added, and there is no truncation or padding. Null text is treated as empty.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    description = json.loads(tokenizer_json)
    tokenizer = _LibraryTokenizer(tokenizer_json)
    if _supports_per_word_encoding(description):
        tokenizer = _WordTokenizer(description, tokenizer)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(tokenizer.encode(texts.cast(pa.string())))
        return build_binary_array(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES)

    ids = map_texts(text, tokenize, "binary")
    return (
        ids
        if end_id is None
        else F.concat(ids, F.lit(end_id.to_bytes(ID_BYTES, "little")))
    )


class _LibraryTokenizer:
    """Wraps a ``tokenizers`` tokenizer that each task loads lazily on first use."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._loaded: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._source)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        encode = self._loaded.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


class _WordTokenizer:
    """Encodes each distinct word in a block once, for tokenizers that drop all whitespace.

    Plain words use much faster vectorized BPE merges; other words fall back to the library.
    """

    def __init__(self, description: Mapping, fallback: _LibraryTokenizer) -> None:
        self._merges = MergeList(description["model"])
        self._specials = [token["content"] for token in description["added_tokens"]]
        self._classes = get_character_classes()
        self._library = fallback

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        is_plain = self._is_plain(dict_encoded.dictionary)
        id_arrays = [self._encode_plain(dict_encoded.dictionary.filter(is_plain))]
        if not is_plain.all():
            id_arrays.append(
                self._library.encode(dict_encoded.dictionary.filter(~is_plain))
            )
        index_map = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        ids, offsets = flatten_list_array(
            pa.concat_arrays(id_arrays).take(index_map[dict_encoded.indices.to_numpy()])
        )
        return build_list_array(
            ids, offsets[sizes_to_offsets(words.value_lengths().to_numpy())]
        )

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        fallback_masks = [
            pc.match_substring_regex(words, _COMPLEX_CHAR_PATTERN),
            pc.greater(pc.binary_length(words), _MAX_PLAIN_WORD_BYTES),
            *(
                pc.match_substring(words, special_token)
                for special_token in self._specials
            ),
        ]
        return ~np.any([np.asarray(mask) for mask in fallback_masks], axis=0)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        data, word_offsets = flatten_binary_array(pc.utf8_lower(words))
        starts = find_pretoken_starts(
            data, word_offsets, self._classes, lone_digits=True
        )
        pretoken_offsets = np.append(np.flatnonzero(starts), len(data))
        dict_encoded = build_binary_array(data, pretoken_offsets).dictionary_encode()
        ids, offsets = flatten_list_array(
            self._merges.apply(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return build_list_array(
            ids, offsets[pretoken_offsets.searchsorted(word_offsets)]
        )


def _supports_per_word_encoding(description: Mapping) -> bool:
    model = description["model"]
    return (
        (description.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (description.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_PRETOKENIZERS
        and model.get("type") == "BPE"
        and not any(
            token["normalized"] or token["content"].split() != [token["content"]]
            for token in description["added_tokens"]
        )
    )
