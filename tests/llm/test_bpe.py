"""Tests for the streaming BPE encoder and decoder against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import itertools
import json
import subprocess
import sys
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers

from cagewatch.llm.bpe import (
    BpeCodec,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    encode_and_decode,
)
from cagewatch.llm.merges import BYTE_CHARACTERS
from cagewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trips
from cagewatch.sources.tables import inline_table
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows

_FRAGMENTS = [
    *" '\n\t\r\x0b\x1c\x85\xa0\u2003\u200b\x00aSs.!7²٣é数🎰\u0301\U000e0041",
    *["  ", "'s", "'ll", "'re", "ve", "l", "the", "<|endoftext|>", "<|endof", "|>"],
]


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(tokenizer_dir) -> BpeCodec:
    return BpeCodec(tokenizer_dir / BYTE_TOKENIZER)


def _make_tokenizer(merges: list[tuple[str, str]]) -> Tokenizer:
    """Build a byte-level BPE tokenizer from a synthetic merge list."""
    tokens = [*BYTE_CHARACTERS, *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _encode_streaming(vocabulary: Vocabulary, word: str, step: int = 1) -> list[int]:
    """Encode one pre-token in `step`-byte chunks, asserting that encoder state stays bounded."""
    data = np.frombuffer(word.encode(), np.uint8)
    encoder = StreamEncoder(vocabulary)
    ids = []
    for chunk in np.split(data, range(step, len(data), step)):
        ids += itertools.chain.from_iterable(
            encoder.feed(chunk, np.zeros(len(chunk), bool))
        )
        assert len(encoder.pending) < vocabulary.lookahead + vocabulary.sizes.max()
    return [*ids, *encoder.finish()]


@pytest.mark.parametrize(("window_bytes", "count"), [(1, 25), (7, 150), (2**21, 4_000)])
def test_encoding_is_independent_of_window_boundaries(
    tokenizer_dir, library, window_bytes, count
):
    rng = Random(window_bytes)
    texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]
    codec = BpeCodec(tokenizer_dir / BYTE_TOKENIZER, window_bytes)
    ids = codec.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode_ids(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "alphabet", ["a", "-=", "ÃÂ", "etaoinshr", "0123456789", "数字語"]
)
def test_encodes_long_word_in_constant_memory(codec, library, alphabet):
    word = "".join(Random(1).choices(alphabet, k=9_001))
    expected = library.encode(word).ids
    assert _encode_streaming(codec.vocabulary, word, step=499) == expected
    assert codec.encode_texts(pa.array([word])).to_pylist() == [expected]


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    letters = "abcdefghijkl"
    tokenizer = _make_tokenizer(list(itertools.pairwise(letters))[::-1])
    vocabulary = Vocabulary(json.loads(tokenizer.to_str()))
    assert tokenizer.encode(letters).ids[0] != tokenizer.encode(letters[:-1]).ids[0]
    assert vocabulary.lookahead == len(letters) - 1
    assert _encode_streaming(vocabulary, letters) == tokenizer.encode(letters).ids
    vocabulary.lookahead -= 1
    assert _encode_streaming(vocabulary, letters) != tokenizer.encode(letters).ids


@pytest.mark.parametrize("seed", range(8))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng, merges = Random(seed), {}
    while len(merges) < 25:
        left, right = rng.choices([*"abc" * 4, *merges], k=2)
        merges.setdefault(left + right, (left, right))
    tokenizer = _make_tokenizer(list(merges.values()))
    word = "".join(rng.choices("abc", k=150))
    assert (
        _encode_streaming(Vocabulary(json.loads(tokenizer.to_str())), word)
        == tokenizer.encode(word).ids
    )


def test_stream_decoder_matches_reference_on_invalid_utf8(codec, library):
    rng = Random(4)
    decoder = StreamDecoder(codec.vocabulary)
    for _ in range(500):
        ids = rng.choices([*range(90, 256), 50_256, 60_000], k=rng.randrange(9))
        parts = [decoder.feed(np.array([token])) for token in ids]
        assert "".join(parts) + decoder.finish() == library.decode(
            ids, skip_special_tokens=False
        )


def test_edge_case_rows_round_trip(spark, odd_docs, codec, library):
    actual = encode_and_decode(odd_docs, codec).collect()
    assert Counter((row.doc_id, row.decoded, *row.ids) for row in actual) == Counter(
        (doc_id, text or "", *library.encode(text or "").ids)
        for doc_id, text in edge_case_rows()
    )
    assert encode_and_decode(documents(spark, []), codec).collect() == []


def test_decodes_stored_ids_independently(spark, codec):
    records = [
        {"ids": None},
        {"ids": []},
        {"ids": [15_496, None, -1, 995], "text": "Hello world"},
    ]
    stored_df = inline_table(spark, records, "ids array<int>, text string")
    actual = stored_df.select(codec.decode("ids"), codec.encode("text")).collect()
    assert actual == [("", []), ("", []), ("Hello world", [15_496, 995])]


def test_pickled_codec_works_without_package_installed(codec):
    script = (
        "import pickle, sys, pyarrow; sys.modules['cagewatch'] = None;"
        "pickle.load(sys.stdin.buffer).encode_texts(pyarrow.array(['a text']))"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(codec), check=True
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(tokenizer_dir / WORD_TOKENIZER)


def test_sample_corpus_digests_match_reference(spark, samples, library, capsys):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_sample_rows(samples / "sf0.001", "documents"):
        ids = library.encode(row["text"]).ids
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (row["doc_id"], len(ids), sha256_hex(ids_csv), sha256_hex(row["text"]))
        )
    result_df = token_round_trips(spark, str(samples / "sf0.001"))
    result_df.explain()
    assert capsys.readouterr().out.count("encode_and_decode(") == 1
    assert sorted(result_df.collect()) == expected
