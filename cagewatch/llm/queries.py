"""Named queries that run each corpus operator on a full table with its default settings.

Like the other named queries, each takes a Spark session and the directory containing the tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.llm.bpe import BpeCodec, encode_and_decode
from cagewatch.llm.extraction import extract_main_text
from cagewatch.llm.hamming_search import find_nearest_neighbors, sign_code
from cagewatch.llm.language import LanguageModel, fit_language_model, identify_languages
from cagewatch.llm.licenses import scan_licenses
from cagewatch.llm.line_dedup import remove_repeated_chunks
from cagewatch.llm.packing import split_into_pieces, pack_pieces
from cagewatch.llm.quality import calibrate, apply_quality_rules
from cagewatch.llm.sharding import assign_shards
from cagewatch.llm.simhash import find_near_duplicate_groups
from cagewatch.llm.texts import use_small_batches, to_valid_utf8
from cagewatch.llm.token_ids import token_bytes
from cagewatch.operators.skew import ensure_parallelism
from cagewatch.workspace import scratch_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NEIGHBOURS = 10
QUERY_STRIDE = 20
SHARDS = 24
RECORD_HEADER_BYTES = 8

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_HOLDOUT_PREDICATE = "crc32(cast(doc_id AS string)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, configuring the session for text data with `use_small_batches`."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fit_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit a language identification model on ``documents``, excluding the 20% holdout set."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return identify_languages(docs, fit_corpus_language_model(spark, data_dir)).select(
        "doc_id", F.expr(_HOLDOUT_PREDICATE).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches or cites."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    codec = BpeCodec(_get_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    return encode_and_decode(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen multi-line chunks removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(
        ensure_parallelism(read_table(spark, data_dir, "documents")), tokenizer_dir
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    ids = token_bytes(
        "text", _get_tokenizer_path(tokenizer_dir, WORD_TOKENIZER), END_OF_DOCUMENT
    )
    pieces = split_into_pieces(docs.select("doc_id", ids.alias("ids")), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using cutoffs calibrated by language."""
    docs = read_table(spark, data_dir, "documents")
    thresholds = calibrate(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(ensure_parallelism(docs), thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(ensure_parallelism(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings for every 20th id, by Hamming distance between sign bits."""
    codes = scratch_table(
        read_table(spark, data_dir, "embeddings").select(
            F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
        )
    )
    return find_nearest_neighbors(
        codes.filter(F.col("id") % QUERY_STRIDE == 0), codes, NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a uniform shuffle, balancing shards by row count."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(to_valid_utf8()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(to_valid_utf8()).alias("text_crc32"),
    )
    return assign_shards(scratch_table(records), SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, filename)
