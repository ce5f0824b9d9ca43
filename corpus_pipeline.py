"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the columns of ``documents`` and drop any others. Nulls, long texts and duplicate rows
are handled as each operator documents, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.llm.language import filter_by_language_score
from cagewatch.llm.line_dedup import remove_repeated_chunks
from cagewatch.llm.quality import calibrate, apply_quality_rules
from cagewatch.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    fit_corpus_language_model,
    build_packing_plan,
    read_table,
)
from cagewatch.llm.simhash import drop_near_duplicates
from cagewatch.workspace import scratch_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    thresholds = calibrate(docs, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(docs, thresholds).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one known language."""
    return filter_by_language_score(
        docs.select(*DOCUMENT_COLUMNS), fit_corpus_language_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text chunks and drop documents that become empty as a result."""
    return (
        remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
        .filter("removed_chars = 0 OR text != ''")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null text contributes only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
