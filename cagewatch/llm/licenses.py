"""License detection by hashing normalized text, using only built-in Spark functions.

The corpus and the known licenses are normalized the same way and joined on their SHA-256 digests.
Only one small row per document is shuffled, never the text itself.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cagewatch.llm.license_texts import FULL_TEXT_DIGESTS, get_known_licenses
from cagewatch.llm.texts import document_key, to_valid_utf8
from cagewatch.sources.tables import inline_table

# Maps each spelling variant, given as a stem, to its canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Indentation and comment markers at the start of a line.
_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n(©]*+"
# A wrapped line can also start with "copyright", so check the next word to identify real notices.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\h++(?!(?:notices?|holders?|owners?|laws?|licen[cs]es?|and|or)\b)(?=\S)"
    r"|©|\(c\)\h*+(?=\d{4}|copyright))"
    r"[^\n]*+(?:\n\W*+all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-h])[.)](?=\h)"
_IGNORED_TEXT_PATTERN = (
    rf"(?md){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)


def scan_licenses(
    docs: DataFrame,
    known: Mapping[str, Iterable[str]] | None = None,
    known_digests: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Match each document against the ``known`` texts and ``known_digests`` of each license.

    Uses the built-in catalog if neither is given. To get a license's digest, scan its text.

    Returns ``doc_id``, the ``digest`` of the full normalized text, the ``license`` with that digest
    (the first by name, or null), and ``licenses``, a sorted array of all licenses matching the full
    text or an entire line. Matching ignores case, whitespace, punctuation, list numbers, copyright
    lines and `SPELLING_VARIANTS`, and is otherwise exact.

    Null and empty texts get the digest of the empty string and never match. Rows with the same id
    and text are deduplicated. Null ids are kept, and other columns are ignored.
    """
    if known is None and known_digests is None:
        known = get_known_licenses()
        known_digests = FULL_TEXT_DIGESTS
    # The broadcast holds at most one row per catalog entry, regardless of corpus size.
    catalog = F.broadcast(
        _build_license_catalog(docs.sparkSession, known or {}, known_digests or {})
    )
    full_text_and_lines = F.concat(F.array(F.array_join("lines", "")), "lines")
    is_full_text = F.col("place") == 0
    return (
        _canonicalize_lines(docs, document_key())
        .select("key", F.posexplode(full_text_and_lines).alias("place", "unit"))
        .select("key", "place", F.sha2("unit", 256).alias("digest"))
        .join(catalog, "digest", "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy("key")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_text, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select("key.doc_id", "digest", "license", "licenses")
    )


def _build_license_catalog(
    spark: SparkSession,
    texts: Mapping[str, Iterable[str]],
    digests: Mapping[str, Iterable[str]],
) -> DataFrame:
    """Build the (``license``, ``digest``) lookup table, excluding the digest of empty text."""

    def to_dataframe(entries: Mapping[str, Iterable[str]], column: str) -> DataFrame:
        records = [
            {"license": name, column: entry}
            for name in entries
            for entry in entries[name]
        ]
        return inline_table(spark, records, f"license string, {column} string")

    return (
        _canonicalize_lines(to_dataframe(texts, "text"), F.col("license"))
        .selectExpr("key AS license", "sha2(array_join(lines, ''), 256) AS digest")
        .union(to_dataframe(digests, "digest"))
        .filter("digest != sha2('', 256)")
    )


def _canonicalize_lines(df: DataFrame, key: Column) -> DataFrame:
    """Return each row's ``key`` and normalized text ``lines``, keeping only letters and digits."""
    cleaned_text = F.regexp_replace(F.lower(to_valid_utf8()), _IGNORED_TEXT_PATTERN, "")
    cleaned_text = F.regexp_replace(
        cleaned_text, r"copyright(\W++)owner", "copyright$1holder"
    )
    alnum_text = F.regexp_replace(
        _normalize_spelling(F.col("wording")), r"[^a-z\n\p{L}\p{N}]+", ""
    )
    return df.select(key.alias("key"), cleaned_text.alias("wording")).select(
        "key", F.split(alnum_text, "\n").alias("lines")
    )


def _normalize_spelling(text: Column) -> Column:
    normalized = text
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    # Most texts contain no variants, and checking for one is much faster than replacing it.
    has_variant = functools.reduce(operator.or_, map(text.contains, SPELLING_VARIANTS))
    return F.when(has_variant, normalized).otherwise(text)
