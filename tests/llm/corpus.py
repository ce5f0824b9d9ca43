"""Builders for small test corpora. All words and documents are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.sources.tables import inline_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and temporary column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "key _key _salt _rest _item _scale _stratum _possible _may_repeat _filter_word hash chunk at "
    "fingerprint leader component_id score lang_pred kept n_words base_failed ids decoded digest "
    "license removed_chars sequence_id offset shard slot row draw rank target _spans _lines a.b"
).split()


def words(rng: Random, count: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate `count` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)
    )


def lines(rng: Random, count: int) -> list[str]:
    """Generate `count` random eight-word sentences, which are distinct in practice."""
    return [words(rng, 8) + "." for _ in range(count)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    return inline_table(spark, records, DOCUMENT_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CLASHING_NAMES`."""
    return rows.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, duplicate rows, and null and duplicate IDs."""
    rng = Random(11)
    duplicate_text = "\n".join(lines(rng, 5))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, "\n".join(lines(rng, 9_000))),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, words(rng, 40)),
        (6, words(rng, 40)),
        (None, words(rng, 40)),
        (None, words(rng, 40)),
        (-7, "Ünï 数字 🎰\x00 ΟΔΟΣ İ e\u0301"),
    ]


def read_sample_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
