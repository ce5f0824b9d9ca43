"""Tests for the size of Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from cagewatch.llm.texts import ARROW_BATCH_SETTING, BLOCK_BYTES, use_small_batches


def test_large_partition_is_split_into_block_sized_batches(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def get_max_batch_bytes() -> int:
        text = F.repeat(F.format_string("%05d", "id"), 2_000)
        return session.range(0, 2_000, 1, 1).select(F.max(batch_bytes(text))).first()[0]

    session = spark.newSession()
    assert get_max_batch_bytes() > 4 * BLOCK_BYTES
    use_small_batches(session)
    assert get_max_batch_bytes() < 1.1 * BLOCK_BYTES


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(ARROW_BATCH_SETTING) == "32m"
