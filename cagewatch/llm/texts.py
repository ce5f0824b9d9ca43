"""What the corpus operators share: how a text is read and how a document is told from others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession, functions as F

from cagewatch.llm.arrays import iter_bounded_slices

BLOCK_BYTES = 2**22
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Have a session that sets no Arrow batch size send Python about one block at a time.

    Every task holds several copies of a batch outside the heap, where Spark cannot spill them.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)


def to_valid_utf8(text: Column | str = "text") -> Column:
    """The text as valid UTF-8. Null counts as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """A struct that identifies a document and sorts by ``doc_id``, with null ids last.

    It includes a hash of the text, so rows that lack an id or share one stay apart unless their
    texts are equal too.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def map_texts(
    text: Column | str,
    work: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``work`` to blocks of whole texts, given as UTF-8, for one result per text.

    A block holds at most ``block_bytes``, or a single longer text, so a task's working memory does
    not depend on the session's Arrow batch size.
    """

    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), block_bytes
            ):
                yield work(texts[block])

    in_blocks.__name__ = work.__name__
    return F.arrow_udf(in_blocks, result_type)(to_valid_utf8(text).cast("binary"))
