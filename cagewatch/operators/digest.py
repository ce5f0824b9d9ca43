"""SHA-256 digests over the sorted ids of arbitrarily large groups."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cagewatch.operators.skew import SLICE_COLUMN, hot_key_rows, assign_ordered_slices
from cagewatch.workspace import materialize

_IDS_PER_CHUNK = 1_000


@dataclass(frozen=True)
class GroupDigest:
    """Aggregates ``summaries`` by the ``keys`` and ``head`` columns, and adds a ``digest``.

    The digest is the hex SHA-256 of the ``head`` columns followed by all ids with the same keys,
    sorted lexicographically. It is null if any ``head`` column is null. Duplicate ids are kept and
    null ids are skipped. Both methods return the same rows.
    """

    keys: Sequence[str]
    head: Sequence[str]
    id_column: str
    summaries: Sequence[Column]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Compute digests in memory. Faster, but each group's ids must fit in a single task."""
        ids = F.flatten(F.collect_list("_ids").over(Window.partitionBy(*self.keys)))
        return (
            self._summarized(df, F.collect_list(self.id_column).alias("_ids"))
            .withColumn(
                "digest",
                F.sha2(F.concat(self._head_text, _concat_sorted_ids(ids)), 256),
            )
            .drop("_ids")
        )

    def streamed(self, df: DataFrame) -> DataFrame:
        """Compute digests for groups of any size using a distributed sort of the ids."""
        df = materialize(df)
        hash_inputs = df.select(
            *self.keys,
            self._head_text.alias("_head"),
            F.col(self.id_column).cast("string").alias("_id"),
        )
        return (
            self._summarized(df)
            .withColumn("_head", self._head_text)
            .join(
                _compute_chunked_digests(hash_inputs, self.keys),
                [*self.keys, "_head"],
                "left",
            )
            .drop("_head")
        )

    @property
    def _head_text(self) -> Column:
        return F.concat(*[F.col(name).cast("string") for name in self.head])

    def _summarized(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(*dict.fromkeys([*self.keys, *self.head])).agg(
            *self.summaries, *extra_aggs
        )


def _concat_sorted_ids(ids: Column) -> Column:
    return F.array_join(F.sort_array(ids.cast("array<string>")), "")


def _compute_chunked_digests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort and concatenate ids into small chunks in parallel, then hash the chunks incrementally.

    SHA-256 cannot be parallelized, so a group's chunks still pass through a single hasher. That
    step is limited only by hash throughput and holds just one batch of chunks in memory.
    """
    chunk_size = min(_IDS_PER_CHUNK, hot_key_rows(df.sparkSession))
    chunks = (
        assign_ordered_slices(df.select(*keys, "_id"), [*keys, "_id"], chunk_size)
        .groupBy(SLICE_COLUMN, *keys)
        .agg(_concat_sorted_ids(F.collect_list("_id")).cast("binary").alias("text"))
    )
    headers = df.groupBy(*keys).agg(
        F.lit(-1).alias(SLICE_COLUMN), F.collect_set("_head").alias("heads")
    )
    sorted_chunks = (
        headers.unionByName(chunks, allowMissingColumns=True)
        .repartition(*keys)
        .sortWithinPartitions(*keys, SLICE_COLUMN)
        .select(F.struct(*keys).alias("group"), "heads", "text")
    )

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = itertools.chain.from_iterable(
            zip(*batch.columns) for batch in batches
        )
        for group, group_records in itertools.groupby(
            records, key=lambda record: record[0]
        ):
            _, prefixes, _ = next(group_records)
            hashers = {
                prefix: hashlib.sha256(prefix.encode()) for prefix in prefixes.as_py()
            }
            for _, _, text in group_records:
                for hasher in hashers.values():
                    hasher.update(text.as_buffer())
            for prefix, hasher in hashers.items():
                digest = hasher.hexdigest()
                yield pa.record_batch(
                    {"group": [group], "_head": [prefix], "digest": [digest]}
                )

    schema = sorted_chunks.schema[:1].add("_head", "string").add("digest", "string")
    return sorted_chunks.mapInArrow(hash_groups, schema).select(
        "group.*", "_head", "digest"
    )
