"""Exact nearest-neighbor search over binary codes by Hamming distance.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each
block is searched against each shard's multi-index, and the exact per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.llm.arrays import expand_ranges, flatten_binary_array
from cagewatch.llm.multi_index import MAX_CODE_BYTES, MultiIndex
from cagewatch.operators.ranking import top_per_key
from cagewatch.operators.skew import salted_join
from cagewatch.workspace import scratch_table

# Below this many queries per block, rebuilding a shard's index to use an idle core is not worth it.
_MIN_BLOCK_ROWS = 500


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to one bit per component (1 if positive), packed into bytes MSB first.

    Null and NaN components map to 0. A null or empty vector returns null.
    """

    def sign_bit(position: Column) -> Column:
        component = F.nanvl(F.get(vector, position), F.lit(0.0))
        return F.when(component > 0, 1).otherwise(0)

    def byte_as_hex(start: Column) -> Column:
        return F.lpad(
            F.hex(sum(sign_bit(start + n) * 2 ** (7 - n) for n in range(8))), 2, "0"
        )

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0, F.unhex(F.array_join(F.transform(starts, byte_as_hex), ""))
    )


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = 1_000_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows per query as query_id, rank, neighbor_id and distance.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ranks start
    at 1, ties are broken by lowest id, and a corpus smaller than ``k`` yields fewer rows. A query
    that is in the corpus matches itself. Shorter codes are right-padded with zero bits. Rows with a
    null id or a null or empty code are dropped, and both inputs are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = scratch_table(_select_valid_codes(queries))
    query_codes = valid_queries.select("code").distinct()
    # Among rows that share a code, only the k lowest ids can appear in any result.
    corpus_codes = scratch_table(
        top_per_key(_select_valid_codes(corpus), ["code"], ["id"], k, "copy").drop(
            "copy"
        )
    )
    query_count, query_width = _get_code_dimensions(query_codes)
    corpus_count, corpus_width = _get_code_dimensions(corpus_codes)
    width = max(query_width, corpus_width)
    if width > MAX_CODE_BYTES:
        raise ValueError(f"Codes may have at most {MAX_CODE_BYTES} bytes.")

    num_shards = max(math.ceil(corpus_count / shard_rows), 1)
    cores_per_shard = corpus.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(
        math.ceil(query_count / block_rows),
        min(cores_per_shard, query_count // _MIN_BLOCK_ROWS),
        1,
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        indices = distances = np.empty((len(block), 0), np.int64)
        if len(block) and len(shard):
            indices, distances = MultiIndex(_build_code_matrix(shard, width)).nearest(
                _build_code_matrix(block, width), k
            )
        return pa.table(
            {
                "code": block["code"].take(
                    np.arange(len(block)).repeat(indices.shape[1])
                ),
                "neighbor_id": shard["id"].take(indices.ravel()),
                "distance": distances.ravel().astype(np.int32),
            }
        )

    candidates = (
        _build_join_tiles(query_codes, "block", num_blocks, "shard", num_shards)
        .groupBy("shard", "block")
        .cogroup(
            _build_join_tiles(
                corpus_codes, "shard", num_shards, "block", num_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, "code binary, neighbor_id bigint, distance int")
    )
    neighbors = top_per_key(
        candidates, ["code"], ["distance", "neighbor_id"], k, "rank"
    )
    return salted_join(valid_queries, neighbors, ["code"], spread_by=["id"]).select(
        F.col("id").alias("query_id"), "rank", "neighbor_id", "distance"
    )


def _select_valid_codes(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("id").isNotNull() & (F.length("code") > 0))
    return valid_df.select(F.col("id").cast("long"), "code").distinct()


def _get_code_dimensions(df: DataFrame) -> tuple[int, int]:
    """Return the number of codes and the maximum code length in bytes."""
    return tuple(df.selectExpr("count(*)", "coalesce(max(length(code)), 0)").first())


def _build_join_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows into buckets by code, and replicate them for every bucket of the other side."""
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.xxhash64("code"), F.lit(num_buckets)).cast("int")
    )
    return bucketed_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _build_code_matrix(table: pa.Table, width: int) -> np.ndarray:
    data, offsets = flatten_binary_array(table["code"].combine_chunks())
    matrix = np.zeros((len(table), width), np.uint8)
    matrix[expand_ranges(np.zeros(len(table), np.int64), np.diff(offsets))] = data
    return matrix
