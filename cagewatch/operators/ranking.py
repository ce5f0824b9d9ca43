"""Select the top N rows per key.

Spark applies a filter on ``row_number`` to every input partition before the shuffle, so each task
shuffles only a few rows even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``."""
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window_spec)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. List the most selective key column first for a faster sort."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
