"""Merge overlapping or nearby time spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_span_group(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    effective_end: Column,
    group_col: str,
) -> DataFrame:
    """Number each key's groups of connected spans from 1 in ``group_col`` (gaps and islands).

    A span joins the previous group if it starts at or before any earlier span's ``effective_end``.
    A key's spans are sorted in one task, so aggregate raw events to one span per time slot first.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(effective_end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.coalesce(F.col(start_col) > max_previous_end, F.lit(True))
    return spans_df.withColumn(group_col, is_group_start).withColumn(
        group_col, F.count_if(group_col).over(window_spec)
    )
