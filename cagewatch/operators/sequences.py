"""Window functions over ordered rows that never put all rows of a hot key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cagewatch.operators.ranking import top_per_key
from cagewatch.operators.skew import (
    SLICE_COLUMN,
    HotKeys,
    hot_key_rows,
    assign_ordered_slices,
)
from cagewatch.workspace import materialize

# Negative for carry-in rows, so they sort before the slice's own rows, which have the value 0.
_CARRY_IN_COLUMN = "_lead_in"


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``previous`` and ``next`` values.

    ``value`` must not be null. Hot keys are split into slices, and the per-slice results are
    combined using each slice's row count and its first and last values.
    """

    def add_window_columns(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window_spec = Window.partitionBy(*partition_keys).orderBy(*order_by)
        return input_df.withColumns(
            {
                "position": F.row_number().over(window_spec).cast("long"),
                "previous": F.lag(value).over(window_spec),
                "next": F.lead(value).over(window_spec),
            }
        )

    if not hot_keys:
        return add_window_columns(df, keys)
    hot_df, non_hot_df = hot_keys.split(df)
    sliced_df = _materialize_slices(hot_df, [*keys, *order_by])
    slice_keys = [SLICE_COLUMN, *keys]
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundaries_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            F.count("*").alias("size"),
            F.min_by(value, F.struct(*order_by)).alias("head"),
            F.max_by(value, F.struct(*order_by)).alias("tail"),
        )
        .select(
            *slice_keys,
            (F.sum("size").over(slice_window) - F.col("size")).alias("_offset"),
            F.lag("tail").over(slice_window).alias("_before"),
            F.lead("head").over(slice_window).alias("_after"),
        )
    )
    hot_result_df = (
        add_window_columns(sliced_df, slice_keys)
        .join(boundaries_df, slice_keys)
        .select(
            *df.columns,
            (F.col("position") + F.col("_offset")).alias("position"),
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("next", "_after").alias("next"),
        )
    )
    return hot_result_df.unionByName(add_window_columns(non_hot_df, keys))


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add each row's preceding non-null values within its key as ``lag_cols``, nearest first.

    Applied to the union of both sides of a lookup, this is an as-of join that generates no row
    pairs. Hot keys are split into slices, each seeded with the last values of the earlier slices.
    ``df`` is read more than once.
    """
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return _with_lagged_values(df, keys, order_by, value_col, lag_cols)
    hot_df, non_hot_df = hot_keys.split(df)
    sliced_df = _materialize_slices(hot_df, [*keys, *order_by]).withColumn(
        _CARRY_IN_COLUMN, F.lit(0)
    )
    seeded_df = sliced_df.unionByName(
        _compute_carry_in_values(sliced_df, keys, order_by, value_col, lag_cols),
        allowMissingColumns=True,
    )
    return (
        _with_lagged_values(
            seeded_df,
            [SLICE_COLUMN, *keys],
            [_CARRY_IN_COLUMN, *order_by],
            value_col,
            lag_cols,
        )
        .filter(F.col(_CARRY_IN_COLUMN) == 0)
        .drop(SLICE_COLUMN, _CARRY_IN_COLUMN)
        .unionByName(
            _with_lagged_values(non_hot_df, keys, order_by, value_col, lag_cols)
        )
    )


def _materialize_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        assign_ordered_slices(df, order_by, hot_key_rows(df.sparkSession))
    )


def _with_lagged_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: F.expr(f"lag(`{value_col}`, {offset}) IGNORE NULLS").over(window_spec)
            for offset, name in enumerate(lag_cols, start=1)
        }
    )


def _compute_carry_in_values(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Return the last non-null values before each slice, using only a few rows per slice."""
    slice_keys = [SLICE_COLUMN, *keys]
    non_null_df = sliced_df.filter(F.col(value_col).isNotNull())
    tails_df = top_per_key(
        non_null_df, slice_keys, [F.desc(c) for c in order_by], len(lag_cols), "_place"
    )
    start_markers_df = (
        sliced_df.select(*slice_keys).distinct().withColumn(_CARRY_IN_COLUMN, F.lit(-1))
    )
    boundaries_df = tails_df.unionByName(start_markers_df, allowMissingColumns=True)
    return (
        _with_lagged_values(
            boundaries_df,
            keys,
            [SLICE_COLUMN, _CARRY_IN_COLUMN, *order_by],
            value_col,
            lag_cols,
        )
        .filter(F.col(_CARRY_IN_COLUMN) < 0)
        .select(
            *slice_keys,
            F.posexplode(F.array(*lag_cols)).alias(_CARRY_IN_COLUMN, value_col),
        )
        .withColumn(_CARRY_IN_COLUMN, -1 - F.col(_CARRY_IN_COLUMN))
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of the integer column ``value_col`` over the whole table.

    Slices are summed in parallel, and a window over their totals gives each slice's offset.
    """
    sliced_df = _materialize_slices(df, order_by)
    slice_total = F.sum(value_col)
    offsets_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        (F.sum(slice_total).over(Window.orderBy(SLICE_COLUMN)) - slice_total).alias(
            "_offset"
        )
    )
    cumulative_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, SLICE_COLUMN)
        .withColumn(
            output_col, F.col("_offset") + F.sum(value_col).over(cumulative_window)
        )
        .drop(SLICE_COLUMN, "_offset")
    )
