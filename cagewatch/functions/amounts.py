"""Decimal money types and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
