"""Date utilities. Timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.functions.ranges import coarsen_ranges, merge_ranges


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


@dataclass(frozen=True, order=True)
class DateRange:
    """An inclusive range of dates."""

    start: date
    end: date

    @classmethod
    def ending(cls, end: date, days: int) -> DateRange:
        """Return the range of ``days`` days that ends on ``end``."""
        return cls(add_days(end, 1 - days), end)

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.start.toordinal(), self.end.toordinal() + 1)
        )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether a date or timestamp column is in the range."""
        return build_date_range_filter([self], column)


ALL_DAYS = DateRange(date.min, date.max)


def build_date_range_filter(
    ranges: Iterable[DateRange], column: str, end_column: str | None = None
) -> Column:
    """Build an exact filter for rows in any date range, with coarse bounds for predicate pushdown.

    With ``end_column``, a row matches if its ``column`` to ``end_column`` span overlaps a range.
    """
    end_column = end_column or column
    exact = merge_ranges(
        (r.start.toordinal(), r.end.toordinal()) for r in ranges if r.start <= r.end
    )
    coarse = [
        DateRange(*map(date.fromordinal, bounds)) for bounds in coarsen_ranges(exact)
    ]
    pushdown_sql = (
        " OR ".join(_build_overlap_predicate(r, column, end_column) for r in coarse)
        or "false"
    )
    if len(coarse) == len(exact):
        return F.expr(pushdown_sql)
    gaps = ", ".join(
        f"(DATE '{date.fromordinal(end + 1)}' AS opens, DATE '{date.fromordinal(start)}' AS closes)"
        for (_, end), (start, _) in itertools.pairwise(exact)
    )
    in_gap = f"exists(array({gaps}), gap -> `{column}` >= gap.opens AND `{end_column}` < gap.closes)"
    return F.expr(f"({pushdown_sql}) AND NOT {in_gap}")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in sorted order, clamped to Python's date range."""
    clamped_date = (
        f"least(greatest(to_date({column}), DATE '{date.min}'), DATE '{date.max}')"
    )
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return sorted(
        day for (day,) in non_null_df.selectExpr(clamped_date).distinct().collect()
    )


def _build_overlap_predicate(
    dates: DateRange, start_column: str, end_column: str
) -> str:
    """Build overlap SQL. ``date.min`` and ``date.max`` mean unbounded: Spark's range is wider."""
    lower = (
        "true" if dates.start == date.min else f"`{end_column}` >= DATE '{dates.start}'"
    )
    upper = (
        "true"
        if dates.end == date.max
        else f"`{start_column}` < DATE '{add_days(dates.end, 1)}'"
    )
    return f"{lower} AND {upper}"


def date_literal(day: date) -> Column:
    """Return a date literal that is exact for every year from 1 to 9999."""
    return F.expr(f"DATE '{day}'")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
