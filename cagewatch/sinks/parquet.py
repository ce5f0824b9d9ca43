"""Append-only Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.folders import list_child_names
from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.operators.key_filter import filter_possible_matches
from cagewatch.sources.specs import TableSpec
from cagewatch.sources.tables import inline_table

_MONTH = "month"


class AppendTable(Protocol):
    """An append-only table that reads as empty until its first write."""

    spec: TableSpec

    def read(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read the table, optionally filtered to ``days`` if it has a ``dated_by`` column."""

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter to rows whose ``searched_by`` value is in ``keys_df``, without a shuffle.

        The result may include false positives.
        """

    def highest(self, column: str) -> DataFrame:
        """Return values of ``column``, including at least its maximum."""

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, writing only the declared columns."""


@dataclass(frozen=True)
class ParquetTable:
    """An `AppendTable` stored under ``root`` in a directory named after ``spec``.

    A table with a ``dated_by`` column is partitioned by month, or by day if ``by_day`` is set.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    by_day: bool = False

    @property
    def folder(self) -> str:
        """The path of the table directory."""
        return f"{self.root}/{self.spec.name}"

    def read(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read the rows within ``days``, pruning other partitions before file listing."""
        names = [
            name
            for name in list_child_names(self.spark, self.folder)
            if name[0] not in "._"
        ]
        paths = [
            f"{self.folder}/{name}" for name in names if self._may_hold(name, days)
        ]
        if not paths:
            return inline_table(self.spark, [], self.spec.schema)
        options = (
            {"basePath": self.folder} if self.by_day else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(self.spec.schema).options(**options)
        df = reader.parquet(*(paths if len(paths) < len(names) else [self.folder]))
        df = df.selectExpr(*self.spec.columns)
        return df if days == ALL_DAYS else df.filter(days.holds(self.spec.dated_by))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that may match ``keys_df``, filtering during the scan."""
        df = self.read()
        return (
            df
            if df.isLocal()
            else filter_possible_matches(df, keys_df, [self.spec.searched_by])
        )

    def highest(self, column: str) -> DataFrame:
        """Return all values of ``column``, scanning only that column."""
        return self.read().select(column)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, writing only the declared columns."""
        rows = self.spec.conform(rows)
        date_column = self.spec.dated_by
        if self.by_day:
            writer = rows.hint("rebalance", date_column).write.partitionBy(date_column)
        elif date_column:
            writer = rows.withColumn(
                _MONTH, F.trunc(date_column, "month")
            ).write.partitionBy(_MONTH)
        else:
            writer = rows.write
        writer.mode("append").parquet(self.folder)

    def _may_hold(self, entry_name: str, days: DateRange) -> bool:
        _, _, partition_date = entry_name.partition("=")
        lower_bound = days.start if self.by_day else days.start.replace(day=1)
        return (
            days == ALL_DAYS
            or not partition_date
            or str(lower_bound) <= partition_date <= str(days.end)
        )


def append_missing(
    table: AppendTable, rows: DataFrame, days: DateRange = ALL_DAYS
) -> None:
    """Append only rows whose key is not already in the table, making the write idempotent.

    Only existing rows within ``days`` are checked, and only possible matches are shuffled.
    """
    join_keys = list(table.spec.key)
    existing_df = table.read(days)
    table.append(
        rows.join(
            filter_possible_matches(
                existing_df.selectExpr(*join_keys), rows, join_keys
            ),
            join_keys,
            "left_anti",
        )
    )


def append_missing_rows(table: AppendTable, rows: DataFrame) -> None:
    """Append any ``rows`` that an earlier attempt did not write, preserving duplicates."""
    existing_df = table.read()
    table.append(
        rows
        if existing_df.isEmpty()
        else table.spec.conform(rows).exceptAll(existing_df)
    )
