"""Deduplication of records to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.operators.ranking import first_per_key
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import TRANSACTIONS, TableSpec
from cagewatch.sources.tables import Tables


def current_versions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest version in ``df`` for each primary key."""
    return first_per_key(df, spec.key, spec.newest_first)


def current_transactions(
    tables: Tables, load_window: DateRange = ALL_DAYS
) -> DataFrame:
    """Return the latest version of each transaction among the files in the load window."""
    return current_versions(Feed.of(tables).read(load_window), TRANSACTIONS)
