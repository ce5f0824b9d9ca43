"""Load each property's typed extracts into the feed, handling schema drift."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.folders import exists
from cagewatch.functions.amounts import sum_amounts
from cagewatch.functions.dates import DateRange, collect_distinct_dates
from cagewatch.operators.skew import broadcast_if_small
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import EXTRACT_FIELDS, TRANSACTIONS, TableSpec
from cagewatch.sources.tables import inline_table
from cagewatch.sources.typed_files import FileLayout, find_layouts
from cagewatch.workspace import scratch_table

logger = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "refused"

_EXTRACT_KEY_SPEC = TableSpec(
    "extract", {"src_property": "string", "load_date": "date"}
)
_EXTRACT_KEY = list(_EXTRACT_KEY_SPEC.columns)
_SCHEMA_ISSUE_COLUMNS = ("missing_columns", "cast_columns")


def load_extracts(folder: str, feed: Feed) -> DataFrame:
    """Cast the Parquet files under ``folder`` to the declared schema and append them to the feed.

    An extract is the set of files for one property and load date. It is rejected entirely if any
    file is missing a declared column, and skipped if it is already in the feed. Returns each
    extract's ``status``, ``missing_columns`` and ``cast_columns``, with its totals from the feed.
    """
    spark = feed.spark
    layouts = find_layouts(spark, folder)
    layout_dfs = [_read_layout(layout) for layout in layouts]
    key_dfs = [
        df.select(*_EXTRACT_KEY, F.lit(index)) for index, df in enumerate(layout_dfs)
    ]
    validation_df = scratch_table(
        reduce(
            DataFrame.union,
            key_dfs,
            inline_table(spark, [], f"{_EXTRACT_KEY_SPEC.schema}, layout int"),
        )
        .distinct()
        .withColumns(_get_schema_issues(layouts, F.col("layout")))
        .groupBy(*_EXTRACT_KEY)
        .agg(
            *[
                _collect_in_schema_order(column).alias(column)
                for column in _SCHEMA_ISSUE_COLUMNS
            ]
        )
        .withColumn(
            "status", F.when(F.size("missing_columns") > 0, REJECTED).otherwise(LOADED)
        )
    )
    load_dates = [
        DateRange(day, day)
        for day in collect_distinct_dates(validation_df, "load_date")
    ]

    def read_feed() -> DataFrame:
        return (
            feed.read(*load_dates)
            if exists(spark, feed.folder)
            else feed.read_files([])
        )

    if valid_dfs := [
        df
        for layout, df in zip(layouts, layout_dfs)
        if not layout.missing(TRANSACTIONS)
    ]:
        keys_to_load = validation_df.filter(F.col("status") == LOADED).select(
            *_EXTRACT_KEY
        )
        existing_df = read_feed()
        if existing_df.inputFiles():
            keys_to_load = scratch_table(
                keys_to_load.subtract(existing_df.select(*_EXTRACT_KEY).distinct())
            )
        feed.deliver(
            reduce(DataFrame.union, valid_dfs).join(
                broadcast_if_small(keys_to_load), _EXTRACT_KEY
            )
        )

    totals = read_feed().groupBy(*_EXTRACT_KEY, F.lit(LOADED).alias("status"))
    totals = totals.agg(
        F.count("*").alias("row_count"),
        sum_amounts("creditamt").alias("credit_amount"),
        sum_amounts("debitamt").alias("debit_amount"),
        F.max("lastmoddate").alias("last_modified"),
    )
    return validation_df.join(totals, [*_EXTRACT_KEY, "status"], "left").fillna(0)


def _read_layout(layout: FileLayout) -> DataFrame:
    """Read a layout's transactions, or only extract keys if rejected. Each call lists its files."""
    missing = layout.missing(TRANSACTIONS)
    if missing:
        logger.error(
            "Refused files like %s: no column %s.", layout.paths[0], ", ".join(missing)
        )
    return layout.read(_EXTRACT_KEY_SPEC if missing else TRANSACTIONS)


def _get_schema_issues(
    layouts: list[FileLayout], layout_index: Column
) -> dict[str, Column]:
    """Look up the missing and type-mismatched columns for each row's ``layout_index``."""
    missing = F.array(
        *[_column_names_literal(layout.missing(TRANSACTIONS)) for layout in layouts]
    )
    mismatched = F.array(
        *[_column_names_literal(layout.retyped(TRANSACTIONS)) for layout in layouts]
    )
    return {
        "missing_columns": missing[layout_index].cast("array<string>"),
        "cast_columns": mismatched[layout_index].cast("array<string>"),
    }


def _collect_in_schema_order(column: str) -> Column:
    # With collect_set, Spark would optimize away the cheap distinct and aggregate every input row.
    return F.array_intersect(
        _column_names_literal(list(EXTRACT_FIELDS)), F.flatten(F.collect_list(column))
    )


def _column_names_literal(columns: list[str]) -> Column:
    return F.lit(columns).cast("array<string>")
