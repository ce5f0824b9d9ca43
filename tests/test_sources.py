"""Tests for reading and validating the source tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row

from cagewatch.functions.dates import ALL_DAYS, DateRange, build_date_range_filter
from cagewatch.sources.feed import Feed
from cagewatch.sources.landing import parse_lines
from cagewatch.sources.patrons import patron_names
from cagewatch.sources.specs import EXTRACT_FIELDS, LANDING, RUN_REQUESTS, TRANSACTIONS
from cagewatch.sources.tables import Tables, inline_table
from tests.builders import day, noon, version, with_ids
from tests.comparison import rows_of

_VALID_LINE = "1|2|3|4.5|-6|7||a b|007|2024-01-30 12:00:00|2023-10-01 02:30:00|CAGE"

# Synthetic, deliberately invalid field values.
_INVALID_FIELD_VALUES = [
    ("transid", ""),
    ("transid", "9" * 19),
    ("ptnid", "-1"),
    ("ptnid", "1\n"),
    ("devid", "١٢"),
    ("creditamt", "1.234"),
    ("creditamt", "1e2"),
    ("debitamt", "1000000000000"),
    ("debitamt", ".5"),
    ("compexpire", "2024-01-30"),
    ("lastmoddate", ""),
    ("lastmoddate", "2023-02-29 00:00:00"),
    ("transdt", "0000-01-01 00:00:00"),
    ("transdt", "2024-01-30T12:00:00"),
]


def _parse_and_collect(spark, *lines: str | None) -> list[Row]:
    records = with_ids("line_id", [{"raw_line": line} for line in lines])
    return sorted(parse_lines(inline_table(spark, records, LANDING.schema)).collect())


def test_parse_lines_casts_fields_and_preserves_timestamp_in_dst_gap(spark):
    (row,) = _parse_and_collect(spark, _VALID_LINE.replace("|", " | "))
    assert row.reason is None
    assert (row.creditamt, row.debitamt, row.compexpire) == (Decimal("4.5"), -6, None)
    assert (row.paperrefnum, row.checknum) == ("a b", "007")
    assert row.transdt == datetime(2023, 10, 1, 2, 30)


def test_parse_lines_reports_invalid_fields_without_coercing(spark):
    valid_fields = dict(zip(EXTRACT_FIELDS, _VALID_LINE.split("|")))
    lines = [
        "|".join({**valid_fields, name: raw}.values())
        for name, raw in _INVALID_FIELD_VALUES
    ]
    assert [
        (row.reason, row.bad_value) for row in _parse_and_collect(spark, *lines)
    ] == _INVALID_FIELD_VALUES


def test_parse_lines_requires_exactly_twelve_fields(spark):
    rows = _parse_and_collect(
        spark, None, "", f"{_VALID_LINE}|", _VALID_LINE.partition("|")[2]
    )
    assert [(row.reason, row.bad_value) for row in rows] == [("field_count", None)] * 4


@pytest.mark.parametrize("by_day", [True, False])
def test_feed_read_filters_by_load_windows(spark, tmp_path, by_day):
    feed = Feed(spark, str(tmp_path / "feed"))
    versions = [version(n, load_date=day(n)) for n in (0, 1, 3, 5, 9)]
    feed.deliver(inline_table(spark, versions, TRANSACTIONS.schema), by_day)

    def read_transids(*load_windows: DateRange) -> list[int]:
        return sorted(row.transid for row in feed.read(*load_windows).collect())

    assert read_transids(DateRange(day(3), day(1)), DateRange(day(10), day(9))) == [
        1,
        3,
        9,
    ]
    assert read_transids(DateRange(day(8), day(6))) == []
    assert read_transids(ALL_DAYS) == [0, 1, 3, 5, 9]


def test_reads_lookup_tables_from_catalog_schema(spark, tmp_path):
    spark.sql("CREATE SCHEMA master_data")
    spark.sql(
        "CREATE TABLE master_data.mdm_customer USING parquet AS SELECT '7' AS CustomerNumber, "
        "'Ada' AS CustomerName, 8 AS merged_into, DATE '2024-01-01' AS lastmoddate, 1 AS extra"
    )
    names_df = patron_names(Tables(spark, str(tmp_path), lookup_schema="master_data"))
    assert rows_of(names_df) == Counter([(7, "Ada")])


@pytest.mark.parametrize("ranges", [0, 3, 64, 65, 130])
def test_date_range_filter_matches_exactly_the_requested_dates(spark, ranges):
    dates = [day(3 * n) for n in range(ranges)]
    df = inline_table(
        spark, [{"time": noon(n)} for n in range(-1, 400)], "time timestamp_ntz"
    )
    filtered_df = df.filter(
        build_date_range_filter([DateRange(d, d) for d in dates], "time")
    )
    assert {row.time.date() for row in filtered_df.collect()} == set(dates)
