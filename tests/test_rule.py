"""Tests for the alert rule against hand-computed results. Each patron ID covers one scenario."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import Row, functions as F

from cagewatch.operators.skew import HOT_KEY_ROWS_SETTING
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.rule.alerts import CASE_HASH, apply_rule
from cagewatch.rule.windows import AMOUNT, COUNT, END, START
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import inline_table
from tests.builders import case_hash, configured, day, version


def _make_transactions(
    ptnid: int, *amounts: str | None, days_back: int = 0
) -> list[dict]:
    first_id = ptnid * 10_000 + days_back * 100
    return [
        version(first_id + i, ptnid, days_back, amount)
        for i, amount in enumerate(amounts)
    ]


FEED = [
    *_make_transactions(1, "49.99", "50.00", None, "-700", "650"),
    *_make_transactions(2, "300"),
    *_make_transactions(2, "400", days_back=6),
    *_make_transactions(2, "50", days_back=7),
    version(31, 3, amount="350", src_property="NORTH"),
    version(31, 3, amount="350", src_property="SOUTH"),
    version(None, 4, amount="300"),
    *_make_transactions(4, "200", "200"),
    *[version(transid, 5, amount="300", transsource="S") for transid in (9, 10, 2)],
    *_make_transactions(6, "80", "80", "80", "80", "80"),
    *_make_transactions(7, "80", "80", "80", "80", "80.01"),
    *_make_transactions(8, "175", "175", "175", "174.99"),
    *_make_transactions(9, "700"),
    *_make_transactions(10, "700", days_back=1),
    *_make_transactions(10, "60"),
    *_make_transactions(11, "650", days_back=8),
    *_make_transactions(11, "50", days_back=3),
    *_make_transactions(11, "60"),
    *_make_transactions(12, "700", days_back=7),
    *_make_transactions(13, "700", days_back=6),
    *_make_transactions(14, "700", days_back=-1),
    version(151, 15, amount="300", transsource=None),
    version(152, 15, amount="300", transsource="CAGE"),
    version(153, 15, amount="300", transsource="FLOOR"),
    *[version(161, 16, amount="350")] * 2,
    version(171, 17, days_back=1, amount="400"),
    version(172, 17, days_back=1, amount="400"),
    version(171, 18, amount="700"),
    version(191, None, amount="700"),
]


@pytest.fixture(
    scope="module", params=["100000", "1"], ids=["whole_keys", "split_keys"]
)
def alerts(spark, request) -> dict[int | None, list[Row]]:
    metrics_df = (
        inline_table(spark, FEED, TRANSACTIONS.schema)
        .withColumnRenamed("debitamt", "qualifieddebitamt")
        .withColumn("transtypname", F.lit("Ticket Out"))
    )
    customers_df = spark.createDataFrame(
        [(1, "Ada"), (2, "Bo"), (2, "Bo B.")],
        "customernumber bigint, customername string",
    )
    by_patron = defaultdict(list)
    with configured(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        for row in apply_rule(metrics_df, customers_df, DEFAULT_RUN).collect():
            by_patron[row.ptnid].append(row)
    return by_patron


def _windows(rows: list[Row]) -> set[tuple]:
    return {(row[START], row[END], row[COUNT], row[AMOUNT]) for row in rows}


def test_only_amounts_at_or_above_minimum_qualify(alerts):
    assert sorted(row.qualifieddebitamt for row in alerts[1]) == [50, 650]


def test_window_spans_seven_calendar_days(alerts):
    assert _windows(alerts[2]) == {(day(6), day(0), 2, 700)}


def test_aggregates_across_properties_with_shared_transaction_id(alerts):
    assert [row[CASE_HASH] for row in alerts[3]] == [case_hash("320CAGE", 31, 31)] * 2


def test_null_id_is_included_in_amount_but_not_count(alerts):
    assert _windows(alerts[4]) == {(day(6), day(0), 2, 700)}


def test_case_hash_sorts_ids_lexicographically(alerts):
    assert {row[CASE_HASH] for row in alerts[5]} == {
        hashlib.sha256(b"520S1029").hexdigest()
    }


@pytest.mark.parametrize(("ptnid", "rows"), [(6, 0), (7, 5), (8, 0), (9, 1)])
def test_lower_threshold_is_exclusive_and_upper_is_inclusive(alerts, ptnid, rows):
    assert len(alerts[ptnid]) == rows


def test_all_rows_report_latest_alerting_window(alerts):
    assert len(alerts[10]) == 2
    assert _windows(alerts[10]) == {(day(6), day(0), 2, 760)}


def test_later_non_alerting_window_does_not_suppress_alert(alerts):
    assert _windows(alerts[11]) == {(day(9), day(3), 2, 700)}
    assert sorted(row.qualifieddebitamt for row in alerts[11]) == [50, 650]


@pytest.mark.parametrize(("ptnid", "rows"), [(12, 0), (13, 1), (14, 0)])
def test_window_must_end_in_week_before_process_date(alerts, ptnid, rows):
    assert len(alerts[ptnid]) == rows


def test_each_source_gets_a_separate_case_with_same_ids(alerts):
    assert {row.transsource: row[CASE_HASH] for row in alerts[15]} == {
        None: None,
        "CAGE": case_hash("1520CAGE", 151, 152, 153),
        "FLOOR": case_hash("1520FLOOR", 151, 152, 153),
    }


def test_duplicate_row_is_counted_twice_but_output_once(alerts):
    (row,) = alerts[16]
    assert (row[COUNT], row[CASE_HASH]) == (2, case_hash("1620CAGE", 161, 161))


def test_id_shared_by_two_patrons_is_reported_under_later_window(alerts):
    assert [(row.transid, row[COUNT]) for row in alerts[17]] == [(172, 2)]
    assert [row.transid for row in alerts[18]] == [171]


def test_null_patron_id_never_alerts(alerts):
    assert alerts[None] == []


def test_customer_join_does_not_drop_or_duplicate_rows(alerts):
    assert [row.customername for row in alerts[2]] == ["Bo", "Bo"]
    assert [row.customername for row in alerts[9]] == [None]
