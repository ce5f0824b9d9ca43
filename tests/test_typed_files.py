"""Tests that batch and streaming jobs cast or reject extracts with schema drift.

Such an extract must never be mistaken for a day with no activity.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from cagewatch.jobs.extracts import load_extracts
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import inline_table
from tests.builders import day, version


@pytest.fixture
def versions(spark) -> DataFrame:
    amounts = ["700.10", "999999999999.99", "0.07", None, "-1.15"]
    rows = [
        version(n, 1, n, amount, checknum=" 007") for n, amount in enumerate(amounts)
    ]
    return inline_table(spark, rows, TRANSACTIONS.schema)


def test_load_extracts_returns_empty_report_for_empty_folder(spark, tmp_path):
    report_df = load_extracts(str(tmp_path), Feed(spark, str(tmp_path / "loaded")))
    assert report_df.isEmpty()
    assert dict(report_df.dtypes)["missing_columns"] == "array<string>"
