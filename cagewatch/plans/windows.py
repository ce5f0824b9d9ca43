"""Queries that compute rolling windows, whether or not they trigger an alert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import DateRange, add_days
from cagewatch.jobs.window_refresh import DAILY_WINDOWS, WindowTable
from cagewatch.operators.skew import HotKeys
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.plans.metrics import qualified_transactions
from cagewatch.rule.runs import REVIEWED_END_DATES, Run
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import (
    END,
    WINDOW_COLUMNS,
    daily_totals,
    is_alert,
    patron_windows,
    filter_qualifying_rows,
    sliding_windows,
    with_rolling_totals,
)
from cagewatch.sources.feed import Feed
from cagewatch.sources.metrics import MetricCatalog, metric_rows
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.workspace import create_scratch_folder


def rolling_window_transactions(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each qualifying redemption with the patron's rolling count and sum for that date.

    Rows with a null patron id are treated as one group.
    """
    tables = Tables(spark, data_dir)
    payouts = tables.read(TRANSACTIONS).filter(F.col("debitamt") >= settings.min_amount)
    qualifying_df = qualified_transactions(spark, data_dir, settings)
    return with_rolling_totals(
        qualifying_df, settings.rolling_days, HotKeys.find(payouts, ["ptnid"])
    )


def patron_daily_windows(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patron's daily and rolling totals for every date with a qualifying redemption."""
    windows = patron_windows(metric_rows(Tables(spark, data_dir)), settings)
    return windows.select(*DAILY_WINDOWS.columns)


def calendar_windows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each patron's windows ending on a run's last seven dates, including inactive days."""
    settings = run.settings
    metrics_df = metric_rows(Tables(spark, data_dir), load_window=run.load_window)
    metrics_df = filter_qualifying_rows(
        metrics_df.filter(run.review_window.holds("trans_date")), settings.min_amount
    )
    end_dates = DateRange.ending(run.review_window.end, REVIEWED_END_DATES)
    windows = sliding_windows(daily_totals(metrics_df), settings.rolling_days).filter(
        end_dates.holds(END)
    )
    return windows.select(
        "ptnid",
        *WINDOW_COLUMNS,
        is_alert(settings.alert_test).alias("is_alert"),
        "is_anchored",
    )


def daily_windows_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    stored_through: date = DEFAULT_RUN.review_window.end,
) -> DataFrame:
    """Store rolling totals as of a load date, apply later files and report the changed windows."""
    tables = Tables(spark, data_dir)
    feed = Feed.of(tables)
    scratch_dir = create_scratch_folder(spark, "windows")
    table = WindowTable(spark, scratch_dir, MetricCatalog.load(tables), settings)
    table.apply(feed.read(DateRange(date.min, stored_through)))
    refreshes = table.apply(feed.read(DateRange(add_days(stored_through, 1), date.max)))
    return table.changed_windows(refreshes)
