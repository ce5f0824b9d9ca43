"""Queries that find and explain alert windows over the full history.

They operate on daily totals, so the rows a task holds per patron are bounded by the number of days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_amounts, share
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import salted_join
from cagewatch.operators.spans import with_span_group
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.plans.windows import patron_daily_windows
from cagewatch.rule.runs import Run
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import (
    AMOUNT,
    COUNT,
    END,
    START,
    WINDOW_COLUMNS,
    daily_totals,
    is_alert,
    is_inside_window,
    latest_alerts,
    patron_windows,
    filter_qualifying_rows,
    rolling_windows,
    sliding_windows,
    trailing_window_spec,
)
from cagewatch.sources.metrics import METRIC_COLUMNS, metric_rows
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize


def alert_windows(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every patron window that triggers an alert, with the alert test branch it meets."""
    windows_df = _evaluate_windows(spark, data_dir, settings).filter(
        is_alert(settings.alert_test)
    )
    return windows_df.select("ptnid", *WINDOW_COLUMNS, "alert_reason")


def alert_branch_counts(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily counts of evaluated windows, alerts by branch and patrons with a first alert."""
    reason = F.col("alert_reason")
    first_alert_date = F.min(F.when(reason.isNotNull(), F.col(END))).over(
        Window.partitionBy("ptnid")
    )
    return (
        _evaluate_windows(spark, data_dir, settings)
        .withColumn("is_first", F.col(END) == first_alert_date)
        .groupBy(END)
        .agg(
            F.count("*").alias("checked_windows"),
            F.count_if(reason == "frequent").alias("frequent_only"),
            F.count_if(reason == "large").alias("large_only"),
            F.count_if(reason == "both").alias("both_branches"),
            F.count_if("is_first").alias("first_time_patrons"),
            share(F.count(reason), F.count("*")).alias("alert_rate"),
        )
    )


def alert_window_transactions(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per redemption in each patron's latest alert window, with no size limit."""
    columns = ["metric_name", *METRIC_COLUMNS]
    metrics_df = metric_rows(Tables(spark, data_dir)).select(*columns, "trans_date")
    return _filter_to_latest_alert_window(metrics_df, settings).select(
        *columns, *WINDOW_COLUMNS
    )


def latest_alert_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each patron's latest alert window with its sorted transaction IDs.

    ``is_recent`` indicates whether the window is recent for ``run``. A window's IDs must fit in a
    single row. `alert_window_transactions` has no such limit.
    """
    metrics_df = metric_rows(Tables(spark, data_dir)).select(
        "ptnid", "transid", "trans_date", "qualifieddebitamt"
    )
    return (
        _filter_to_latest_alert_window(metrics_df, run.settings)
        .groupBy("ptnid", *WINDOW_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.col("transid").cast("string"))).alias(
                "transids"
            )
        )
        .withColumn("is_recent", F.col(END) >= run.recent_ends.start)
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge a patron's overlapping alert windows into episodes, counting each transaction once."""
    # An episode's totals are the running totals at its end minus those before its first window.
    cumulative_window = Window.partitionBy("ptnid").orderBy(F.unix_date(END))
    windows_df = patron_daily_windows(spark, data_dir, settings).withColumns(
        {
            "counted": F.sum("day_count").over(cumulative_window),
            "summed": F.sum("day_amount").over(cumulative_window),
        }
    )
    alerts_df = windows_df.filter(is_alert(settings.alert_test))
    return (
        with_span_group(alerts_df, ["ptnid"], START, F.col(END), "episode")
        .groupBy("ptnid", "episode")
        .agg(
            F.min(START).alias("episode_start"),
            F.max(END).alias("episode_end"),
            F.count("*").alias("window_count"),
            F.max(AMOUNT).alias("peak_amount"),
            (F.max("counted") - F.min(F.col("counted") - F.col(COUNT))).alias(
                "transaction_count"
            ),
            (F.max("summed") - F.min(F.col("summed") - F.col(AMOUNT)))
            .cast(MONEY_TOTAL_TYPE)
            .alias("amount"),
        )
        .drop("episode")
    )


def below_minimum_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    floor: Decimal = Decimal(40),
) -> DataFrame:
    """Find patrons whose redemptions below the minimum amount would alone trigger an alert.

    Only redemptions of at least ``floor`` count. ``seen_by_rule`` indicates whether one of the
    patron's actual alerts ends within the latest such window.
    """
    band_keys = ["ptnid", "is_under"]
    qualifying_df = filter_qualifying_rows(
        metric_rows(Tables(spark, data_dir)), floor
    ).withColumn("is_under", F.col("qualifieddebitamt") < settings.min_amount)
    windows_df = rolling_windows(
        daily_totals(qualifying_df, band_keys).repartition("ptnid"),
        settings.rolling_days,
        band_keys,
    )
    has_actual_alert = F.bool_or(~F.col("is_under")).over(
        trailing_window_spec(["ptnid"], settings.rolling_days)
    )
    alerts_df = windows_df.filter(is_alert(settings.alert_test)).withColumn(
        "seen_by_rule", has_actual_alert
    )
    latest_alerts_df = first_per_key(
        alerts_df.filter("is_under"), ["ptnid"], [F.desc(END)]
    )
    return latest_alerts_df.select("ptnid", *WINDOW_COLUMNS, "seen_by_rule")


def cross_property_alerts(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return alerts spanning multiple properties, flagging those no single property would raise."""
    keys = ["ptnid", "src_property"]
    qualifying_df = filter_qualifying_rows(
        metric_rows(Tables(spark, data_dir)), settings.min_amount
    )
    top_property = F.min(F.struct(-F.col(AMOUNT), "src_property"))
    pooled_df = (
        sliding_windows(daily_totals(qualifying_df, keys), settings.rolling_days, keys)
        .groupBy("ptnid", END)
        .agg(
            F.sum(COUNT).alias(COUNT),
            F.bool_or("is_anchored").alias("is_anchored"),
            sum_amounts(AMOUNT).alias(AMOUNT),
            F.count("*").alias("property_count"),
            top_property["src_property"].alias("top_property"),
            F.max(AMOUNT).alias("top_amount"),
            F.bool_and(~is_alert(settings.alert_test)).alias("pooled_only"),
        )
    )
    is_cross_property = F.col("is_anchored") & (F.col("property_count") > 1)
    return pooled_df.filter(is_cross_property & is_alert(settings.alert_test)).drop(
        COUNT, "is_anchored"
    )


def metric_contribution(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each metric's share of a patron's latest alert and whether the alert depends on it."""
    alert_test = settings.alert_test
    qualifying_df = filter_qualifying_rows(
        metric_rows(Tables(spark, data_dir)), settings.min_amount
    )
    # The window frame includes all rows of a date, so each daily row gets totals across metrics.
    daily_df = rolling_windows(
        daily_totals(qualifying_df, ["ptnid", "metric_name"]), settings.rolling_days
    )
    latest_alert = F.max(
        F.when(is_alert(alert_test), F.struct(END, START, COUNT, AMOUNT))
    )
    alert = F.col("alert")
    count = F.col("transaction_count")
    amount = F.col("amount")
    return (
        daily_df.withColumn("alert", latest_alert.over(Window.partitionBy("ptnid")))
        .filter(F.col(END).between(alert[START], alert[END]))
        .groupBy("ptnid", "metric_name", "alert")
        .agg(
            F.sum("day_count").alias("transaction_count"),
            sum_amounts("day_amount").alias("amount"),
        )
        .select(
            "ptnid",
            "metric_name",
            alert[END].alias(END),
            count,
            amount,
            share(amount, alert[AMOUNT]).alias("amount_share"),
            (~alert_test.passes(alert[COUNT] - count, alert[AMOUNT] - amount)).alias(
                "is_decisive"
            ),
        )
    )


def _evaluate_windows(
    spark: SparkSession, data_dir: str, settings: RuleSettings
) -> DataFrame:
    reason = settings.alert_test.reason(F.col(COUNT), F.col(AMOUNT))
    return patron_daily_windows(spark, data_dir, settings).withColumn(
        "alert_reason", reason
    )


def _filter_to_latest_alert_window(df: DataFrame, settings: RuleSettings) -> DataFrame:
    df = materialize(filter_qualifying_rows(df, settings.min_amount))
    latest_alerts_df = latest_alerts(patron_windows(df, settings), settings.alert_test)
    return salted_join(df, latest_alerts_df, ["ptnid"], spread_by=["transid"]).filter(
        is_inside_window()
    )
