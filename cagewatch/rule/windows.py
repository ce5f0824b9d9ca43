"""Rolling counts and sums over calendar days.

All rows for a given patron and date share a window, so transactions are first aggregated to daily
totals. This allows partial aggregation before the shuffle and leaves even the most active patron
with only one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_amounts
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import HotKeys, salted_join
from cagewatch.rule.settings import AlertCondition, RuleSettings
from cagewatch.workspace import materialize

START = "windowstartdate"
END = "windowenddate"
COUNT = "windowtransactioncount"
AMOUNT = "windowtransactionamount"
WINDOW_TYPES = {START: "date", END: "date", COUNT: "bigint", AMOUNT: MONEY_TOTAL_TYPE}
WINDOW_COLUMNS = tuple(WINDOW_TYPES)


def filter_qualifying_rows(
    metrics_df: DataFrame, min_amount: Decimal | int | Column
) -> DataFrame:
    """Keep rows with a non-null patron ID and an amount of at least ``min_amount``."""
    return metrics_df.filter(
        F.isnotnull("ptnid") & (F.col("qualifieddebitamt") >= min_amount)
    )


def daily_totals(metrics_df: DataFrame, keys: Sequence[str] = ("ptnid",)) -> DataFrame:
    """Aggregate ``day_count`` (non-null IDs only) and ``day_amount`` by key and window end date."""
    return metrics_df.groupBy(*keys, F.col("trans_date").alias(END)).agg(
        F.count("transid").alias("day_count"),
        sum_amounts("qualifieddebitamt").alias("day_amount"),
    )


def trailing_window_spec(keys: Sequence[str], rolling_days: int) -> WindowSpec:
    """Build a per-key window spec over a row's date and the preceding ``rolling_days`` days."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(END))
        .rangeBetween(-rolling_days, 0)
    )


def rolling_columns(keys: Sequence[str], rolling_days: int) -> dict[str, Column]:
    """Build the start date, count and sum expressions for the window ending on each daily row."""
    window_spec = trailing_window_spec(keys, rolling_days)
    return {
        START: F.date_sub(END, rolling_days),
        COUNT: F.sum("day_count").over(window_spec),
        AMOUNT: F.sum("day_amount").over(window_spec).cast(MONEY_TOTAL_TYPE),
    }


def rolling_windows(
    daily_df: DataFrame, rolling_days: int, keys: Sequence[str] = ("ptnid",)
) -> DataFrame:
    """Add the start date, count and sum of the window ending on each daily row."""
    return daily_df.withColumns(rolling_columns(keys, rolling_days))


def patron_windows(metrics_df: DataFrame, settings: RuleSettings) -> DataFrame:
    """Compute one rolling window for each patron and date with a qualifying row."""
    daily_df = daily_totals(filter_qualifying_rows(metrics_df, settings.min_amount))
    return rolling_windows(daily_df, settings.rolling_days)


def with_rolling_totals(
    metrics_df: DataFrame, rolling_days: int, hot_keys: HotKeys
) -> DataFrame:
    """Add the `WINDOW_COLUMNS` for the window ending on each row's date.

    Non-skewed patrons use a window function with a single shuffle. Rows with hot keys stay spread
    across partitions and get their windows from a salted join against the patron's daily totals.
    """
    output_columns = [*metrics_df.columns, *WINDOW_COLUMNS]
    df = materialize(metrics_df) if hot_keys else metrics_df
    df = df.withColumns(dict.fromkeys(["trans_date", END], F.to_date("transdt")))
    skewed_df, non_skewed_df = hot_keys.split(df)
    row_totals_df = non_skewed_df.selectExpr(
        "*", "if(transid IS NULL, 0, 1) AS day_count", "qualifieddebitamt AS day_amount"
    )
    non_skewed_df = rolling_windows(row_totals_df, rolling_days).select(*output_columns)
    if not hot_keys:
        return non_skewed_df
    # Wrap the patron ID in a struct to make the join null-safe.
    skewed_df = skewed_df.withColumn("patron", F.struct("ptnid"))
    windows_df = rolling_windows(
        daily_totals(skewed_df, ["patron"]), rolling_days, ["patron"]
    )
    joined_df = salted_join(
        skewed_df, windows_df, [END, "patron"], spread_by=["transid"]
    )
    return non_skewed_df.unionByName(joined_df.select(*output_columns))


def explode_to_windows(daily_df: DataFrame, rolling_days: int) -> DataFrame:
    """Explode each daily row into its windows; ``is_anchored`` flags the one ending on its date."""
    exploded_df = daily_df.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(0), F.lit(rolling_days)))
    )
    return exploded_df.withColumns(
        {END: F.date_add(END, "_ahead"), "is_anchored": F.col("_ahead") == 0}
    ).drop("_ahead")


def sliding_windows(
    daily_df: DataFrame, rolling_days: int, keys: Sequence[str] = ("ptnid",)
) -> DataFrame:
    """Compute every window containing a daily row, including those ending on inactive days."""
    # Repartition by the first key before exploding to shuffle each row once, not once per window.
    return (
        explode_to_windows(daily_df.repartition(keys[0]), rolling_days)
        .groupBy(*keys, END)
        .agg(
            F.sum("day_count").alias(COUNT),
            sum_amounts("day_amount").alias(AMOUNT),
            F.bool_or("is_anchored").alias("is_anchored"),
        )
        .withColumn(START, F.date_sub(END, rolling_days))
    )


def is_alert(condition: AlertCondition) -> Column:
    """Return whether a row's window meets the alert condition."""
    return condition.passes(F.col(COUNT), F.col(AMOUNT))


def is_inside_window() -> Column:
    """Return whether a row's ``trans_date`` falls within its window bounds, inclusive."""
    return F.expr(f"trans_date >= {START} AND trans_date <= {END}")


def latest_alerts(
    windows_df: DataFrame, condition: AlertCondition, keys: Sequence[str] = ("ptnid",)
) -> DataFrame:
    """Return the alerting window with the latest end date for each key."""
    return first_per_key(windows_df.filter(is_alert(condition)), keys, [F.desc(END)])


def alerted_patrons(metrics_df: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return the distinct patrons with an alerting window, with ``is_alerted`` set to true."""
    alerts_df = patron_windows(metrics_df, settings).filter(
        is_alert(settings.alert_test)
    )
    return alerts_df.select("ptnid").distinct().withColumn("is_alerted", F.lit(True))
