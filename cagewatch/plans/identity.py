"""Identity resolution queries that map merged accounts to a single person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_amounts
from cagewatch.operators.pointers import resolve_pointers
from cagewatch.operators.skew import salted_join
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import (
    END,
    START,
    WINDOW_COLUMNS,
    daily_totals,
    latest_alerts,
    filter_qualifying_rows,
    rolling_windows,
)
from cagewatch.sources.metrics import metric_rows
from cagewatch.sources.specs import CUSTOMERS
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize


def customer_merge_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer to its surviving account; a merge cycle resolves to its lowest ID."""
    tables = Tables(spark, data_dir)
    customers = tables.read(CUSTOMERS).select("customernumber").distinct()
    return customers.join(
        _resolve_merged_accounts(tables), "customernumber", "left"
    ).select(
        "customernumber",
        F.coalesce("survivor", "customernumber").alias("survivor"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.coalesce("has_loop", F.lit(False)).alias("has_loop"),
    )


def merged_identity_alerts(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each person's latest alert across accounts, flagged if no account alerts alone."""
    tables = Tables(spark, data_dir)
    alert_test = settings.alert_test
    survivors = _resolve_merged_accounts(tables).select(
        F.col("customernumber").alias("ptnid"), "survivor"
    )
    daily_by_account = materialize(
        daily_totals(filter_qualifying_rows(metric_rows(tables), settings.min_amount))
        .join(survivors, "ptnid", "left")
        .withColumn("survivor", F.coalesce("survivor", "ptnid"))
    )
    sums = [
        F.sum("day_count").alias("day_count"),
        sum_amounts("day_amount").alias("day_amount"),
    ]
    daily_by_person = daily_by_account.groupBy("survivor", END).agg(*sums)
    windows = rolling_windows(daily_by_person, settings.rolling_days, ["survivor"])
    alerts = latest_alerts(windows, alert_test, ["survivor"]).select(
        "survivor", *WINDOW_COLUMNS
    )
    meets_threshold = alert_test.passes(F.col("day_count"), F.col("day_amount"))
    account_days = daily_by_account.withColumnRenamed(END, "day")
    return (
        salted_join(account_days, alerts, ["survivor"], spread_by=["ptnid"])
        .filter(F.col("day").between(F.col(START), F.col(END)))
        .groupBy("ptnid", *alerts.columns)
        .agg(*sums)
        .groupBy(*alerts.columns)
        .agg(
            F.count("*").alias("accounts"),
            F.bool_and(~meets_threshold).alias("merged_only"),
        )
    )


def _resolve_merged_accounts(tables: Tables) -> DataFrame:
    """Map each merged account to the surviving account at the end of its merge chain."""
    pointers = (
        tables.read(CUSTOMERS)
        .filter(F.col("merged_into") != F.col("customernumber"))
        .groupBy(F.col("customernumber").alias("node"))
        .agg(F.min("merged_into").alias("target"))
    )
    resolved = resolve_pointers(pointers)
    return resolved.withColumnsRenamed({"node": "customernumber", "target": "survivor"})
