"""Queries over the redemption metrics, before rolling-window aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_amounts, share
from cagewatch.functions.dates import week_start
from cagewatch.operators.ranking import top_per_key
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.rule.runs import Run
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import filter_qualifying_rows
from cagewatch.sources.metrics import (
    CANCEL_CREDITS_REDEEMED,
    JACKPOTS_REDEEMED,
    METRIC_COLUMNS,
    TICKETS_REDEEMED,
    metric_rows,
)
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize


def metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the rows for the named metric, with the same schema as `combined_metrics`."""
    return metric_rows(Tables(spark, data_dir), [name]).select(
        "metric_name", *METRIC_COLUMNS
    )


def redeemed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current transactions that pay out a ticket."""
    return metric(spark, data_dir, TICKETS_REDEEMED)


def redeemed_cancel_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current transactions that pay out a machine's cancelled credits."""
    return metric(spark, data_dir, CANCEL_CREDITS_REDEEMED)


def redeemed_jackpots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current transactions that pay out an electronic-gaming jackpot."""
    return metric(spark, data_dir, JACKPOTS_REDEEMED)


def combined_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three redemption metrics; a transaction appears once per matching metric."""
    return metric_rows(Tables(spark, data_dir)).select("metric_name", *METRIC_COLUMNS)


def reviewed_metrics(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the redemptions in a run's load window that are dated within its review window."""
    df = metric_rows(Tables(spark, data_dir), load_window=run.load_window)
    return df.filter(run.review_window.holds("trans_date")).select(
        "metric_name", *METRIC_COLUMNS
    )


def qualified_transactions(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the redemptions at or above the minimum amount, including those with no patron."""
    df = combined_metrics(spark, data_dir)
    return df.filter(F.col("qualifieddebitamt") >= settings.min_amount)


def top_patrons_per_property(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    top_n: int = 10,
) -> DataFrame:
    """Return a watchlist of the top redeemers per property and week, with their amount share."""
    group_keys = ["src_property", "week_start"]
    patron_totals = materialize(
        filter_qualifying_rows(
            metric_rows(Tables(spark, data_dir)), settings.min_amount
        )
        .groupBy("src_property", week_start("trans_date").alias("week_start"), "ptnid")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts("qualifieddebitamt").alias("amount"),
        )
    )
    property_totals = patron_totals.groupBy(*group_keys).agg(
        F.sum("amount").alias("week_amount")
    )
    top_patrons = top_per_key(
        patron_totals, group_keys, [F.desc("amount"), "ptnid"], top_n, "place"
    )
    return top_patrons.join(property_totals, group_keys).select(
        *group_keys,
        "place",
        "ptnid",
        "transaction_count",
        "amount",
        share(F.col("amount"), F.col("week_amount")).alias("amount_share"),
    )
