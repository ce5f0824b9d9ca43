"""Queries that inspect a run's inputs: arguments, settings, files and customers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_amounts
from cagewatch.operators.sequences import with_neighbours
from cagewatch.operators.skew import HotKeys
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import Run, RunSet
from cagewatch.sources.feed import Feed
from cagewatch.sources.parameters import typed_settings
from cagewatch.sources.patrons import patron_names
from cagewatch.sources.requests import checked_requests
from cagewatch.sources.specs import (
    CUSTOMERS,
    RULE_PARAMETERS,
    RUN_REQUESTS,
    TRANSACTIONS,
)
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.sources.versions import current_transactions, current_versions
from cagewatch.workspace import create_scratch_folder


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request as the daily job does; return its first error or parsed values."""
    requests = checked_requests(Tables(spark, data_dir).read(RUN_REQUESTS))
    return requests.select(
        "request_id", "verdict", "process_date", "jobrunid", "islookback"
    )


def rule_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, validated settings for every schema and rule."""
    return typed_settings(Tables(spark, data_dir).read(RULE_PARAMETERS))


def load_window_transactions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Partition the feed by load date, then read and deduplicate the run's load window."""
    feed = Feed(spark, create_scratch_folder(spark, "feed"))
    feed.deliver(Tables(spark, data_dir).read(TRANSACTIONS))
    return current_versions(feed.read(run.load_window), TRANSACTIONS)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every transaction in the full feed."""
    return current_transactions(Tables(spark, data_dir))


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction version with its validity period, first load date and changes."""
    feed = Tables(spark, data_dir).read(TRANSACTIONS)
    versions = feed.groupBy(*TRANSACTIONS.key, "lastmoddate").agg(
        *[
            F.max_by(name, "load_date").alias(name)
            for name in ("ptnid", "dttypid", "debitamt")
        ],
        F.min("load_date").alias("first_load_date"),
        F.count("*").alias("deliveries"),
    )
    tracked_fields = F.struct("lastmoddate", "ptnid", "debitamt")
    hot_keys = HotKeys.find(feed, TRANSACTIONS.key)
    previous = F.col("previous")
    patron_changed = previous.isNotNull() & ~previous["ptnid"].eqNullSafe(
        F.col("ptnid")
    )
    return with_neighbours(
        versions, TRANSACTIONS.key, ["lastmoddate"], tracked_fields, hot_keys
    ).select(
        "src_property",
        "transid",
        "lastmoddate",
        F.col("position").alias("version_number"),
        F.col("next.lastmoddate").alias("valid_to"),
        "ptnid",
        "dttypid",
        "debitamt",
        "first_load_date",
        "deliveries",
        (F.col("debitamt") - previous["debitamt"])
        .cast(MONEY_TOTAL_TYPE)
        .alias("debit_change"),
        patron_changed.alias("patron_changed"),
    )


def patron_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current name, record count and number of distinct names."""
    tables = Tables(spark, data_dir)
    customer_stats = (
        tables.read(CUSTOMERS)
        .groupBy("customernumber")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("customername").alias("name_variants"),
        )
    )
    return patron_names(tables).join(customer_stats, "customernumber")


def load_window_buffer(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    buffers: Sequence[int] = (1, 2, 3, 5),
) -> DataFrame:
    """Count metric rows per load buffer and review date, with the gain over the smallest buffer."""
    runs = RunSet(replace(run, buffer_days=days) for days in buffers)
    metrics = RuleInputs.load(Tables(spark, data_dir)).metric_rows(runs)
    totals = (
        runs.fan_out(metrics.filter(run.review_window.holds("trans_date")))
        .groupBy(
            runs.column(lambda r: r.buffer_days).alias("buffer_days"), "trans_date"
        )
        .agg(
            F.count("*").alias("metric_rows"),
            sum_amounts("qualifieddebitamt").alias("amount"),
        )
    )
    grid_rows = [
        {"buffer_days": b, "trans_date": day}
        for b in buffers
        for day in run.review_window
    ]
    grid = inline_table(spark, grid_rows, "buffer_days int, trans_date date")
    baseline = F.first("metric_rows").over(
        Window.partitionBy("trans_date").orderBy("buffer_days")
    )
    return (
        grid.join(totals, grid.columns, "left")
        .fillna(0)
        .withColumn("rows_gained", F.col("metric_rows") - baseline)
    )
