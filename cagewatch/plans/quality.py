"""Data quality checks for input gaps that would hide transactions or patrons from the rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_counts, sum_amounts
from cagewatch.functions.text import trim_to_null
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import filter_qualifying_rows
from cagewatch.sources.metrics import REDEMPTION_METRICS, MetricCatalog, metric_rows
from cagewatch.sources.patrons import patron_names
from cagewatch.sources.specs import EXTRACT_FIELDS, TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.sources.versions import current_transactions
from cagewatch.workspace import materialize

# Files are extracted in the morning, so a version arriving in the next day's file is still on time.
ON_TIME_LAG_DAYS = 1

# Transaction ids and timestamps are nearly unique per row.
_HIGH_CARDINALITY_COLUMNS = ("transid", "lastmoddate", "transdt")


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, duplicates, new ids and late rows per property and calendar day."""
    feed = Tables(spark, data_dir).read(TRANSACTIONS)
    file_keys = ["src_property", "load_date"]
    lag_days = F.datediff("load_date", F.to_date("lastmoddate"))
    delivery_stats = (
        feed.groupBy(*file_keys, "transid", "lastmoddate")
        .count()
        .groupBy(*file_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.sum(F.when(lag_days > ON_TIME_LAG_DAYS, F.col("count"))).alias(
                "late_rows"
            ),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
    new_transaction_counts = (
        feed.groupBy(*TRANSACTIONS.key)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy(*file_keys)
        .agg(F.count("*").alias("new_transactions"))
    )
    daily_stats = materialize(
        delivery_stats.join(new_transaction_counts, file_keys, "left")
    )

    calendar = daily_stats.select(
        F.sequence(F.min("load_date"), F.max("load_date"))
    ).scalar()
    expected_files = (
        daily_stats.select("src_property")
        .distinct()
        .withColumn("calendar", calendar)
        .select("src_property", F.explode("calendar").alias("load_date"))
    )
    count_columns = ["repeated_rows", "new_transactions", "late_rows"]
    is_missing = (F.col("row_count") == 0).alias("is_missing")
    return (
        expected_files.join(daily_stats, file_keys, "left")
        .fillna(0, ["row_count", *count_columns])
        .select(*file_keys, "row_count", is_missing, *count_columns, "max_lag_days")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank, distinct and most-frequent-value counts per property and column."""
    feed = Tables(spark, data_dir).read(TRANSACTIONS)
    # A task holds every distinct value it sees, so profile high-cardinality columns separately.
    # Each scan reads only the property and the columns being profiled.
    high_cardinality_groups = [[name] for name in _HIGH_CARDINALITY_COLUMNS]
    other_columns = [
        name for name in EXTRACT_FIELDS if name not in _HIGH_CARDINALITY_COLUMNS
    ]
    return reduce(
        DataFrame.union,
        [
            _profile_columns(feed, columns)
            for columns in [*high_cardinality_groups, other_columns]
        ],
    )


def _profile_columns(feed: DataFrame, columns: list[str]) -> DataFrame:
    # Unpivot to one row per cell, with one value column per data type to avoid casting to string.
    dtypes = [EXTRACT_FIELDS[name] for name in columns]
    value_columns = {
        dtype: f"slot_{index}" for index, dtype in enumerate(sorted(set(dtypes)))
    }
    cells = [
        F.struct(
            F.lit(position).alias("position"),
            *[
                (
                    F.col(name) if dtype == source_dtype else F.lit(None).cast(dtype)
                ).alias(value_column)
                for dtype, value_column in value_columns.items()
            ],
        )
        for position, (name, source_dtype) in enumerate(zip(columns, dtypes))
    ]
    row_count = F.col("count")
    is_not_null = F.expr(
        " OR ".join(
            f"{value_column} IS NOT NULL" for value_column in value_columns.values()
        )
    )
    is_blank = (
        F.trim(value_columns["string"]) == ""
        if "string" in value_columns
        else F.lit(False)
    )
    column_name = F.lit(columns)[F.col("position")].alias("column_name")
    return (
        feed.select("src_property", F.inline(F.array(*cells)))
        .groupBy("src_property", "position", *value_columns.values())
        .count()
        .groupBy("src_property", column_name)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_counts(F.when(~is_not_null, row_count)).alias("null_rows"),
            sum_counts(F.when(is_blank, row_count)).alias("blank_rows"),
            F.count_if(is_not_null).alias("distinct_values"),
            F.max(F.when(is_not_null, row_count).otherwise(0)).alias("top_value_rows"),
        )
    )


def type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped metrics, transaction count and total amount for each transaction type."""
    tables = Tables(spark, data_dir)
    catalog = MetricCatalog.load(tables)
    types = (
        catalog.type_names.join(catalog.memberships, "transtypname", "left")
        .groupBy("dttypid", F.col("transtypname").alias("dttypname"))
        .agg(F.sort_array(F.collect_list("metric_name")).alias("metric_names"))
    )
    usage = (
        current_transactions(tables)
        .groupBy("dttypid")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts("debitamt").alias("amount"),
        )
    )
    metrics = F.col("metric_names")
    coverage = (
        F.when(metrics.isNull(), "unlisted")
        .when(F.arrays_overlap(metrics, F.lit(list(REDEMPTION_METRICS))), "monitored")
        .when(F.size(metrics) > 0, "other_metric")
        .otherwise("unmapped")
    )
    return (
        types.join(usage, "dttypid", "full")
        .fillna(0, ["transaction_count", "amount"])
        .select(
            "dttypid",
            "dttypname",
            F.coalesce(metrics, F.array()).alias("metric_names"),
            coverage.alias("coverage"),
            "transaction_count",
            "amount",
        )
    )


def unknown_patrons(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize redemptions by patrons who are missing or unnamed in the customer master."""
    tables = Tables(spark, data_dir)
    activity = (
        filter_qualifying_rows(metric_rows(tables), settings.min_amount)
        .groupBy("ptnid")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts("qualifieddebitamt").alias("amount"),
            F.min("trans_date").alias("first_date"),
            F.max("trans_date").alias("last_date"),
            F.count_distinct("src_property").alias("property_count"),
        )
    )
    problem = F.when(F.col("customernumber").isNull(), "unlisted").otherwise("unnamed")
    return (
        activity.join(
            patron_names(tables), F.col("ptnid") == F.col("customernumber"), "left"
        )
        .filter(trim_to_null("customername").isNull())
        .select("ptnid", problem.alias("problem"), *activity.columns[1:])
    )
