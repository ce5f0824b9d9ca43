"""Queries that dry-run case store maintenance on a copy of the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.jobs.migration import migrate_archive
from cagewatch.jobs.retention import purge_expired
from cagewatch.operators.skew import salted_join
from cagewatch.plans.case_tables import empty_store, store_copy
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.sources.specs import PATRON_REVIEWS, STORED_CASE_DETAILS, STORED_CASES
from cagewatch.sources.tables import Tables


def case_archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the migration action and resulting row counts for each archived case id."""
    tables = Tables(spark, data_dir)
    store = empty_store(spark)
    details = tables.read(STORED_CASE_DETAILS)
    id_mapping = migrate_archive(tables.read(STORED_CASES), details, store)
    action = (
        F.when(F.isnull("target_case_id"), "orphaned")
        .when(F.col("target_case_id") == F.col("case_id"), "kept")
        .otherwise("merged")
    )
    summary_columns = [
        "source_rows",
        "attribute_rows",
        "creation_rows",
        "detail_rows",
        "detail_amount",
    ]
    return (
        id_mapping.join(_count_rows_per_case(details, "source_rows"), "case_id", "full")
        .join(store.row_counts(by="case_id"), "case_id", "left")
        .join(
            _count_rows_per_case(store.orphans.read(), "quarantined_rows"),
            "case_id",
            "left",
        )
        .fillna(0, [*summary_columns, "quarantined_rows"])
        .select(
            "case_id",
            action.alias("action"),
            "target_case_id",
            *summary_columns,
            "quarantined_rows",
        )
    )


def case_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 9, 1)
) -> DataFrame:
    """Report the retention action for each archived case and the data remaining after the purge."""
    tables = Tables(spark, data_dir)
    source_store = store_copy(tables, with_details=True)
    target_store = empty_store(spark)
    actions = purge_expired(
        source_store, target_store, tables.read(PATRON_REVIEWS), cutoff
    )
    tombstones = target_store.purged.read().withColumn("is_remembered", F.lit(True))
    return (
        salted_join(actions, tombstones, [CASE_HASH], "left", spread_by=["case_id"])
        .join(
            _count_rows_per_case(source_store.details.read(), "details_before"),
            "case_id",
            "left",
        )
        .join(
            _count_rows_per_case(target_store.details.read(), "details_after"),
            "case_id",
            "left",
        )
        .join(
            target_store.cases.read().selectExpr("case_id", "true AS is_stored"),
            "case_id",
            "left",
        )
        .fillna(0, ["details_before", "details_after"])
        .fillna(False)
        .select(
            *("case_id", "process_date", "action", "details_before", "details_after"),
            *("is_stored", "is_remembered"),
        )
    )


def _count_rows_per_case(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("case_id").agg(F.count("*").alias(output_column))
