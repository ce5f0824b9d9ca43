"""Queries that ingest, quarantine and upsert raw extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.jobs.ingest import LANDED_TRANSACTIONS, LineLoader
from cagewatch.sinks.change_table import SIGN, ChangeTable
from cagewatch.sinks.transactions import merge_versions
from cagewatch.sources.landing import LandingZone
from cagewatch.sources.specs import LANDING, TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.workspace import create_scratch_folder


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored, typed rows for extract lines that pass schema validation."""
    return _load_lines(Tables(spark, data_dir)).accepted.read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract lines that fail schema validation, with the first error for each."""
    return _load_lines(Tables(spark, data_dir)).quarantine.read()


def landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted lines and return the current transactions with their merge action."""
    tables = Tables(spark, data_dir)
    target = ChangeTable(
        spark, create_scratch_folder(spark, "upsert"), LANDED_TRANSACTIONS
    )
    merge_versions(target, tables.read(TRANSACTIONS).withColumn("line_id", F.lit(None)))
    batch = merge_versions(target, _load_lines(tables).accepted.read())

    merge_key = list(TRANSACTIONS.key)
    updated_keys = (
        target.changes(batch).filter(F.col(SIGN) < 0).select(*merge_key, SIGN)
    )
    action = (
        F.when(F.col("line_id").isNull(), "kept")
        .when(F.col(SIGN).isNull(), "inserted")
        .otherwise("updated")
    )
    merged = target.read().join(updated_keys, merge_key, "left")
    return merged.select(*TRANSACTIONS.columns, action.alias("merge_action"))


def _load_lines(tables: Tables) -> LineLoader:
    """Write the lines to a landing zone in the properties' delivery layout and ingest all days."""
    landing_dir = create_scratch_folder(tables.spark, "landing")
    zone = LandingZone(tables.spark, f"{landing_dir}/inbox")
    zone.deliver(tables.read(LANDING))
    loader = LineLoader(tables.spark, landing_dir)
    loader.load(zone)
    return loader
