"""Migrate the two-table case archive to the four-table case store."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import salted_join
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.rule.cases import SOURCE_NAME, attribute_rows
from cagewatch.rule.runs import ARCHIVE
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sinks.parquet import append_missing, append_missing_rows
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.workspace import materialize, scratch_table


def migrate_archive(
    cases: DataFrame, details: DataFrame, store: CaseStore
) -> DataFrame:
    """Migrate archived cases, deduplicating by hash and storing orphaned details separately.

    The case with the lowest ID is kept unchanged, and its duplicates' transactions are reassigned
    to it, keeping the row with the highest amount per transaction. Idempotent: safe to retry or
    rerun. Returns the mapping from each archived ``case_id`` to its ``target_case_id``.
    """
    deduped_cases = materialize(first_per_key(cases, [CASE_HASH], ["case_id"]))
    target_ids = deduped_cases.selectExpr(
        CASE_HASH, "case_id AS target_case_id", "process_date"
    )
    id_mapping = materialize(
        salted_join(
            cases.select("case_id", CASE_HASH),
            target_ids,
            [CASE_HASH],
            spread_by=["case_id"],
        )
    )
    joined_df = salted_join(
        details, id_mapping, ["case_id"], "left", spread_by=["transid"]
    )
    remapped_df = joined_df.dropna(subset="target_case_id").withColumn(
        "case_id", F.col("target_case_id")
    )
    # The columns after the amount are only tie-breakers that make deduplication deterministic.
    order_by = [F.desc_nulls_last("qualifieddebitamt"), "transdt", "transattributeval"]
    deduped_details = scratch_table(
        first_per_key(remapped_df, [*TRANSACTIONS.key, "case_id"], order_by)
    )

    store.reserve_ids(cases.select("case_id").union(details.select("case_id")))
    append_missing(
        store.creations, _build_creation_rows(deduped_cases, deduped_details)
    )
    append_missing(store.attributes, attribute_rows(deduped_cases))
    append_missing(store.details, deduped_details)
    append_missing_rows(store.orphans, joined_df.filter("target_case_id IS NULL"))
    append_missing(store.cases, deduped_cases.withColumn("customername", F.lit(None)))
    return id_mapping.select("case_id", "target_case_id")


def _build_creation_rows(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Build case creation rows. Review dates are null because the archive does not record them."""
    summaries = details.groupBy("case_id").agg(
        F.count("*").alias("detail_rows"),
        F.min("transdt").alias("first_transdt"),
        F.max("transdt").alias("last_transdt"),
        F.sort_array(F.collect_set("src_property")).alias("property_names"),
    )
    return cases.join(summaries, "case_id", "left").withColumns(
        {
            "detail_rows": F.coalesce("detail_rows", F.lit(0)),
            "property_names": F.coalesce("property_names", F.array()),
            "srcname": F.lit(SOURCE_NAME),
            "filed_by": F.lit(ARCHIVE),
            "review_start": F.lit(None),
            "review_end": F.lit(None),
        }
    )
