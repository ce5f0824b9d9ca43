"""Retention job that purges expired cases and the personal data in their details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.dates import date_literal
from cagewatch.operators.skew import salted_join
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sinks.parquet import append_missing_rows
from cagewatch.sources.patrons import REPORTED
from cagewatch.workspace import materialize

CURRENT = "current"
ON_HOLD = "held"
PURGED = "purged"


def purge_expired(
    source: CaseStore, target: CaseStore, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Copy ``source`` to a new ``target`` store, excluding cases filed before ``cutoff``.

    A case is on hold, and is retained, if its patron was ever reported or has an open review.
    Purged rows are never written to ``target``, but their hashes and ids are recorded so that a
    reload cannot recreate them. ``source`` is not modified: its owner deletes it once the jobs have
    switched to ``target``. The purge is idempotent and safe to rerun after an interruption.

    Returns each ``case_id`` with its hash, ``process_date`` and ``action``.
    """
    outcome = F.col("outcome")
    holds = reviews.filter(outcome.isNull() | (outcome == REPORTED))
    holds = holds.selectExpr("ptnid", "true AS is_on_hold").distinct()
    action = (
        F.when(F.col("process_date") >= date_literal(cutoff), CURRENT)
        .when(F.col("is_on_hold"), ON_HOLD)
        .otherwise(PURGED)
        .alias("action")
    )
    cases = salted_join(
        source.cases.read(), holds, ["ptnid"], "left", spread_by=["case_id"]
    )
    actions = materialize(cases.select("case_id", CASE_HASH, "process_date", action))
    purged = actions.filter(F.col("action") == PURGED)

    if target.reserved_ids.read().isEmpty():
        target.reserve_ids(source.used_ids())
    append_missing_rows(
        target.purged, source.purged.read().union(purged[[CASE_HASH]]).distinct()
    )
    append_missing_rows(target.unhashed, source.unhashed.read())
    append_missing_rows(target.orphans, source.orphans.read())
    for source_table, target_table in (
        (source.creations, target.creations),
        (source.attributes, target.attributes),
        (source.details, target.details),
        (source.cases, target.cases),
    ):
        purged_ids = purged.select("case_id")
        append_missing_rows(
            target_table,
            salted_join(
                source_table.read(),
                purged_ids,
                ["case_id"],
                "left_anti",
                source_table.spec.key,
            ),
        )
    return actions
