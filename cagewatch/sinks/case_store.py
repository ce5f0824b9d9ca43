"""Case storage with idempotent writes and recovery from interrupted runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_amounts
from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.functions.payload import PayloadField
from cagewatch.operators.key_filter import filter_possible_matches
from cagewatch.operators.skew import salted_join
from cagewatch.rule import cases
from cagewatch.rule.alerts import CASE_HASH, Alerts
from cagewatch.rule.runs import ARCHIVE
from cagewatch.sinks.parquet import AppendTable, ParquetTable, append_missing
from cagewatch.sources.specs import TableSpec
from cagewatch.workspace import materialize

# Columns that keep the values from the run that started a case, even if another run completes it.
_RESTART_STABLE_COLUMNS = ("case_id", "jobrunid", "islookback", "process_date")


@dataclass(frozen=True)
class CaseWritePlan:
    """The cases missing from a store and the table writes that add them, to be run in order."""

    cases: DataFrame
    writes: Sequence[Callable[[], None]]


class CaseStore:
    """A single-writer store for the case, attribute, creation and detail tables of one schema.

    The tables join on ``case_id``. There is no cross-table transaction, so consistency relies on
    write order: the creation row is written first to mark a case as started, and the case row is
    written last to commit its hash. Purged hashes and cases in ``filed_elsewhere`` also count as
    already filed.
    """

    def __init__(
        self,
        open_table: Callable[[TableSpec], AppendTable],
        filed_elsewhere: DataFrame | None = None,
    ):
        self.filed_elsewhere = filed_elsewhere
        self.cases = open_table(cases.CASES)
        self.attributes = open_table(cases.ATTRIBUTES)
        self.creations = open_table(cases.CREATIONS)
        self.details = open_table(cases.DETAILS)
        self.unhashed = open_table(cases.UNHASHED_ALERTS)
        self.orphans = open_table(cases.ORPHANED_DETAILS)
        self.purged = open_table(cases.PURGED_HASHES)
        self.reserved_ids = open_table(cases.RESERVED_IDS)

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        base_path: str,
        filed_elsewhere: DataFrame | None = None,
    ) -> CaseStore:
        """Open a store backed by Parquet tables, each of which is created on first write."""
        return cls(partial(ParquetTable, spark, base_path), filed_elsewhere)

    def is_empty(self) -> bool:
        """Return whether the store has no completed import and no started cases."""
        return self.cases.read().isEmpty() and self.creations.read().isEmpty()

    def import_history(
        self, history_df: DataFrame, details_df: DataFrame | None = None
    ) -> None:
        """Seed an empty store with historical cases, preserving all rows and IDs.

        Case rows are written last, so an import interrupted before that point can be retried.
        """
        if details_df is not None:
            self.reserve_ids(details_df)
            if self.details.read().isEmpty():
                parent_cases_df = history_df.select(
                    "case_id", CASE_HASH, "process_date"
                )
                self.details.append(
                    salted_join(
                        details_df, parent_cases_df, ["case_id"], "left", ["transid"]
                    )
                )
            elif self.details.read().count() != details_df.count():
                raise RuntimeError(
                    "The store holds other details than those to be imported."
                )
        self.cases.append(history_df.withColumn("customername", F.lit(None)))

    def reserve_ids(self, used_ids_df: DataFrame) -> None:
        """Record the maximum ``case_id`` in ``used_ids_df`` so that new IDs start above it."""
        self.reserved_ids.append(used_ids_df.agg(F.max("case_id").alias("case_id")))

    def used_ids(self) -> DataFrame:
        """Return case IDs, including at least the highest one ever assigned or reserved."""
        tables = self.cases, self.creations, self.reserved_ids
        id_dfs = [table.highest("case_id") for table in tables]
        if self.filed_elsewhere is not None:
            id_dfs.append(self.filed_elsewhere.select("case_id"))
        return reduce(DataFrame.union, id_dfs)

    def with_standing(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``is_known`` (the hash was already filed) and ``begun`` (its creation row, if any).

        Stored hashes are prefiltered against ``candidates_df`` before the shuffle, so
        ``candidates_df`` is evaluated more than once.
        """
        known_dfs = [
            self.cases.matching(candidates_df),
            self.purged.matching(candidates_df),
        ]
        if self.filed_elsewhere is not None:
            known_dfs.append(
                filter_possible_matches(
                    self.filed_elsewhere, candidates_df, [CASE_HASH]
                )
            )
        matches_df = self.creations.matching(candidates_df).select(
            CASE_HASH, F.struct(*_RESTART_STABLE_COLUMNS).alias("begun")
        )
        for known_df in known_dfs:
            matches_df = matches_df.unionByName(
                known_df.select(CASE_HASH), allowMissingColumns=True
            )
        status_df = matches_df.groupBy(CASE_HASH).agg(
            F.bool_or(F.isnull("begun")).alias("is_known"),
            F.min("begun").alias("begun"),
        )
        return candidates_df.join(status_df, CASE_HASH, "left").fillna(
            False, "is_known"
        )

    def prepare(
        self,
        alerts: Alerts,
        payload_fields: Sequence[PayloadField] = cases.CASE_PAYLOAD,
    ) -> CaseWritePlan:
        """Build the write plan for the alerts without modifying the store."""
        max_case_id = self.used_ids().agg(F.max("case_id")).first()[0] or 0
        unfiled_df = cases.deduplicate_cases(
            self.with_standing(alerts.cases).filter("NOT is_known")
        )
        new_cases_df = materialize(
            cases.add_run_metadata(
                cases.assign_case_ids(unfiled_df, max_case_id), alerts.runs
            ).withColumns(
                {
                    name: F.expr(f"coalesce(begun.{name}, {name})")
                    for name in _RESTART_STABLE_COLUMNS
                }
            )
        )
        new_count, resumed_count = new_cases_df.selectExpr(
            "count(*)", "count(begun)"
        ).first()
        outputs = (
            (self.creations, new_cases_df),
            (self.attributes, cases.attribute_rows(new_cases_df)),
            (self.details, cases.detail_rows(alerts.of(new_cases_df), payload_fields)),
            (self.cases, new_cases_df),
        )
        # Checking for existing rows is only necessary when resuming after an interrupted run.
        writes = [
            (
                partial(append_missing, table, df)
                if resumed_count
                else partial(table.append, df)
            )
            for table, df in outputs
        ]
        return CaseWritePlan(new_cases_df, writes if new_count else ())

    def file(
        self,
        alerts: Alerts,
        payload_fields: Sequence[PayloadField] = cases.CASE_PAYLOAD,
    ) -> DataFrame:
        """Write and return the cases in ``alerts`` that are not already stored."""
        plan = self.prepare(alerts, payload_fields)
        for write in plan.writes:
            write()
        return plan.cases

    def set_aside_unhashed(self, alerts: Alerts) -> None:
        """Quarantine alert rows with a null case hash, once per rule and process date."""
        unhashed_df = alerts.of(
            alerts.cases.filter(F.col(CASE_HASH).isNull())
        ).transactions()
        append_missing(
            self.unhashed,
            cases.add_run_metadata(unhashed_df, alerts.runs),
            alerts.runs.process_dates,
        )

    def created_cases(self, process_dates: DateRange = ALL_DAYS) -> DataFrame:
        """Return the cases filed by runs for the given process dates, excluding archived cases."""
        run_creations_df = self.creations.read(process_dates).filter(
            F.col("filed_by") != ARCHIVE
        )
        return self.cases.read(process_dates).join(
            run_creations_df, "case_id", "left_semi"
        )

    def row_counts(
        self, process_dates: DateRange = ALL_DAYS, by: str = CASE_HASH
    ) -> DataFrame:
        """Count rows in each of the four tables and sum the detail amounts, per case hash or ID."""
        tables = {
            "case_rows": self.cases,
            "attribute_rows": self.attributes,
            "creation_rows": self.creations,
        }
        details_df = self.details.read(process_dates)
        combined_df = details_df.selectExpr(
            by, "'detail_rows' AS counter", "qualifieddebitamt"
        )
        for count_column, table in tables.items():
            combined_df = combined_df.union(
                table.read(process_dates).selectExpr(by, f"'{count_column}'", "NULL")
            )
        count_columns = (*tables, "detail_rows")
        return combined_df.groupBy(by).agg(
            *[
                F.expr(f"count_if(counter = '{name}') AS {name}")
                for name in count_columns
            ],
            sum_amounts("qualifieddebitamt").alias("detail_amount"),
        )
