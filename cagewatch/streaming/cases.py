"""A stream that runs the daily rule whenever a load date is complete."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cagewatch.folders import list_child_names, create_marker_file
from cagewatch.functions.dates import DateRange, collect_distinct_dates
from cagewatch.jobs.filing import file_alerts
from cagewatch.operators.skew import salted_join
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import STREAM, Run, RunSet
from cagewatch.rule.settings import DEFAULT_SETTINGS, SettingsSource, resolve_settings
from cagewatch.rule.windows import WINDOW_COLUMNS
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import STORED_CASES
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.replay import replay

logger = logging.getLogger(__name__)


class CaseCreation(FeedStream):
    """Uses each complete load date as a process date and files its new cases exactly once.

    A date is processed only after the feed marks it complete, regardless of how its files arrive.
    ``tables`` supplies the lookup tables. Pass the daily job's ``store`` so that each case is filed
    by whichever job runs first. By default the stream uses its own store in ``folder``, which also
    accounts for the archived cases.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        tables: Tables,
        settings: SettingsSource = DEFAULT_SETTINGS,
        store: CaseStore | None = None,
    ):
        super().__init__(feed, folder)
        self.tables = tables
        self.settings = settings
        self.store = store or CaseStore.in_folder(
            self.spark, folder, tables.read(STORED_CASES)
        )
        self._days_run = f"{folder}/days_run"

    def source(self) -> DataFrame:
        return self.feed.arrivals().union(self.feed.completions())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run the rule for the pending dates, oldest first, using the batch ID as the job run ID."""
        pending_dates = self._due_days(batch_df)
        settings = resolve_settings(self.settings)
        if settings is None:
            logger.error("%d file days wait for valid settings.", len(pending_dates))
            return
        inputs = RuleInputs.load(self.tables, self.feed)
        pending_runs = (
            Run(day, settings, job_run_id=batch_id, filed_by=STREAM)
            for day in pending_dates
        )
        for run_set in RunSet.passes(pending_runs):
            file_alerts(inputs.alerts(run_set), self.store)
            create_marker_file(
                self.spark, f"{self._days_run}/{run_set.process_dates.end}"
            )

    def result(self) -> DataFrame:
        details = self.store.details.read()
        cases = self.store.created_cases()
        details = details.drop(CASE_HASH, "process_date")
        return salted_join(details, cases, ["case_id"], spread_by=["transid"]).select(
            CASE_HASH,
            "process_date",
            "ptnid",
            "customername",
            "transsource",
            "src_property",
            "transid",
            "qualifieddebitamt",
            *WINDOW_COLUMNS,
        )

    def _due_days(self, batch_df: DataFrame) -> list[date]:
        """Return the complete load dates that follow the last processed one or have late files."""
        complete_through = self.feed.complete_through()
        if complete_through is None:
            return []
        last_processed = [
            date.fromisoformat(name)
            for name in list_child_names(self.spark, self._days_run)[-1:]
        ]
        pending_df = self.feed.read(
            DateRange(max(last_processed, default=date.min), complete_through)
        )
        pending_dates = set(collect_distinct_dates(pending_df, "load_date")) - set(
            last_processed
        )
        if last_processed:
            pending_dates.update(
                day
                for day in collect_distinct_dates(batch_df, "load_date")
                if day <= complete_through
            )
        return sorted(pending_dates)


def stream_case_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `CaseCreation` and return the transactions of all filed cases."""
    tables = Tables(spark, data_dir)
    return replay(tables, partial(CaseCreation, tables=tables))
