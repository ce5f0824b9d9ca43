"""Queries that run the filing jobs end to end against a copy of the case store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date
from functools import cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import ALL_DAYS, DateRange, add_days
from cagewatch.jobs.backfill import backfill
from cagewatch.jobs.daily import RunArguments, RunReport, run_daily
from cagewatch.jobs.queue import RUN_LOG, work_off_queue
from cagewatch.jobs.review import EXPORTED_TRANSACTIONS
from cagewatch.plans.case_history import case_lineage
from cagewatch.plans.case_tables import empty_store, store_copy
from cagewatch.plans.defaults import DEFAULT_ARGUMENTS, DEFAULT_LOOKBACK, DEFAULT_RUN
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.rule.comparison import compare_windows
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import RUN, Run, RunSet
from cagewatch.rule.windows import WINDOW_COLUMNS, WINDOW_TYPES
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sinks.database import Database
from cagewatch.sinks.parquet import ParquetTable
from cagewatch.sources.parameters import load_settings
from cagewatch.sources.requests import OK, PRODUCTION_SCHEMA, UAT_SCHEMA
from cagewatch.sources.specs import RUN_REQUESTS, STORED_CASES, TableSpec
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.streaming.cases import CaseCreation
from cagewatch.streaming.replay import ReplayedFeed
from cagewatch.workspace import is_single_process, create_scratch_folder, scratch_table

DATABASE_URL_SETTING = "spark.cagewatch.caseDatabase.url"

_CASE_SUMMARY_COLUMNS = ("ptnid", "transsource", *WINDOW_COLUMNS)
_COMPARISON_WINDOWS = TableSpec(
    "sided_windows", {"side": "string", "ptnid": "bigint", **WINDOW_TYPES}
)


def daily_rule_run(
    spark: SparkSession, data_dir: str, arguments: RunArguments = DEFAULT_ARGUMENTS
) -> DataFrame:
    """Run the scheduled job, writing to the four case tables, and return the cases it added."""
    tables = Tables(spark, data_dir)
    open_store = cache(lambda env_schema: store_copy(tables, with_details=True))
    report = run_daily(arguments, tables, open_store)
    return _read_added_cases(spark, report, open_store)


def case_database_write(
    spark: SparkSession, data_dir: str, arguments: RunArguments = DEFAULT_ARGUMENTS
) -> DataFrame:
    """Run the scheduled job against the investigators' SQL database and return this run's cases.

    The JDBC URL comes from the session's `DATABASE_URL_SETTING`. If unset, a single-process session
    uses an in-memory Derby database that is private to the process and dropped afterwards.
    """
    tables = Tables(spark, data_dir)
    with _open_case_database(spark) as url:

        @cache
        def open_store(env_schema: str) -> CaseStore:
            store = CaseStore(Database(spark, url, env_schema).table)
            if env_schema == PRODUCTION_SCHEMA and store.is_empty():
                store.import_history(tables.read(STORED_CASES))
            return store

        added_cases = _read_added_cases(
            spark, run_daily(arguments, tables, open_store), open_store
        )
        job_run_id = F.lit(arguments.jobrunid).try_cast("long")
        return scratch_table(added_cases.filter(F.col("jobrunid") == job_run_id))


def run_review_export(
    spark: SparkSession, data_dir: str, arguments: RunArguments = DEFAULT_ARGUMENTS
) -> DataFrame:
    """File the previous day's cases, then dry-run the job and return its exported transactions."""
    tables = Tables(spark, data_dir)
    export_dir = create_scratch_folder(spark, "review")
    open_store = cache(lambda env_schema: store_copy(tables, with_details=True))
    previous_date = add_days(date.fromisoformat(arguments.process_date), -1)
    run_daily(replace(arguments, process_date=str(previous_date)), tables, open_store)
    run_daily(arguments, tables, open_store, dry_run=True, export_to=export_dir)
    return ParquetTable(spark, export_dir, EXPORTED_TRANSACTIONS).read()


def connected_case_store(
    spark: SparkSession, data_dir: str, arguments: RunArguments = DEFAULT_ARGUMENTS
) -> DataFrame:
    """Run the streaming and daily jobs against one copy of the archive and return its lineage.

    The stream processes the days before the process date, the daily job files that date, and the
    stream then resumes from that date onwards.
    """
    tables = Tables(spark, data_dir)
    process_date = date.fromisoformat(arguments.process_date)
    store = store_copy(tables, with_details=True)
    feed = ReplayedFeed.as_of(tables, add_days(process_date, -1))
    get_settings = partial(
        load_settings, tables, arguments.env_schema, arguments.ruleid
    )
    stream = CaseCreation(
        feed, create_scratch_folder(spark, "stream"), tables, get_settings, store
    )
    stream.catch_up()
    run_daily(arguments, tables, lambda env_schema: store)
    feed.release(DateRange(process_date, date.max))
    stream.catch_up()
    return case_lineage(spark, data_dir, store)


def next_day_new_cases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """File cases for the previous day and then for ``run``; return the second day's new cases."""
    tables = Tables(spark, data_dir)
    store = store_copy(tables)
    runs = RunSet([replace(run, process_date=add_days(run.process_date, -1)), run])
    alerts = RuleInputs.load(tables).alerts(runs)
    previous_alerts = alerts.of_runs(0)
    current_alerts = alerts.of_runs(1)
    store.file(previous_alerts)
    added_cases = store.file(current_alerts)
    previously_alerted = previous_alerts.cases.selectExpr(
        "ptnid", "true AS alerted_day_before"
    ).distinct()
    return (
        added_cases.join(previously_alerted, "ptnid", "left")
        .fillna(False, "alerted_day_before")
        .select(CASE_HASH, *_CASE_SUMMARY_COLUMNS, "detail_rows", "alerted_day_before")
    )


def case_write_restart(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, stop_after: int = 2
) -> DataFrame:
    """Simulate a failure after ``stop_after`` table writes, then restart the run and rerun it.

    Returns each new case's row counts in the four tables. The attempts share only on-disk state.
    """
    tables = Tables(spark, data_dir)
    store_dir = create_scratch_folder(spark, "cases")
    for max_writes in (stop_after, None, None):
        store = CaseStore.in_folder(
            spark, store_dir, filed_elsewhere=tables.read(STORED_CASES)
        )
        alerts = RuleInputs.load(tables).alerts(RunSet([run]))
        for write in store.prepare(alerts).writes[:max_writes]:
            write()
    return store.row_counts()


def lookback_backfill(
    spark: SparkSession,
    data_dir: str,
    process_dates: DateRange = DEFAULT_LOOKBACK,
    template_run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Backfill a range of process dates; return each filed case and how many dates produced it."""
    tables = Tables(spark, data_dir)
    store = store_copy(tables)
    date_counts = backfill(process_dates, template_run, RuleInputs.load(tables), store)
    return (
        _with_row_counts(store, process_dates)
        .join(date_counts, CASE_HASH)
        .select(
            CASE_HASH,
            "process_date",
            *_CASE_SUMMARY_COLUMNS,
            "detail_rows",
            "detail_amount",
            "dates_seen",
            "islookback",
        )
    )


def scheduled_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued run requests with one store per schema and return the accepted runs."""
    tables = Tables(spark, data_dir)

    @cache
    def open_store(env_schema: str) -> CaseStore:
        return (
            store_copy(tables)
            if env_schema == PRODUCTION_SCHEMA
            else empty_store(spark)
        )

    run_log = ParquetTable(spark, create_scratch_folder(spark, "queue"), RUN_LOG)
    work_off_queue(tables.read(RUN_REQUESTS), tables, open_store, run_log)
    accepted_runs = run_log.read().filter(F.col("verdict") == OK)
    return accepted_runs.drop("verdict", "jobrunid", "islookback", "unhashed_rows")


def uat_on_production_data(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Apply the UAT settings to production data and show which patrons' alerts would change.

    UAT cases are filed in a separate store; the production store is never opened.
    """
    tables = Tables(spark, data_dir)
    runs_by_env = {
        env: replace(run, settings=settings)
        for env, env_schema in (("prod", PRODUCTION_SCHEMA), ("uat", UAT_SCHEMA))
        if (settings := load_settings(tables, env_schema, run.rule_id))
    }
    windows = inline_table(spark, [], _COMPARISON_WINDOWS.schema)
    if runs_by_env:
        alerts = RuleInputs.load(tables).alerts(RunSet(runs_by_env.values()))
        windows = alerts.cases.withColumn("side", F.get(F.lit(list(runs_by_env)), RUN))
        empty_store(spark).file(alerts.of(windows.filter(F.col("side") == "uat")))
    return compare_windows(
        windows, "difference", {"prod": "prod_only", "uat": "uat_only"}
    )


@contextmanager
def _open_case_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of the configured database, or of an in-memory one dropped on exit."""
    if configured_url := spark.conf.get(DATABASE_URL_SETTING, None):
        yield configured_url
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors reach."
        )
    derby_url = f"jdbc:derby:memory:cases{uuid.uuid4().hex}"
    try:
        yield f"{derby_url};create=true"
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{derby_url};drop=true")


def _with_row_counts(store: CaseStore, process_dates: DateRange) -> DataFrame:
    """Return the cases filed by runs for ``process_dates``, with their row counts per table."""
    counts = store.row_counts(process_dates, by="case_id").filter("creation_rows > 0")
    return store.cases.read(process_dates).join(counts, "case_id")


def _read_added_cases(
    spark: SparkSession, report: RunReport, open_store: Callable[[str], CaseStore]
) -> DataFrame:
    """Read the cases filed for a run's process date; return no rows if the run did not execute."""
    if report.alerts:
        store = open_store(report.arguments.env_schema)
        dates = report.alerts.runs.process_dates
    else:
        store, dates = empty_store(spark), ALL_DAYS
    audit_columns = (
        "jobrunid",
        "islookback",
        "attribute_rows",
        "detail_rows",
        "detail_amount",
    )
    return _with_row_counts(store, dates).select(
        CASE_HASH, *_CASE_SUMMARY_COLUMNS, *audit_columns
    )
