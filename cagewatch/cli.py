"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import fields, replace
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import DateRange, add_days
from cagewatch.jobs.backfill import backfill
from cagewatch.jobs.daily import (
    DONE,
    NO_SETTINGS,
    InvalidArguments,
    RunArguments,
    run_daily,
)
from cagewatch.jobs.extracts import REJECTED, load_extracts
from cagewatch.jobs.ingest import LineLoader
from cagewatch.jobs.migration import migrate_archive
from cagewatch.jobs.promotion import promote_settings
from cagewatch.jobs.queue import RUN_LOG, work_off_queue
from cagewatch.jobs.retention import purge_expired
from cagewatch.jobs.window_refresh import WindowTable
from cagewatch.plans.defaults import DEFAULT_ARGUMENTS
from cagewatch.rule.cases import CASES
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import RUN, Run
from cagewatch.rule.settings import DAILY_RULE_ID, RuleSettings, SettingsSource
from cagewatch.session import build_session
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sinks.database import Database
from cagewatch.sinks.parquet import ParquetTable
from cagewatch.sources import specs
from cagewatch.sources.feed import Feed
from cagewatch.sources.landing import LandingZone
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.parameters import load_settings
from cagewatch.sources.requests import (
    ENVIRONMENTS,
    PRODUCTION_SCHEMA,
    SCHEMAS,
    TEST_MODES,
)
from cagewatch.sources.tables import LOCATION_SETTING_PREFIX, CATALOG_PREFIX, Tables
from cagewatch.sources.typed_files import MissingColumns
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.cases import CaseCreation
from cagewatch.streaming.handovers import TicketHandovers
from cagewatch.streaming.totals import MetricTotals, SlidingAlerts
from cagewatch.streaming.transactions import TransactionUpsert, VersionIngest
from cagewatch.streaming.visits import PatronVisits
from cagewatch.workspace import released_afterwards

logger = logging.getLogger(__name__)

EXIT_MISSING_SETTINGS = 1
EXIT_BAD_ARGUMENTS = 2
EXIT_REJECTED_FILES = 3

_STREAMS = (
    "versions",
    "transactions",
    "totals",
    "warnings",
    "cases",
    "visits",
    "handovers",
)


class _NoSettings(Exception):
    """Raised when the rule settings a job requires are missing or invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cagewatch").setLevel(logging.INFO)
    spark = build_session()
    try:
        with _configure_table_locations(spark, options), released_afterwards(spark):
            options.job(Tables(spark, options.tables), options)
    except MissingColumns as error:
        logger.error("Refused: %s", error)
        return EXIT_REJECTED_FILES
    except InvalidArguments as error:
        logger.error("Refused: %s", error)
        return EXIT_BAD_ARGUMENTS
    except _NoSettings:
        logger.error(
            "Stopped: set rule %s in schema %s first.",
            options.ruleid,
            options.env_schema,
        )
        return EXIT_MISSING_SETTINGS
    return 0


def _daily(tables: Tables, options: Namespace) -> None:
    """Evaluate the rule for one process date and file the new cases."""
    arguments = RunArguments(
        **{f.name: getattr(options, f.name) for f in fields(RunArguments)}
    )
    open_store = partial(_open_store, tables, options.store)
    report = run_daily(arguments, tables, open_store, options.dry_run, options.output)
    if report.status == NO_SETTINGS:
        raise _NoSettings
    if report.status == DONE:
        if arguments.run_test_mode != "no":
            report.alerts.transactions().drop(RUN).show(truncate=False)
        CASES.conform(report.new_cases).show(truncate=False)
        if not options.output:
            logger.info("Only the first rows are shown; --output exports them all.")


def _backfill(tables: Tables, options: Namespace) -> None:
    """Backfill lookback cases for a range of past process dates."""
    dates = DateRange(options.first, options.last)
    template = Run(
        dates.start,
        _require_settings(tables, options),
        options.ruleid,
        options.jobrunid,
    )
    store = _open_store(tables, options.store, options.env_schema)
    backfill(dates, template, RuleInputs.load(tables), store)


def _queue(tables: Tables, options: Namespace) -> None:
    """Run and log the queued requests that are not yet in the run log."""
    run_log = ParquetTable(tables.spark, options.output, RUN_LOG)
    open_store = partial(_open_store, tables, options.store)
    work_off_queue(tables.read(specs.RUN_REQUESTS), tables, open_store, run_log)


def _import_cases(tables: Tables, options: Namespace) -> None:
    """Import the archived cases unchanged into an empty case store."""
    store = _open_store(tables, options.store, options.env_schema)
    if not store.is_empty():
        raise InvalidArguments(f"the store of {options.env_schema} is not empty")
    store.import_history(
        tables.read(specs.STORED_CASES), tables.read(specs.STORED_CASE_DETAILS)
    )


def _migrate_cases(tables: Tables, options: Namespace) -> None:
    """Migrate the archive to a case store, deduplicating cases and their transactions."""
    store = _open_store(tables, options.store, options.env_schema)
    migrate_archive(
        tables.read(specs.STORED_CASES), tables.read(specs.STORED_CASE_DETAILS), store
    )


def _purge(tables: Tables, options: Namespace) -> None:
    """Copy the case store to a new location, excluding expired cases."""
    if options.successor == options.store:
        raise InvalidArguments("the successor must be another store")
    store = _open_store(tables, options.store, options.env_schema)
    target_store = _open_store(tables, options.successor, options.env_schema)
    actions = purge_expired(
        store, target_store, tables.read(specs.PATRON_REVIEWS), options.cutoff
    )
    actions.groupBy("action").count().show()
    logger.warning(
        "The expired cases are gone only once you have removed the old store."
    )


def _promote_settings(tables: Tables, options: Namespace) -> None:
    """Promote a rule's settings from one schema to another."""
    if not promote_settings(
        tables, options.env_schema, options.target_schema, options.ruleid
    ):
        raise _NoSettings


def _load_extracts(tables: Tables, options: Namespace) -> None:
    """Validate typed extracts against the declared schema and append them to the feed."""
    report = load_extracts(options.extracts, Feed.of(tables))
    report.groupBy("status", "missing_columns", "cast_columns").count().show(
        truncate=False
    )
    if rejected_count := report.filter(F.col("status") == REJECTED).count():
        raise MissingColumns(f"{rejected_count} extracts lack declared columns")


def _mark_complete(tables: Tables, options: Namespace) -> None:
    """Mark the feed as complete through a date so that the case stream can process it."""
    Feed.of(tables).mark_complete(options.through)


def _ingest(tables: Tables, options: Namespace) -> None:
    """Parse raw extract lines into typed rows and quarantine the invalid ones."""
    zone = LandingZone(tables.spark, tables.location(specs.LANDING))
    LineLoader(tables.spark, options.output).load(
        zone, DateRange(options.first, options.last)
    )


def _refresh_windows(tables: Tables, options: Namespace) -> None:
    """Incrementally refresh the stored rolling totals from a range of load dates."""
    settings = _get_settings_source(tables, options)
    table = WindowTable(
        tables.spark, options.output, MetricCatalog.load(tables), settings
    )
    batch_ids = table.apply(
        Feed.of(tables).read(DateRange(options.first, options.last))
    )
    table.changed_windows(batch_ids).groupBy("change_type").count().show()


def _stream(tables: Tables, options: Namespace) -> None:
    """Start or resume a streaming job on the feed."""
    job = _create_stream(tables, options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _report(tables: Tables, options: Namespace) -> None:
    """Run a named query and either preview the result or write it to Parquet."""
    result = options.query(
        tables.spark, tables.folder, **_build_query_arguments(tables, options)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_query_arguments(tables: Tables, options: Namespace) -> dict[str, object]:
    """Build the date, settings and store keyword arguments that the query's signature accepts."""
    param_names = inspect.signature(options.query).parameters.keys()
    day = options.process_date
    candidates = {
        **dict.fromkeys(["process_date", "as_of", "scored_from"], day),
        "process_dates": DateRange(options.first or day, day),
        "stored_through": add_days(day, -1),
        "env_schema": options.env_schema,
        "arguments": replace(
            DEFAULT_ARGUMENTS,
            env_schema=options.env_schema,
            process_date=str(day),
            ruleid=options.ruleid,
        ),
    }
    if param_names & {"settings", "rolling_days", "run", "like"}:
        settings = _require_settings(tables, options)
        run = Run(day, settings, options.ruleid)
        candidates.update(
            settings=settings, rolling_days=settings.rolling_days, run=run, like=run
        )
    if options.store:
        if "store" not in param_names:
            raise InvalidArguments(f"{options.query.__name__} reads no case store")
        candidates["store"] = _open_store(tables, options.store, options.env_schema)
    return {name: candidates[name] for name in param_names & candidates.keys()}


def _create_stream(tables: Tables, options: Namespace) -> FeedStream:
    feed = Feed.of(tables)
    folder = options.output
    settings = _get_settings_source(tables, options)
    match options.name:
        case "versions":
            return VersionIngest(feed, folder)
        case "transactions":
            return TransactionUpsert(feed, folder)
        case "totals":
            return MetricTotals(feed, folder, MetricCatalog.load(tables), settings)
        case "warnings":
            return SlidingAlerts(feed, folder, MetricCatalog.load(tables), settings)
        case "cases":
            store = options.store and _open_store(
                tables, options.store, options.env_schema
            )
            return CaseCreation(feed, folder, tables, settings, store)
        case "visits":
            return PatronVisits(feed, folder)
        case _:
            return TicketHandovers(feed, folder, MetricCatalog.load(tables))


def _get_settings_source(tables: Tables, options: Namespace) -> SettingsSource:
    return partial(load_settings, tables, options.env_schema, options.ruleid)


def _require_settings(tables: Tables, options: Namespace) -> RuleSettings:
    settings = load_settings(tables, options.env_schema, options.ruleid)
    if settings is None:
        raise _NoSettings
    return settings


def _open_store(tables: Tables, location: str, env_schema: str) -> CaseStore:
    if location.startswith("jdbc:"):
        return CaseStore(Database(tables.spark, location, env_schema).table)
    return CaseStore.in_folder(tables.spark, f"{location}/{env_schema}")


@contextmanager
def _configure_table_locations(
    spark: SparkSession, options: Namespace
) -> Iterator[None]:
    """Temporarily set table group locations in the session config so every query uses them."""
    locations = {specs.FEED_GROUP: options.feed}
    for group in specs.LOOKUP_GROUPS:
        catalog_location = (
            options.lookup_schema and CATALOG_PREFIX + options.lookup_schema
        )
        locations[group] = getattr(options, group) or catalog_location
    with ExitStack() as stack:
        for group, location in locations.items():
            if location:
                conf_key = LOCATION_SETTING_PREFIX + group
                stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key, ""))
                spark.conf.set(conf_key, location)
        yield


def _named_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"cagewatch.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query cagewatch.plans.{name}") from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cagewatch", description="Rolling-window transaction monitoring."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        sub.add_argument("--tables", required=True, help="folder of the source tables")
        sub.add_argument("--feed", help="other folder that holds the feed")
        for group in specs.LOOKUP_GROUPS:
            sub.add_argument(
                f"--{group}", help=f"folder or {CATALOG_PREFIX}SCHEMA of the {group}"
            )
        sub.add_argument("--lookup-schema", help="catalog schema of all three")
        sub.set_defaults(job=job, ruleid=DAILY_RULE_ID)
        return sub

    store_args = ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", required=True, help="folder or JDBC URL of the case stores"
    )
    schema_args = ArgumentParser(add_help=False)
    schema_args.add_argument(
        "--schema", dest="env_schema", default=PRODUCTION_SCHEMA, choices=SCHEMAS
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="folder of the job's own tables"
    )
    date_args = ArgumentParser(add_help=False)
    date_args.add_argument(
        "--first", required=True, type=date.fromisoformat, help="first day"
    )
    date_args.add_argument(
        "--last", required=True, type=date.fromisoformat, help="last day"
    )

    sub = add_command("daily", _daily, store_args, schema_args)
    sub.add_argument("--env", required=True, help=" or ".join(ENVIRONMENTS))
    sub.add_argument("--job-run", dest="jobrunid", required=True)
    sub.add_argument("--process-date", required=True, help="yyyy-MM-dd")
    sub.add_argument("--rule", dest="ruleid", default=DAILY_RULE_ID)
    sub.add_argument(
        "--test-mode", dest="run_test_mode", default="no", help=", ".join(TEST_MODES)
    )
    sub.add_argument("--lookback", dest="islookback", default="no", help="yes or no")
    sub.add_argument(
        "--dry-run", action="store_true", help="show the new cases without filing"
    )
    sub.add_argument(
        "--output", help="new folder for all cases and transactions of the run"
    )

    sub = add_command("backfill", _backfill, store_args, schema_args, date_args)
    sub.add_argument("--job-run", dest="jobrunid", required=True, type=int)
    sub.add_argument("--rule", dest="ruleid", default=DAILY_RULE_ID)

    add_command("queue", _queue, store_args, output_args)
    add_command("import-cases", _import_cases, store_args, schema_args)
    add_command("migrate-cases", _migrate_cases, store_args, schema_args)
    add_command("ingest", _ingest, date_args, output_args)
    add_command(
        "refresh-windows", _refresh_windows, schema_args, date_args, output_args
    )

    sub = add_command("purge", _purge, store_args, schema_args)
    sub.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="first day to keep"
    )
    sub.add_argument(
        "--successor", required=True, help="folder or JDBC URL of the new stores"
    )

    sub = add_command("promote-settings", _promote_settings)
    sub.add_argument("--from", dest="env_schema", required=True, choices=SCHEMAS)
    sub.add_argument("--to", dest="target_schema", required=True, choices=SCHEMAS)
    sub.add_argument("--rule", dest="ruleid", default=DAILY_RULE_ID)

    sub = add_command("load-extracts", _load_extracts)
    sub.add_argument(
        "--extracts", required=True, help="folder of the extracts' Parquet files"
    )

    sub = add_command("mark-complete", _mark_complete)
    sub.add_argument(
        "--through", required=True, type=date.fromisoformat, help="last whole day"
    )

    sub = add_command("stream", _stream, schema_args, output_args)
    sub.add_argument("name", choices=_STREAMS)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument(
        "--store", help="for cases: the case stores to share with the daily job"
    )

    sub = add_command("report", _report, schema_args)
    sub.add_argument("query", type=_named_query, help="such as alerts.alert_episodes")
    sub.add_argument("--process-date", type=date.fromisoformat, default=date.today())
    sub.add_argument(
        "--first", type=date.fromisoformat, help="first date of a report on several"
    )
    sub.add_argument("--rule", dest="ruleid", default=DAILY_RULE_ID)
    sub.add_argument("--store", help="case stores to report on instead of the archive")
    sub.add_argument("--output", help="new folder for the result")
    return parser
