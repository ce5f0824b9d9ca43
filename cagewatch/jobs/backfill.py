"""Backfill cases over a range of past process dates."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.dates import DateRange
from cagewatch.jobs.daily import InvalidArguments
from cagewatch.jobs.filing import file_alerts
from cagewatch.rule.alerts import CASE_HASH
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import BACKFILL, Run, RunSet
from cagewatch.sinks.case_store import CaseStore

logger = logging.getLogger(__name__)


def backfill(
    process_dates: DateRange, template: Run, inputs: RuleInputs, store: CaseStore
) -> DataFrame:
    """Evaluate the ``template`` run for each process date and file the results as lookback cases.

    Equivalent to running each date in chronological order, but multiple dates share one scan of the
    feed. Idempotent: a retry or rerun creates no duplicates. Returns every case hash found, new or
    existing, with ``dates_seen``, the number of process dates that produced it.
    """
    if process_dates.start > process_dates.end:
        raise InvalidArguments(f"there are no process dates from {process_dates}")
    template = replace(template, is_lookback=True, filed_by=BACKFILL)
    all_runs = (replace(template, process_date=day) for day in process_dates)
    hash_dfs = []
    for runs in RunSet.passes(all_runs):
        alerts = inputs.alerts(runs)
        _, counts = file_alerts(alerts, store)
        for run, run_counts in zip(runs, counts):
            logger.info("Lookback for %s: %s", run.process_date, run_counts)
        hash_dfs.append(alerts.cases.select(CASE_HASH).dropna())
    all_hashes_df = reduce(DataFrame.unionByName, hash_dfs)
    return all_hashes_df.groupBy(CASE_HASH).agg(F.count("*").alias("dates_seen"))
