"""Dry-run queries that evaluate the daily rule without filing any cases."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_amounts
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.rule.alerts import CASE_HASH, Alerts, filter_qualifying_for_runs
from cagewatch.rule.cases import new_cases
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import RUN, Run, RunSet
from cagewatch.rule.windows import WINDOW_TYPES
from cagewatch.sources.parameters import load_rules
from cagewatch.sources.requests import PRODUCTION_SCHEMA
from cagewatch.sources.specs import STORED_CASES, TRANSACTIONS, TableSpec
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.sources.versions import current_versions
from cagewatch.workspace import scratch_table

logger = logging.getLogger(__name__)

_CASE_SUMMARY = TableSpec(
    "case_summary",
    {
        "ruleid": "string",
        "ptnid": "bigint",
        "transsource": "string",
        CASE_HASH: "string",
        **WINDOW_TYPES,
        "detail_rows": "bigint",
    },
)


def rule_case_transactions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the transactions in each patron's latest alert window, with case hash and name."""
    return (
        RuleInputs.load(Tables(spark, data_dir))
        .alerts(RunSet([run]))
        .transactions()
        .drop(RUN)
    )


def recent_alert_windows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the alerted patrons and their windows. This is the fastest way to preview a run."""
    return RuleInputs.load(Tables(spark, data_dir)).windows(RunSet([run])).drop(RUN)


def unfiled_cases(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the cases a run would file: those whose hash is not already stored."""
    tables = Tables(spark, data_dir)
    cases = RuleInputs.load(tables).alerts(RunSet([run])).cases
    return _CASE_SUMMARY.conform(new_cases(cases, tables.read(STORED_CASES)))


def all_rules_one_run(
    spark: SparkSession,
    data_dir: str,
    process_date: date = DEFAULT_RUN.process_date,
    env_schema: str = PRODUCTION_SCHEMA,
) -> DataFrame:
    """Return the cases for all rule variants with valid settings, sharing a scan of the feed."""
    tables = Tables(spark, data_dir)
    rules = sorted(load_rules(tables, env_schema).items())
    if invalid_rule_ids := [rule_id for rule_id, settings in rules if settings is None]:
        logger.warning(
            "Skipping rules with invalid settings: %s", ", ".join(invalid_rule_ids)
        )
    valid_runs = [
        Run(process_date, settings, rule_id) for rule_id, settings in rules if settings
    ]
    inputs = RuleInputs.load(tables)
    cases = inline_table(spark, [], _CASE_SUMMARY.schema)
    for runs in RunSet.passes(valid_runs):
        cases = cases.unionByName(_CASE_SUMMARY.conform(inputs.alerts(runs).cases))
    return cases.dropna(subset=CASE_HASH)


def run_control_totals(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row count, patron count and total amount at each stage, from load to alerts."""
    inputs = RuleInputs.load(Tables(spark, data_dir))
    runs = RunSet([run])
    loaded = inputs.feed.read(run.load_window)
    deduped = scratch_table(current_versions(loaded, TRANSACTIONS))
    in_metrics = inputs.catalog.rows(deduped)
    reviewed = in_metrics.filter(run.review_window.holds("trans_date"))
    alerts = Alerts.find(
        filter_qualifying_for_runs(runs.share(in_metrics), runs), inputs.customers, runs
    )
    stages = {
        "loaded": loaded,
        "deduplicated": deduped,
        "in_metrics": in_metrics,
        "reviewed": reviewed,
        "qualified": reviewed.filter(
            F.col("qualifieddebitamt") >= run.settings.min_amount
        ),
        "alerted": alerts.transactions(),
    }
    stage_dfs = [
        df.withColumnRenamed("qualifieddebitamt", "debitamt").select(
            F.lit(stage).alias("stage"), "ptnid", "debitamt"
        )
        for stage, df in stages.items()
    ]
    totals = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("stage")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ptnid").alias("patrons"),
            sum_amounts("debitamt").alias("amount"),
        )
    )
    all_stages = inline_table(
        spark, [{"stage": stage} for stage in stages], "stage string"
    )
    return all_stages.join(totals, "stage", "left").fillna(0)
