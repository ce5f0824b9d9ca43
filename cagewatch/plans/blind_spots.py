"""Queries that show what daily runs miss or get wrong due to late-arriving or corrected data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import (
    ALL_DAYS,
    DateRange,
    add_days,
    date_literal,
    collect_distinct_dates,
)
from cagewatch.plans.alerts import alert_episodes
from cagewatch.plans.defaults import DEFAULT_PAST_RUN, DEFAULT_RUN
from cagewatch.rule.alerts import (
    CASE_HASH,
    select_alert_windows,
    filter_qualifying_for_runs,
)
from cagewatch.rule.comparison import compare_windows
from cagewatch.rule.evaluation import RuleInputs, may_count
from cagewatch.rule.runs import Run, RunSet
from cagewatch.rule.windows import END, filter_qualifying_rows
from cagewatch.sinks.transactions import same_transactions
from cagewatch.sources.metrics import METRIC_COLUMNS, metric_rows
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.sources.versions import current_versions
from cagewatch.workspace import materialize

# The non-key transaction columns recorded in a case.
_FILED_COLUMNS = tuple(name for name in METRIC_COLUMNS if name not in TRANSACTIONS.key)


def late_data_impact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_PAST_RUN
) -> DataFrame:
    """Return the alerts that late-arriving data would add, withdraw or change for a past run."""
    inputs = RuleInputs.load(Tables(spark, data_dir))
    runs = RunSet([run])
    original_df = inputs.windows(runs).withColumn("side", F.lit("run"))
    candidates_df = inputs.feed.read(ALL_DAYS).filter(may_count(runs))
    qualifying_df = filter_qualifying_for_runs(
        runs.share(_get_current_metric_rows(candidates_df, inputs)), runs
    )
    recomputed_df = select_alert_windows(qualifying_df, runs).withColumn(
        "side", F.lit("hindsight")
    )
    return compare_windows(
        original_df.unionByName(recomputed_df),
        "impact",
        {"run": "withdrawn", "hindsight": "missed"},
    )


def unreviewed_redemptions(
    spark: SparkSession, data_dir: str, template_run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return qualifying redemptions whose current version is never counted by a daily run.

    Their load date is so far from their transaction date (``lag_days``) that no run configured
    like ``template_run`` covers both.
    """
    min_lag_days = (
        template_run.load_window.start - template_run.review_window.end
    ).days
    max_lag_days = (
        template_run.load_window.end - template_run.review_window.start
    ).days
    return (
        filter_qualifying_rows(
            metric_rows(Tables(spark, data_dir)), template_run.settings.min_amount
        )
        .withColumn("lag_days", F.datediff("load_date", "trans_date"))
        .filter(
            ~F.col("is_repeat") & ~F.col("lag_days").between(min_lag_days, max_lag_days)
        )
        .select(*METRIC_COLUMNS, "load_date", "lag_days")
    )


def alert_detection_delay(
    spark: SparkSession,
    data_dir: str,
    template_run: Run = DEFAULT_RUN,
    as_of: date | None = None,
) -> DataFrame:
    """Return each currently known alert episode and the first daily run to raise an alert in it.

    Replays every run that had input files, through ``as_of`` (by default the latest load date). An
    episode is due the day after its first alert, and ``delay_days`` is measured from that date. Its
    ``status`` is raised, not_due, or missed if it was due and no run has raised it.
    """
    inputs = RuleInputs.load(Tables(spark, data_dir))
    load_dates = collect_distinct_dates(inputs.feed.read(ALL_DAYS), "load_date")
    as_of = as_of or max(load_dates, default=date.min)
    lookback_days = template_run.settings.raw_load_days + template_run.buffer_days - 1
    process_date_ranges = (
        DateRange(day, min(add_days(day, lookback_days), as_of)) for day in load_dates
    )
    replay_runs = (
        replace(template_run, process_date=day)
        for day in sorted(set().union(*process_date_ranges))
    )

    raised_df = inline_table(spark, [], f"patron bigint, {END} date, process_date date")
    for runs in RunSet.passes(replay_runs):
        process_date = runs.column(lambda run: run.process_date)
        raised_df = raised_df.union(
            inputs.windows(runs).select("ptnid", END, process_date)
        )
    is_in_episode = F.expr(
        f"ptnid = patron AND {END} BETWEEN episode_start AND episode_end"
    )
    due_date = F.date_add("episode_start", template_run.settings.rolling_days + 1)
    status = (
        F.when(F.isnotnull("first_raised"), "raised")
        .when(due_date > date_literal(as_of), "not_due")
        .otherwise("missed")
    )
    return (
        alert_episodes(spark, data_dir, template_run.settings)
        .join(raised_df, is_in_episode, "left")
        .groupBy("ptnid", "episode_start", "episode_end", "amount")
        .agg(F.min("process_date").alias("first_raised"))
        .withColumns(
            {"delay_days": F.datediff("first_raised", due_date), "status": status}
        )
    )


def corrected_case_transactions(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_PAST_RUN
) -> DataFrame:
    """Return the filed and current values of a past run's case transactions that have changed.

    Filed cases are immutable, so investigators need this list alongside them. A transaction that
    is no longer a redemption is flagged ``is_voided`` and has no current values. For the others,
    ``changed_columns`` lists the corrected columns.
    """
    inputs = RuleInputs.load(Tables(spark, data_dir))
    join_keys = list(TRANSACTIONS.key)
    filed_df = materialize(
        inputs.alerts(RunSet([run])).transactions().dropna(subset=CASE_HASH)
    )
    current_df = _get_current_metric_rows(filed_df, inputs).filter("NOT is_repeat")
    change_exprs = [
        f"if(now IS NULL OR now.{c} <=> {c}, NULL, '{c}')" for c in _FILED_COLUMNS
    ]
    return (
        filed_df.join(
            current_df.select(*join_keys, F.struct(*_FILED_COLUMNS).alias("now")),
            join_keys,
            "left",
        )
        .selectExpr(
            CASE_HASH,
            *join_keys,
            "now IS NULL AS is_voided",
            f"array_compact(array({', '.join(change_exprs)})) AS changed_columns",
            *_FILED_COLUMNS,
            *[f"now.{name} AS current_{name}" for name in _FILED_COLUMNS],
        )
        .filter("is_voided OR size(changed_columns) > 0")
    )


def _get_current_metric_rows(
    transactions_df: DataFrame, inputs: RuleInputs
) -> DataFrame:
    """Return the current metric rows of the given transactions, plus a few false positives.

    All other transactions are filtered out before versions are ranked.
    """
    versions_df = same_transactions(transactions_df)(inputs.feed.read(ALL_DAYS))
    return inputs.catalog.rows(current_versions(versions_df, TRANSACTIONS))
