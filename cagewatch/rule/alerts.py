"""Core rule logic: derive each patron's latest alert, cases and transactions from metric rows.

This module does not read or write named tables, so it works on any feed with the metric schema.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.operators.digest import GroupDigest
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import NO_HOT_KEYS, HotKeys, get_shuffle_partitions
from cagewatch.rule.runs import RUN, RUNS, Run, RunSet, applies_to_run
from cagewatch.rule.windows import (
    AMOUNT,
    COUNT,
    END,
    START,
    WINDOW_COLUMNS,
    daily_totals,
    is_inside_window,
    latest_alerts,
    rolling_columns,
)
from cagewatch.sources.metrics import METRIC_COLUMNS
from cagewatch.workspace import materialize

CASE_HASH = "transmonitoringcasehashval"
# The columns that precede the window's sorted transaction ids in the case hash input.
CASE_HASH_PREFIX_COLUMNS = ("ptnid", "ruleid", "transsource")

_CASE_COLUMNS = (*WINDOW_COLUMNS, CASE_HASH, "customername", "ruleid")
ALERT_COLUMNS = (*METRIC_COLUMNS, *_CASE_COLUMNS)

_PATRON_RUN_KEY = ("ptnid", RUN)


def apply_rule(metric_rows: DataFrame, customers: DataFrame, run: Run) -> DataFrame:
    """Return the transactions in each patron's latest recent alerting window, with the case hash.

    ``metric_rows`` has the `METRIC_COLUMNS` and ``customers`` has ``customernumber`` and
    ``customername``; neither needs unique keys. Duplicate rows count towards window totals. The
    result has the `ALERT_COLUMNS` and is deduplicated by property and transaction id, keeping the
    row with the latest window end.
    """
    runs = RunSet([run])
    metrics_df = metric_rows.withColumns(
        {"trans_date": F.to_date("transdt"), "is_repeat": F.lit(False)}
    )
    customer_names = first_per_key(
        customers, ["customernumber"], [F.asc_nulls_last("customername")]
    )
    alerts = Alerts.find(
        filter_qualifying_for_runs(runs.share(metrics_df), runs), customer_names, runs
    )
    # The columns after the patron id are only tie-breakers to keep deduplication deterministic.
    order_by = [F.desc(END), "ptnid", *METRIC_COLUMNS]
    return first_per_key(
        alerts.transactions().drop(RUN), ["transid", "src_property"], order_by
    )


def filter_qualifying_for_runs(metric_rows: DataFrame, runs: RunSet) -> DataFrame:
    """Filter rows with a patron id by the review window and minimum amount of their `RUNS`."""
    df = metric_rows.filter("ptnid IS NOT NULL")
    df = runs.keep_dated(df, "trans_date", lambda run: run.review_window)
    df = runs.keep_at_least(
        df, "qualifieddebitamt", lambda run: run.settings.min_amount
    )
    return df.select(*METRIC_COLUMNS, "trans_date", "is_repeat", RUNS)


def select_alert_windows(qualifying_df: DataFrame, runs: RunSet) -> DataFrame:
    """Return the latest alerting window per `RUN` and patron, provided that it is recent."""
    daily_df = daily_totals(qualifying_df, ["ptnid", RUNS])
    # Daily totals are shuffled before the per-run fan-out. Spark cannot anticipate that row
    # growth, so only let it coalesce the partitions when there is a single run.
    if len(runs) > 1:
        daily_df = daily_df.repartition(
            get_shuffle_partitions(daily_df.sparkSession), "ptnid"
        )
    else:
        daily_df = daily_df.repartition("ptnid")
    windows = runs.fan_out(daily_df).withColumns(_rolling_columns_for_runs(runs))
    recent_windows = windows.filter(
        F.col(END) >= runs.column(lambda run: run.recent_ends.start)
    )
    alert_windows = latest_alerts(recent_windows, runs.alert_test, _PATRON_RUN_KEY)
    return alert_windows.select(*_PATRON_RUN_KEY, *WINDOW_COLUMNS)


@dataclass(frozen=True)
class Alerts:
    """The alerts produced by a set of runs.

    ``cases`` has one row per `RUN`, alerted patron and source, with the window, the case hash (null
    without a source), the customer's name and a summary of the transactions. ``counted`` holds the
    qualifying transactions, which are shared across runs and joined to cases on demand.
    """

    runs: RunSet
    cases: DataFrame
    counted: DataFrame
    hot_patrons: HotKeys

    @classmethod
    def find(
        cls, qualifying_df: DataFrame, customers: DataFrame, runs: RunSet
    ) -> Alerts:
        """Evaluate the runs on the output of `filter_qualifying_for_runs`.

        ``customers`` must have one row per customer number.
        """
        qualifying_df = materialize(qualifying_df)
        hot_keys = HotKeys.find(qualifying_df, ["ptnid"])
        customer_names = customers.selectExpr("customernumber AS ptnid", "customername")
        cases = _build_hashed_cases(qualifying_df, runs, hot_keys).join(
            customer_names, "ptnid", "left"
        )
        # Materialize so that the case hash is not recomputed for every joined transaction.
        return cls(runs, materialize(cases), qualifying_df, hot_keys)

    def of(self, cases: DataFrame) -> Alerts:
        """Return a copy restricted to the given cases."""
        return replace(self, cases=cases)

    def of_runs(self, *run_indices: int) -> Alerts:
        """Return a copy restricted to the runs at the given indices."""
        return self.of(self.cases.filter(F.col(RUN).isin(*run_indices)))

    def transactions(self, *case_columns: str) -> DataFrame:
        """Return distinct case transactions with `RUN`, `ALERT_COLUMNS` and ``case_columns``."""
        cases = self.cases.selectExpr(
            *_PATRON_RUN_KEY,
            *_CASE_COLUMNS,
            *case_columns,
            "transsource AS case_source",
        )
        joined_df = _join_to_windows(
            self.counted.filter("NOT is_repeat"), cases, self.hot_patrons
        )
        return joined_df.filter("transsource <=> case_source").select(
            RUN, *ALERT_COLUMNS, *case_columns
        )


def _build_hashed_cases(
    qualifying_df: DataFrame, runs: RunSet, hot_keys: HotKeys
) -> DataFrame:
    """Build and hash cases within each patron's partition, keeping hot keys distributed."""
    rule_id = runs.column(lambda run: run.rule_id)

    def select_alert_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        pruned_df = df.drop(
            "transtypname", "qualifieddebitamt", "paperrefnum", "checknum"
        )
        return _join_to_windows(
            pruned_df, select_alert_windows(df, runs), hot_keys
        ).withColumn("ruleid", rule_id)

    aggregations = [
        *[F.any_value(name).alias(name) for name in WINDOW_COLUMNS],
        F.count_if(~F.col("is_repeat")).alias("detail_rows"),
        F.min("transdt").alias("first_transdt"),
        F.max("transdt").alias("last_transdt"),
        F.sort_array(F.collect_set("src_property")).alias("property_names"),
    ]
    digest = GroupDigest(
        _PATRON_RUN_KEY, CASE_HASH_PREFIX_COLUMNS, "transid", aggregations
    )
    skewed_df, non_skewed_df = hot_keys.split(qualifying_df)
    cases = digest.gathered(select_alert_rows(non_skewed_df, NO_HOT_KEYS))
    if hot_keys:
        cases = cases.unionByName(
            digest.streamed(select_alert_rows(skewed_df, hot_keys))
        )
    return cases.withColumnRenamed("digest", CASE_HASH)


def _join_to_windows(
    qualifying_df: DataFrame, windows: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each row to the patron's windows that include it; at most one matches per run."""
    joined_df = hot_keys.join(qualifying_df, windows, ["ptnid"], spread_by=["transid"])
    return joined_df.filter(applies_to_run() & is_inside_window())


def _rolling_columns_for_runs(runs: RunSet) -> dict[str, Column]:
    """Build `rolling_columns` using the window length of each row's run."""
    lengths = sorted({run.settings.rolling_days for run in runs})
    columns_by_length = {
        days: rolling_columns(_PATRON_RUN_KEY, days) for days in lengths
    }
    if len(lengths) == 1:
        return columns_by_length[lengths[0]]
    rolling_days = runs.column(lambda run: run.settings.rolling_days)
    return {
        name: F.coalesce(
            *[
                F.when(rolling_days == days, columns_by_length[days][name])
                for days in lengths
            ]
        )
        for name in (START, COUNT, AMOUNT)
    }
