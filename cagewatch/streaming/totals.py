"""Streams that maintain incremental aggregates, with retractions for corrections and voids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_counts, sum_amounts
from cagewatch.jobs.live_totals import IncrementalAggregate
from cagewatch.jobs.window_refresh import compute_daily_deltas
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings, SettingsSource
from cagewatch.rule.windows import (
    AMOUNT,
    COUNT,
    END,
    START,
    WINDOW_TYPES,
    is_alert,
    sliding_windows,
)
from cagewatch.sinks.change_table import SIGN, ChangeTable, signed
from cagewatch.sources.feed import Feed
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.specs import TableSpec
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.replay import replay
from cagewatch.workspace import released_afterwards

METRIC_TOTALS = TableSpec(
    "metric_totals",
    {
        "src_property": "string",
        "metric_name": "string",
        "trans_date": "date",
        "transaction_count": "bigint",
        "amount": MONEY_TOTAL_TYPE,
        "qualified_count": "bigint",
        "qualified_amount": MONEY_TOTAL_TYPE,
    },
    key=("trans_date", "src_property", "metric_name"),
)

SLIDING_WINDOWS = TableSpec(
    "sliding_windows",
    {"ptnid": "bigint", **WINDOW_TYPES},
    key=(END, "ptnid", START),
    sorted_by=END,
)
WARNINGS = TableSpec("warnings", SLIDING_WINDOWS.columns, SLIDING_WINDOWS.key)


class _TotalsStream(IncrementalAggregate, FeedStream):
    """An incremental aggregate that applies each micro-batch using the settings then in effect."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        catalog: MetricCatalog,
        settings: SettingsSource,
        output: TableSpec,
    ):
        FeedStream.__init__(self, feed, folder)
        IncrementalAggregate.__init__(
            self, feed.spark, folder, catalog, settings, output
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df)

    def catch_up(self) -> None:
        """Process new files, then apply any settings change even if no files have arrived."""
        super().catch_up()
        with released_afterwards(self.spark):
            self.follow_settings()

    def result(self) -> DataFrame:
        return self.output.read()


class MetricTotals(_TotalsStream):
    """Maintains daily counts and sums per property and redemption metric."""

    def __init__(
        self,
        feed: Feed,
        folder: str,
        catalog: MetricCatalog,
        settings: SettingsSource = DEFAULT_SETTINGS,
    ):
        super().__init__(feed, folder, catalog, settings, METRIC_TOTALS)

    def adjust(self, batch_id: int, changes: DataFrame, settings: RuleSettings) -> None:
        deltas = self._totals(changes, settings)
        self.output.add(
            batch_id, deltas, row_count="transaction_count", dated_by="trans_date"
        )

    def recompute(
        self, batch_id: int, transactions: DataFrame, settings: RuleSettings
    ) -> None:
        self.output.replace(
            batch_id, self.output.read(), self._totals(transactions, settings)
        )

    def _totals(self, changes: DataFrame, settings: RuleSettings) -> DataFrame:
        amount = F.col("qualifieddebitamt")
        is_qualified = amount >= settings.min_amount
        return (
            self.catalog.rows(changes)
            .groupBy(*METRIC_TOTALS.key)
            .agg(
                F.sum(SIGN).alias("transaction_count"),
                sum_amounts(signed(amount)).alias("amount"),
                sum_counts(F.when(is_qualified, F.col(SIGN))).alias("qualified_count"),
                sum_amounts(F.when(is_qualified, signed(amount))).alias(
                    "qualified_amount"
                ),
            )
        )


class SlidingAlerts(_TotalsStream):
    """Maintains each patron's daily sliding windows and publishes those that trigger an alert.

    Each batch of ``output`` lists the warnings that it raised (+1) and retracted (-1).
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        catalog: MetricCatalog,
        settings: SettingsSource = DEFAULT_SETTINGS,
    ):
        super().__init__(feed, folder, catalog, settings, WARNINGS)
        self.windows = ChangeTable(self.spark, folder, SLIDING_WINDOWS)

    def adjust(self, batch_id: int, changes: DataFrame, settings: RuleSettings) -> None:
        self.windows.add(
            batch_id, self._windows(changes, settings), row_count=COUNT, dated_by=END
        )
        self.output.commit(
            batch_id,
            self.windows.changes(batch_id).filter(is_alert(settings.alert_test)),
        )

    def recompute(
        self, batch_id: int, transactions: DataFrame, settings: RuleSettings
    ) -> None:
        self.windows.replace(
            batch_id, self.windows.read(), self._windows(transactions, settings)
        )
        alert_windows = self.windows.read().filter(is_alert(settings.alert_test))
        self.output.replace(batch_id, self.output.read(), alert_windows)

    def compared_with(self, batch_id: int) -> DataFrame:
        """Diff the warnings as of ``batch_id`` against the current ones, with a change type for each."""

        def select_totals(warnings: DataFrame, prefix: str) -> DataFrame:
            total_exprs = f"{COUNT} AS {prefix}_count", f"{AMOUNT} AS {prefix}_amount"
            return warnings.selectExpr("ptnid", END, *total_exprs)

        old_df = select_totals(self.output.read(before=batch_id + 1), "old")
        new_df = select_totals(self.output.read(), "new")
        change_type = (
            F.when(F.isnull("old_count"), "raised")
            .when(F.isnull("new_count"), "withdrawn")
            .when(F.expr("old_count = new_count AND old_amount = new_amount"), "kept")
            .otherwise("changed")
        )
        joined_df = old_df.join(new_df, ["ptnid", END], "full")
        return joined_df.select(
            "ptnid", END, change_type.alias("change_type"), *joined_df.columns[2:]
        )

    def _is_begun(self, batch_id: int) -> bool:
        return self.windows.last_batch() >= batch_id

    def _windows(self, changes: DataFrame, settings: RuleSettings) -> DataFrame:
        return sliding_windows(
            compute_daily_deltas(changes, self.catalog, settings), settings.rolling_days
        )


def stream_metric_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `MetricTotals` and return daily totals per property and metric."""
    tables = Tables(spark, data_dir)
    return replay(tables, partial(MetricTotals, catalog=MetricCatalog.load(tables)))


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `SlidingAlerts` and return the active warnings."""
    tables = Tables(spark, data_dir)
    return replay(tables, partial(SlidingAlerts, catalog=MetricCatalog.load(tables)))
