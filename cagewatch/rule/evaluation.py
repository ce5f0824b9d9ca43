"""Evaluate the rule against the transaction feed for one or more runs in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from cagewatch.functions.dates import build_date_range_filter
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.skew import HotKeys
from cagewatch.rule.alerts import (
    Alerts,
    select_alert_windows,
    filter_qualifying_for_runs,
)
from cagewatch.rule.runs import RUNS, RunSet, filter_to_runs
from cagewatch.sources.feed import Feed
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.patrons import patron_names
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.sources.versions import current_versions


@dataclass(frozen=True)
class RuleInputs:
    """The rule's inputs: the raw versioned feed, the metric catalog and one name per customer."""

    feed: Feed
    catalog: MetricCatalog
    customers: DataFrame

    @classmethod
    def load(cls, tables: Tables, feed: Feed | None = None) -> RuleInputs:
        """Load the inputs from the source tables, optionally overriding the ``feed``."""
        return cls(
            feed or Feed.of(tables), MetricCatalog.load(tables), patron_names(tables)
        )

    def alerts(self, runs: RunSet) -> Alerts:
        """Return the cases and transactions flagged by the given runs."""
        return Alerts.find(self._counted_rows(runs), self.customers, runs)

    def windows(self, runs: RunSet) -> DataFrame:
        """Return each run's alerted patrons and their windows without computing case hashes."""
        return select_alert_windows(self._counted_rows(runs), runs)

    def metric_rows(self, runs: RunSet) -> DataFrame:
        """Return the latest redemption versions in each run's load window, tagged with `RUNS`."""
        versions_df = self.feed.read(*{run.load_window for run in runs})
        return self.catalog.rows(_current_versions(versions_df, runs))

    def _counted_rows(self, runs: RunSet) -> DataFrame:
        versions_df = _nullify_ineligible_payloads(
            self.feed.read(*{run.load_window for run in runs}), runs
        )
        return filter_qualifying_for_runs(
            self.catalog.rows(_current_versions(versions_df, runs)), runs
        )


def may_count(runs: RunSet) -> Column:
    """Build a predicate for versions whose patron, amount and date may qualify for some run."""
    min_amount = min(run.settings.min_amount for run in runs)
    in_review_window = build_date_range_filter(
        [run.review_window for run in runs], "transdt"
    )
    return F.isnotnull("ptnid") & (F.col("debitamt") >= min_amount) & in_review_window


def _nullify_ineligible_payloads(versions_df: DataFrame, runs: RunSet) -> DataFrame:
    """Null out all but the key and version columns of ineligible rows (most of the feed).

    These rows must still take part in deduplication, since they may supersede an eligible version.
    """
    payload_columns = set(TRANSACTIONS.columns) - {
        *TRANSACTIONS.key,
        *TRANSACTIONS.version,
    }
    return versions_df.withColumn("may_count", may_count(runs)).selectExpr(
        *[
            f"if(may_count, {c}, NULL) AS {c}" if c in payload_columns else c
            for c in TRANSACTIONS.columns
        ]
    )


def _current_versions(versions_df: DataFrame, runs: RunSet) -> DataFrame:
    key_columns = TRANSACTIONS.key
    newest_first = TRANSACTIONS.newest_first
    if len({run.load_window for run in runs}) == 1:
        return runs.share(current_versions(versions_df, TRANSACTIONS))

    if HotKeys.find(versions_df, key_columns):
        # Deduplicate per load date first to reduce skew from repeatedly resent transactions.
        versions_df = first_per_key(
            versions_df, [*key_columns, "load_date"], newest_first
        )
    loaded_df = runs.keep_dated(
        runs.share(versions_df), "load_date", lambda run: run.load_window
    )
    version_window = Window.partitionBy(*key_columns).orderBy(*newest_first)
    superseded_mask = F.bit_or(RUNS).over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return filter_to_runs(
        loaded_df, F.bitwise_not(F.coalesce(superseded_mask, F.lit(0)))
    )
