"""Metrics: named sets of transactions, selected by their current transaction type name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.operators.skew import broadcast_if_small
from cagewatch.sources.specs import METRIC_TYPES, TRANSACTION_TYPES
from cagewatch.sources.tables import Tables
from cagewatch.sources.versions import current_transactions, current_versions

TICKETS_ISSUED = "tito_issued"
TICKETS_REDEEMED = "tito_redeemed"
CANCEL_CREDITS_REDEEMED = "cancel_credit_redeemed"
JACKPOTS_REDEEMED = "eg_jackpot_redeemed"
REDEMPTION_METRICS = (TICKETS_REDEEMED, CANCEL_CREDITS_REDEEMED, JACKPOTS_REDEEMED)

# Columns shared by all metrics.
METRIC_COLUMNS = (
    "transsource",
    "src_property",
    "ptnid",
    "transid",
    "transdt",
    "transtypname",
    "qualifieddebitamt",
    "paperrefnum",
    "checknum",
)


@dataclass(frozen=True)
class MetricCatalog:
    """Lookup tables from type ID to current ``transtypname``, and from type name to metrics."""

    type_names: DataFrame
    memberships: DataFrame

    @classmethod
    def load(cls, tables: Tables) -> MetricCatalog:
        """Load the catalog from the transaction type and metric type tables."""
        types_df = current_versions(tables.read(TRANSACTION_TYPES), TRANSACTION_TYPES)
        type_name = F.col("dttypname").alias("transtypname")
        return cls(
            types_df.select("dttypid", type_name),
            tables.read(METRIC_TYPES).select("metric_name", type_name),
        )

    def rows(
        self, transactions_df: DataFrame, metrics: Sequence[str] = REDEMPTION_METRICS
    ) -> DataFrame:
        """Return one row per transaction and matching metric, with ``trans_date`` added.

        Transactions with a null date are dropped. This is equivalent to a union of the individual
        metrics but scans the transactions once. If a transaction belongs to several metrics,
        ``is_repeat`` is true for all but the first.
        """
        first_metric = F.min("metric_name").over(Window.partitionBy("transtypname"))
        metric_name = F.col("metric_name")
        memberships_df = self.memberships.filter(metric_name.isin(*metrics))
        memberships_df = memberships_df.withColumn(
            "is_repeat", metric_name != first_metric
        )
        return (
            transactions_df.filter(F.col("transdt").isNotNull())
            .join(broadcast_if_small(self.type_names), "dttypid")
            .join(broadcast_if_small(memberships_df), "transtypname")
            .withColumnRenamed("debitamt", "qualifieddebitamt")
            .withColumn("trans_date", F.to_date("transdt"))
        )


def metric_rows(
    tables: Tables,
    metrics: Sequence[str] = REDEMPTION_METRICS,
    load_window: DateRange = ALL_DAYS,
) -> DataFrame:
    """Build metric rows from the latest transaction versions in the load window."""
    return MetricCatalog.load(tables).rows(
        current_transactions(tables, load_window), metrics
    )
