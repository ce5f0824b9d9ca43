"""Incrementally refresh the stored rolling totals without recomputing the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_amounts
from cagewatch.jobs.live_totals import IncrementalAggregate
from cagewatch.rule.settings import RuleSettings, SettingsSource
from cagewatch.rule.windows import (
    AMOUNT,
    COUNT,
    END,
    WINDOW_TYPES,
    filter_qualifying_rows,
    rolling_columns,
    rolling_windows,
    trailing_window_spec,
)
from cagewatch.sinks.change_table import (
    SIGN,
    same_days,
    same_keys,
    signed,
    signed_changes,
)
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.specs import TableSpec
from cagewatch.workspace import materialize

DAILY_WINDOWS = TableSpec(
    "daily_windows",
    {
        "ptnid": "bigint",
        **WINDOW_TYPES,
        "day_count": "bigint",
        "day_amount": MONEY_TOTAL_TYPE,
    },
    key=("ptnid", END),
    sorted_by=END,
)


def compute_daily_deltas(
    changes: DataFrame, catalog: MetricCatalog, settings: RuleSettings
) -> DataFrame:
    """Aggregate signed transaction changes into count and amount deltas per patron and day."""
    qualifying_rows = filter_qualifying_rows(catalog.rows(changes), settings.min_amount)
    return qualifying_rows.groupBy("ptnid", F.col("trans_date").alias(END)).agg(
        F.sum(SIGN).alias("day_count"),
        sum_amounts(signed(F.col("qualifieddebitamt"))).alias("day_amount"),
    )


class WindowTable(IncrementalAggregate):
    """Daily and rolling totals per patron. Only windows containing a changed day are recomputed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: MetricCatalog,
        settings: SettingsSource,
    ):
        super().__init__(spark, folder, catalog, settings, DAILY_WINDOWS)

    def adjust(self, batch_id: int, changes: DataFrame, settings: RuleSettings) -> None:
        deltas = compute_daily_deltas(changes, self.catalog, settings)
        rolling_days = settings.rolling_days
        if batch_id == 0:
            self.output.insert(batch_id, rolling_windows(deltas, rolling_days))
        else:
            self.output.commit(
                batch_id, self._window_changes(materialize(deltas), rolling_days)
            )

    def recompute(
        self, batch_id: int, transactions: DataFrame, settings: RuleSettings
    ) -> None:
        daily_totals = compute_daily_deltas(transactions, self.catalog, settings)
        self.output.replace(
            batch_id,
            self.output.read(),
            rolling_windows(daily_totals, settings.rolling_days),
        )

    def changed_windows(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the windows the batches inserted, updated or deleted, with old and new totals."""
        key = DAILY_WINDOWS.key
        old_and_new_totals = [
            F.expr(f"max({column}) FILTER (WHERE {SIGN} = {sign}) AS {prefix}_{name}")
            for prefix, sign in (("old", -1), ("new", 1))
            for name, column in (("count", COUNT), ("amount", AMOUNT))
        ]
        change_type = (
            F.when(F.min(SIGN) > 0, "inserted")
            .when(F.max(SIGN) < 0, "deleted")
            .otherwise("updated")
        )
        return (
            self.output.changes(*batch_ids)
            .repartition(*key)
            .groupBy(*key, COUNT, AMOUNT)
            .agg(F.sum(SIGN).alias(SIGN))
            .filter(f"{SIGN} != 0")
            .groupBy(*key)
            .agg(change_type.alias("change_type"), *old_and_new_totals)
        )

    def _window_changes(self, deltas: DataFrame, rolling_days: int) -> DataFrame:
        key = DAILY_WINDOWS.key
        values = F.struct(*[name for name in DAILY_WINDOWS.columns if name not in key])
        daily_totals = (
            self._stored_near(deltas, rolling_days)
            .select(*key, "day_count", "day_amount", values.alias("old"))
            .unionByName(deltas, allowMissingColumns=True)
            .repartition("ptnid")
            .groupBy(*key)
            .agg(
                F.sum("day_count").alias("day_count"),
                sum_amounts("day_amount").alias("day_amount"),
                F.max("old").alias("old"),
                F.bool_or(F.isnull("old")).alias("is_touched"),
            )
        )
        is_touched = F.bool_or("is_touched").over(
            trailing_window_spec(["ptnid"], rolling_days)
        )
        windows = daily_totals.withColumns(
            {**rolling_columns(["ptnid"], rolling_days), "is_touched": is_touched}
        )
        new_values = F.when(F.col("day_count") > 0, values)
        return signed_changes(
            windows.filter("is_touched").select(*key, "old", new_values.alias("new"))
        )

    def _stored_near(self, deltas: DataFrame, rolling_days: int) -> DataFrame:
        """Read the stored days that can share a window with a changed day of the same patron."""
        affected_ranges = deltas.groupBy(F.col("ptnid").alias("patron")).agg(
            F.date_sub(F.min(END), rolling_days).alias("near_from"),
            F.date_add(F.max(END), rolling_days).alias("near_until"),
        )
        join_condition = F.expr(
            f"ptnid = patron AND {END} BETWEEN near_from AND near_until"
        )
        scan_filter = same_keys(deltas, ["ptnid"], same_days(deltas, END, rolling_days))
        return self.output.read(scan_filter).join(
            affected_ranges, join_condition, "left_semi"
        )
