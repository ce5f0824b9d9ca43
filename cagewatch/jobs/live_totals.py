"""Shared handling of signed deltas and settings changes for incremental feed aggregates."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import asdict
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.folders import list_child_names, create_marker_file
from cagewatch.rule.settings import RuleSettings, SettingsSource, resolve_settings
from cagewatch.sinks.change_table import SIGN, ChangeTable
from cagewatch.sinks.transactions import TRANSACTION_AMOUNTS, merge_versions
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.specs import TableSpec

logger = logging.getLogger(__name__)


class IncrementalAggregate(ABC):
    """An incrementally maintained aggregate of the current transactions, stored under ``folder``.

    Each batch normally applies only its deltas. A change in ``settings`` triggers a full recompute
    from all transactions, and the differences are committed as a regular batch.
    Invalid settings are rejected and the last valid ones remain active. The table stays empty
    until valid settings are available.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: MetricCatalog,
        settings: SettingsSource,
        output: TableSpec,
    ):
        self.spark = spark
        self.catalog = catalog
        self.settings = settings
        self.transactions = ChangeTable(spark, folder, TRANSACTION_AMOUNTS)
        self.output = ChangeTable(spark, folder, output)
        self._journal = f"{folder}/settings_in_force"

    @abstractmethod
    def adjust(self, batch_id: int, changes: DataFrame, settings: RuleSettings) -> None:
        """Apply one batch of changes to the output and commit under the same batch ID."""

    @abstractmethod
    def recompute(
        self, batch_id: int, transactions: DataFrame, settings: RuleSettings
    ) -> None:
        """Recompute from all ``transactions`` (signed as inserts) and commit the differences."""

    def apply(self, versions: DataFrame) -> list[int]:
        """Upsert transaction versions and return the IDs of the committed output batches.

        Known versions are ignored. Changes left pending by an interrupted call are also applied.
        """
        merge_versions(self.transactions, versions)
        applied_batch_ids = []
        for batch_id, changes in self.transactions.unapplied_changes(self.output):
            settings = self._settings_for(batch_id)
            if settings is None:
                self.output.commit(batch_id, self.output.changes())
            elif batch_id == 0 or batch_id not in self._settings_changes():
                self.adjust(batch_id, changes, settings)
            else:
                snapshot_df = self.transactions.read(before=batch_id + 1)
                self.recompute(
                    batch_id, snapshot_df.withColumn(SIGN, F.lit(1)), settings
                )
            applied_batch_ids.append(batch_id)
        return applied_batch_ids

    def follow_settings(self) -> None:
        """Apply a settings change even if no new transaction versions have arrived."""
        latest_settings = resolve_settings(self.settings)
        if latest_settings is None:
            _log_invalid_settings()
        elif latest_settings != self._in_force():
            self.apply(self.transactions.changes())

    def _settings_for(self, batch_id: int) -> RuleSettings | None:
        """Return the batch's settings, journaling any change first so a retry uses the same ones."""
        if batch_id not in self._settings_changes() and not self._is_begun(batch_id):
            latest_settings = resolve_settings(self.settings)
            if latest_settings is None:
                _log_invalid_settings()
            elif latest_settings != self._in_force():
                logger.info("Settings from batch %d on: %s", batch_id, latest_settings)
                create_marker_file(
                    self.spark,
                    f"{self._journal}/{batch_id:010d}-{urlencode(asdict(latest_settings))}",
                )
        return self._in_force()

    def _is_begun(self, batch_id: int) -> bool:
        """Return whether the batch is already committed to an intermediate table."""
        return False

    def _in_force(self) -> RuleSettings | None:
        return next(reversed(self._settings_changes().values()), None)

    def _settings_changes(self) -> dict[int, RuleSettings]:
        entries = (
            name.split("-", 1) for name in list_child_names(self.spark, self._journal)
        )
        return {
            int(batch_id): RuleSettings.parse(dict(parse_qsl(encoded)))
            for batch_id, encoded in entries
        }


def _log_invalid_settings() -> None:
    logger.error("Refused the stored settings, which are missing or invalid.")
