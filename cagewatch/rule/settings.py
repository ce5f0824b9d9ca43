"""Rule settings and the alert condition."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import Column, functions as F

DAILY_RULE_ID = "20"


@dataclass(frozen=True)
class AlertCondition:
    """The two criteria that can trigger a window alert. Thresholds are constants or columns."""

    min_count: int | Column
    amount_1: Decimal | int | Column
    amount_2: Decimal | int | Column

    def is_frequent(self, count: Column, amount: Column) -> Column:
        """Return whether the count meets the minimum and the total exceeds the lower threshold."""
        return (count >= self.min_count) & (amount > self.amount_1)

    def is_large(self, amount: Column) -> Column:
        """Return whether the total is at least the upper threshold, regardless of count."""
        return amount >= self.amount_2

    def passes(self, count: Column, amount: Column) -> Column:
        """Return whether the count and total meet either alert criterion."""
        return self.is_frequent(count, amount) | self.is_large(amount)

    def reason(self, count: Column, amount: Column) -> Column:
        """Return the alert reason (frequent, large or both), or null if there is no alert."""
        is_frequent = self.is_frequent(count, amount)
        is_large = self.is_large(amount)
        return (
            F.when(is_frequent & is_large, "both")
            .when(is_frequent, "frequent")
            .when(is_large, "large")
        )


@dataclass(frozen=True)
class RuleSettings:
    """Parameters for one variant of the rule.

    A window spans its end date and the preceding ``rolling_days`` days. A run reads
    ``raw_load_days`` days of files plus a buffer. Transactions below ``min_amount`` are ignored.
    """

    rolling_days: int = 6
    raw_load_days: int = 11
    min_amount: Decimal = Decimal(50)
    min_count: int = 5
    amount_1: Decimal = Decimal(400)
    amount_2: Decimal = Decimal(700)

    @classmethod
    def parse(cls, raw_values: Mapping[str, str]) -> RuleSettings:
        """Parse settings from a mapping of field names to values serialized with ``str``."""
        return cls(
            **{
                field.name: type(field.default)(raw_values[field.name])
                for field in fields(cls)
            }
        )

    @property
    def alert_test(self) -> AlertCondition:
        """The alert condition for these thresholds."""
        return AlertCondition(self.min_count, self.amount_1, self.amount_2)


DEFAULT_SETTINGS = RuleSettings()

# Static settings, or a callable that loads them and returns None if no valid settings exist.
SettingsSource = RuleSettings | Callable[[], RuleSettings | None]


def resolve_settings(source: SettingsSource) -> RuleSettings | None:
    """Return the current settings from ``source``, calling it if it is callable."""
    return source() if callable(source) else source
