"""Rule runs, the date ranges they cover, and batching of multiple runs into a single pass."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.functions.dates import (
    DateRange,
    add_days,
    build_date_range_filter,
    date_literal,
)
from cagewatch.rule.settings import (
    DAILY_RULE_ID,
    DEFAULT_SETTINGS,
    AlertCondition,
    RuleSettings,
)
from cagewatch.sources.tables import inline_table

# Number of past window end dates that a run reviews.
REVIEWED_END_DATES = 7
# Extra load dates to catch early-arriving rows; 1 would cover only the process date itself.
LOAD_BUFFER_DAYS = 3

# Column holding a run's index within its RunSet.
RUN = "run"
# Column holding a bigint bitmask of the runs that a row applies to, with one bit per run index.
RUNS = "runs"
RUNS_PER_PASS = 63

# Job types that can file a case.
DAILY = "daily"
BACKFILL = "backfill"
QUEUE = "queue"
STREAM = "stream"
ARCHIVE = "archive"


@dataclass(frozen=True)
class Run:
    """A single evaluation of a rule for one process date."""

    process_date: date
    settings: RuleSettings = DEFAULT_SETTINGS
    rule_id: str = DAILY_RULE_ID
    job_run_id: int = 0
    is_lookback: bool = False
    buffer_days: int = LOAD_BUFFER_DAYS
    filed_by: str = DAILY

    @property
    def review_window(self) -> DateRange:
        """The range of transaction dates covered by the reviewed windows."""
        num_days = REVIEWED_END_DATES + self.settings.rolling_days
        return DateRange.ending(add_days(self.process_date, -1), num_days)

    @property
    def load_window(self) -> DateRange:
        """The range of load dates that the run reads."""
        return DateRange.ending(
            self.process_date, self.settings.raw_load_days + self.buffer_days
        )

    @property
    def recent_ends(self) -> DateRange:
        """The range of window end dates eligible to raise a case."""
        return DateRange.ending(self.review_window.end, self.settings.rolling_days + 1)


class RunSet:
    """A batch of runs evaluated in a single pass over the feed.

    Rows are not duplicated per run. Each row has a `RUNS` bitmask, and each step clears the bits
    of the runs that exclude it, so shuffle size does not grow with the number of runs.
    """

    def __init__(self, runs: Iterable[Run]):
        self._runs = tuple(runs)
        if not 1 <= len(self) <= RUNS_PER_PASS:
            raise ValueError(f"Expected 1 to {RUNS_PER_PASS} runs, got {len(self)}.")

    @classmethod
    def passes(cls, runs: Iterable[Run]) -> Iterator[RunSet]:
        """Split ``runs`` into batches of at most `RUNS_PER_PASS`, preserving order."""
        runs = iter(runs)
        while chunk := list(itertools.islice(runs, RUNS_PER_PASS)):
            yield cls(chunk)

    def __iter__(self) -> Iterator[Run]:
        return iter(self._runs)

    def __len__(self) -> int:
        return len(self._runs)

    @property
    def process_dates(self) -> DateRange:
        """The range from the earliest to the latest process date in the set."""
        dates = [run.process_date for run in self]
        return DateRange(min(dates), max(dates))

    @property
    def alert_test(self) -> AlertCondition:
        """The alert condition, using the thresholds of each row's `RUN`."""
        return AlertCondition(
            self.column(lambda run: run.settings.min_count),
            self.column(lambda run: run.settings.amount_1),
            self.column(lambda run: run.settings.amount_2),
        )

    def column(self, get_value: Callable[[Run], Hashable]) -> Column:
        """Look up a run property by each row's `RUN`, or return a literal if all runs share it."""
        values = [get_value(run) for run in self]
        if len(set(values)) == 1:
            return (
                date_literal(values[0])
                if isinstance(values[0], date)
                else F.lit(values[0])
            )
        if isinstance(values[0], date):
            dates_sql = ", ".join(f"DATE '{day}'" for day in values)
            return F.expr(f"get(array({dates_sql}), {RUN})")
        return F.get(F.lit(values), RUN)

    def share(self, df: DataFrame) -> DataFrame:
        """Add a `RUNS` bitmask with the bit of every run set."""
        return df.withColumn(RUNS, F.expr(f"{2 ** len(self) - 1}L"))

    def keep_dated(
        self, df: DataFrame, column: str, get_date_range: Callable[[Run], DateRange]
    ) -> DataFrame:
        """Restrict each row to the runs whose date range contains its ``column`` value."""
        date_ranges = {get_date_range(run) for run in self}
        df = df.filter(build_date_range_filter(date_ranges, column))
        if len(date_ranges) == 1:
            return df
        date_masks = [
            {column: day, "_held": mask}
            for day, mask in self._runs_by(get_date_range).items()
        ]
        calendar_df = inline_table(
            df.sparkSession, date_masks, f"{column} date, _held bigint"
        )
        # Safe to broadcast: at most one row per run and date in its range, regardless of feed size.
        return filter_to_runs(
            df.join(F.broadcast(calendar_df), column), F.col("_held")
        ).drop("_held")

    def keep_at_least(
        self, df: DataFrame, column: str, get_minimum: Callable[[Run], Decimal]
    ) -> DataFrame:
        """Restrict each row to the runs whose minimum is met by its ``column`` value."""
        threshold_masks = [
            F.when(F.col(column) >= minimum, F.expr(f"{mask}L")).otherwise(0)
            for minimum, mask in self._runs_by(lambda run: [get_minimum(run)]).items()
        ]
        return filter_to_runs(df, sum(threshold_masks[1:], threshold_masks[0]))

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Explode the `RUNS` bitmask into one row per applicable `RUN`."""
        run_indices = F.expr(f"explode(sequence(0, {len(self) - 1}))")
        return df.withColumn(RUN, run_indices).filter(applies_to_run()).drop(RUNS)

    def _runs_by(self, get_values: Callable[[Run], Iterable[Hashable]]) -> Counter:
        """Map each value to the bitmask of the runs that have it."""
        masks = Counter()
        for run_index, run in enumerate(self):
            for value in get_values(run):
                masks[value] |= 1 << run_index
        return masks


def applies_to_run() -> Column:
    """Return whether the bit for a row's `RUN` is set in its `RUNS` bitmask."""
    return F.getbit(RUNS, RUN) == 1


def filter_to_runs(df: DataFrame, run_mask: Column) -> DataFrame:
    """Intersect each row's `RUNS` bitmask with ``run_mask`` and drop rows with no runs left."""
    return df.withColumn(RUNS, run_mask.bitwiseAND(F.col(RUNS))).filter(f"{RUNS} != 0")
