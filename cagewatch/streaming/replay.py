"""Replay of the stored feed through a streaming job."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.dates import ALL_DAYS, DateRange, add_days
from cagewatch.sources.feed import Feed
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.workspace import create_scratch_folder

_DAYS_PER_DELIVERY = 7


def replay(
    tables: Tables, job_factory: Callable[[Feed, str], FeedStream], deliveries: int = 1
) -> DataFrame:
    """Replay the stored feed through a streaming job and return the job's result.

    The job first backfills all but the last ``deliveries`` weeks, then receives each remaining week
    as new files. It is stopped and recreated between deliveries, as it would be under a scheduler.
    """
    max_load_date = (
        Feed.of(tables).read(ALL_DAYS).agg(F.max("load_date")).first()[0] or date.min
    )
    cutoff_dates = sorted(
        {
            add_days(max_load_date, -_DAYS_PER_DELIVERY * n)
            for n in range(deliveries + 1)
        }
    )
    feed = ReplayedFeed.as_of(tables, cutoff_dates[0])
    folder = create_scratch_folder(tables.spark, "stream")

    job_factory(feed, folder).catch_up()
    for delivered_through, week_end in itertools.pairwise(cutoff_dates):
        feed.release(DateRange(add_days(delivered_through, 1), week_end))
        job_factory(feed, folder).catch_up()
    return job_factory(feed, folder).result()


@dataclass(frozen=True)
class ReplayedFeed(Feed):
    """A new feed that includes a stored feed's history up to a cutoff date, without copying files."""

    stored: Feed
    history: DateRange

    @classmethod
    def as_of(cls, tables: Tables, cutoff_date: date) -> ReplayedFeed:
        """Create a view of the stored feed that is complete through ``cutoff_date``."""
        landing_folder = create_scratch_folder(tables.spark, "inbox")
        feed = cls(
            tables.spark,
            landing_folder,
            Feed.of(tables),
            DateRange(date.min, cutoff_date),
        )
        feed.mark_complete(cutoff_date)
        return feed

    def release(self, load_window: DateRange) -> None:
        """Deliver the stored feed's next load window as new files, and mark it complete."""
        self.deliver(self.stored.read(load_window), by_day=False)
        self.mark_complete(load_window.end)

    def read(self, *load_windows: DateRange) -> DataFrame:
        return self._with_history(
            super().read(*load_windows), self.stored.read(*load_windows)
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        landing_folder_name = self.folder.rpartition("/")[2]
        delivered_df = super().read_files(
            [path for path in paths if landing_folder_name in path]
        )
        history_paths = [path for path in paths if landing_folder_name not in path]
        return (
            self._with_history(delivered_df, self.stored.read_files(history_paths))
            if history_paths
            else delivered_df
        )

    def arrivals(self) -> DataFrame:
        return super().arrivals().union(self.stored.arrivals())

    def _with_history(self, delivered_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        return delivered_df.union(stored_df.filter(self.history.holds("load_date")))
