"""Base class for streaming jobs that consume the feed and resume from a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cagewatch.sources.feed import Feed
from cagewatch.workspace import released_afterwards


class FeedStream(ABC):
    """A job that consumes a feed and stores its tables and checkpoint under ``folder``.

    Rows can arrive weeks late and monitoring must not drop any, so no watermark could safely evict
    streaming state. State is stored in tables instead, and each micro-batch reads only the part it
    affects. The stream itself carries only file paths. Each micro-batch reads its files the same way
    as any other job, so a file missing a declared column fails the stream.
    """

    def __init__(self, feed: Feed, folder: str):
        self.spark = feed.spark
        self.feed = feed
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of record versions. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to what `process` needs, to enable column pruning."""
        return batch_df

    def source(self) -> DataFrame:
        """Return the stream of file paths to process."""
        return self.feed.arrivals()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume with a Spark trigger, such as ``processingTime="5 minutes"``."""
        return (
            self.source()
            .writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _take_in(self, paths_df: DataFrame, batch_id: int) -> None:
        batch_df = self.feed.read_files([path for (path,) in paths_df.collect()])
        with released_afterwards(self.spark):
            self.process(self.prepare(batch_df), batch_id)
