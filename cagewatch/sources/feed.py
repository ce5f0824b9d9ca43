"""The file-based transaction feed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cagewatch.folders import list_child_names, is_file, create_marker_file
from cagewatch.functions.dates import DateRange, build_date_range_filter
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.sources.typed_files import read_with_schema

BATCH_BYTES_SETTING = "spark.cagewatch.batchBytes"
DEFAULT_BATCH_BYTES = 2**36

_COMPLETION_MARKERS = "_complete"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Feed:
    """Parquet files of transaction versions, ideally partitioned as ``load_date=yyyy-MM-dd``.

    Files that store ``load_date`` as a column are also supported, even alongside partitions, and
    are skipped using Parquet statistics. Every file read is validated against the declared schema.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, tables: Tables) -> Feed:
        """Create a feed from the location of the transactions source table."""
        return cls(tables.spark, tables.location(TRANSACTIONS))

    def deliver(self, versions_df: DataFrame, by_day: bool = True) -> None:
        """Append files. Rebalancing writes one file per small partition and splits large ones."""
        df = TRANSACTIONS.conform(versions_df)
        writer = df.write
        if by_day:
            writer = df.hint("rebalance", "load_date").write.partitionBy("load_date")
        writer.mode("append").parquet(self.folder)

    def mark_complete(self, load_date: date) -> None:
        """Write a marker indicating that all files up to and including ``load_date`` arrived."""
        create_marker_file(
            self.spark, f"{self.folder}/{_COMPLETION_MARKERS}/{load_date}"
        )

    def complete_through(self) -> date | None:
        """Return the latest date marked complete, if any. A single-file feed is always complete."""
        if is_file(self.spark, self.folder):
            return date.max
        markers = list_child_names(self.spark, f"{self.folder}/{_COMPLETION_MARKERS}")
        return date.fromisoformat(markers[-1]) if markers else None

    def read(self, *load_windows: DateRange) -> DataFrame:
        """Read the transaction versions in any of the load windows, tolerating missing dates.

        Partitions for other dates are pruned before file listing.
        """

        def should_read(name: str) -> bool:
            match = re.fullmatch(r"load_date=(\d{4}-\d\d-\d\d)", name)
            return not match or any(
                date.fromisoformat(match[1]) in window for window in load_windows
            )

        names = [
            name
            for name in list_child_names(self.spark, self.folder)
            if name[0] not in "._"
        ]
        paths = [f"{self.folder}/{name}" for name in names if should_read(name)]
        versions_df = self.read_files(
            paths if len(paths) < len(names) else [self.folder]
        )
        return versions_df.filter(build_date_range_filter(load_windows, "load_date"))

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read transaction versions from the given feed files or directories."""
        return read_with_schema(self.spark, self.folder, TRANSACTIONS, paths)

    def arrivals(self) -> DataFrame:
        """Return a stream that emits each file's ``path`` once, including late-arriving files.

        A micro-batch is limited to `BATCH_BYTES_SETTING` bytes or a single oversized file.
        Remaining files are deferred to later batches.
        """
        # File streams require a directory or glob, so a single file is passed as a glob pattern.
        parent, _, name = self.folder.rpartition("/")
        is_single_file = is_file(self.spark, self.folder)
        return self._follow(f"{parent}/{{{name}}}" if is_single_file else self.folder)

    def completions(self) -> DataFrame:
        """Return an empty stream like `arrivals` that triggers a batch on completion markers."""
        return self._follow(f"{self.folder}/{_COMPLETION_MARKERS}/*").filter("false")

    def _follow(self, path: str) -> DataFrame:
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return reader.load(
            path,
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=batch_bytes,
        ).select("path")
