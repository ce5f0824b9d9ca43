"""Streams that ingest the feed, storing either every distinct version or only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cagewatch.sinks.change_table import ChangeTable
from cagewatch.sinks.transactions import (
    CURRENT_TRANSACTIONS,
    insert_unseen,
    merge_versions,
)
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import EXTRACT_FIELDS, TableSpec
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.replay import replay

DISTINCT_VERSIONS = TableSpec(
    "distinct_versions",
    {**EXTRACT_FIELDS, "src_property": "string"},
    sorted_by="transid",
)


class VersionIngest(FeedStream):
    """Appends each record version once, deduplicating redeliveries no matter how late they arrive."""

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.versions = ChangeTable(self.spark, folder, DISTINCT_VERSIONS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_unseen(self.versions, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.versions.read()


class TransactionUpsert(FeedStream):
    """Upserts each micro-batch into the current transactions table."""

    def __init__(self, feed: Feed, folder: str):
        super().__init__(feed, folder)
        self.transactions = ChangeTable(self.spark, folder, CURRENT_TRANSACTIONS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. This is idempotent because a replayed batch has no newer versions."""
        merge_versions(self.transactions, batch_df)

    def result(self) -> DataFrame:
        return self.transactions.read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `VersionIngest` and return every distinct version."""
    return replay(Tables(spark, data_dir), VersionIngest)


def stream_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `TransactionUpsert` and return the current transactions."""
    return replay(Tables(spark, data_dir), TransactionUpsert, deliveries=2)
