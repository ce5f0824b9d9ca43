"""A stream that sessionizes each patron's activity at a property into visits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.operators.spans import with_span_group
from cagewatch.sinks.change_table import ChangeTable, same_days, same_keys
from cagewatch.sinks.transactions import insert_unseen
from cagewatch.sources.feed import Feed
from cagewatch.sources.specs import TableSpec
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.replay import replay
from cagewatch.workspace import materialize

SIGHTINGS = TableSpec(
    "sightings",
    {
        "ptnid": "bigint",
        "src_property": "string",
        "transid": "bigint",
        "transdt": "timestamp_ntz",
    },
    sorted_by="transid",
)

# The key includes both start and end, so an extended visit is retracted and reinserted.
VISITS = TableSpec(
    "visits",
    {
        "ptnid": "bigint",
        "src_property": "string",
        "visit_start": "timestamp_ntz",
        "visit_end": "timestamp_ntz",
        "sightings": "bigint",
    },
    key=("ptnid", "src_property", "visit_start", "visit_end"),
    sorted_by="visit_start",
)

_VISITOR_KEY = ["ptnid", "src_property"]


class PatronVisits(FeedStream):
    """Maintains visits: sessions that end after more than ``gap_hours`` of inactivity.

    A late-arriving event (sighting) may extend an existing visit or merge two of them.
    """

    def __init__(self, feed: Feed, folder: str, gap_hours: int = 2):
        super().__init__(feed, folder)
        self.gap_hours = gap_hours
        self.sightings = ChangeTable(self.spark, folder, SIGHTINGS)
        self.visits = ChangeTable(self.spark, folder, VISITS)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return SIGHTINGS.conform(batch_df).dropna()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_unseen(self.sightings, batch_id, batch_df)
        self._merge(batch_id, self.sightings.changes(batch_id))

    def result(self) -> DataFrame:
        return self.visits.read()

    def _merge(self, batch_id: int, new_events: DataFrame) -> None:
        """Merge new events with the existing visits that fall within the session gap."""
        gap = F.make_dt_interval(F.lit(0), F.lit(self.gap_hours))
        # Events in the same gap-sized time bucket always belong to one visit. Pre-aggregating them
        # limits even the most active patron to one row per property and bucket.
        bucket_keys = [
            F.to_date("transdt"),
            F.floor(F.hour("transdt") / self.gap_hours),
        ]
        buckets = new_events.groupBy(*_VISITOR_KEY, *bucket_keys).agg(
            F.min("transdt").alias("visit_start"),
            F.max("transdt").alias("visit_end"),
            F.count("*").alias("sightings"),
        )
        buckets = materialize(VISITS.conform(buckets))
        gap_days = math.ceil(self.gap_hours / 24)
        date_filter = same_days(buckets, "visit_start", gap_days, until="visit_end")
        existing_visits = self.visits.read(
            same_keys(buckets, _VISITOR_KEY, date_filter)
        )
        lower_bounds = buckets.groupBy(*_VISITOR_KEY).agg(
            (F.min("visit_start") - gap).alias("reach")
        )
        existing_visits = (
            existing_visits.join(lower_bounds, _VISITOR_KEY)
            .filter("visit_end >= reach")
            .drop("reach")
        )
        intervals = existing_visits.unionByName(buckets)
        merged_visits = (
            with_span_group(
                intervals,
                _VISITOR_KEY,
                "visit_start",
                F.col("visit_end") + gap,
                "visit",
            )
            .groupBy(*_VISITOR_KEY, "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("sightings").alias("sightings"),
            )
        )
        self.visits.replace(batch_id, existing_visits, merged_visits)


def stream_patron_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `PatronVisits` and return all visits, including open ones."""
    return replay(Tables(spark, data_dir), PatronVisits)
