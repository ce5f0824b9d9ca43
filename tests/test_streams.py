"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from cagewatch.sources.feed import BATCH_BYTES_SETTING, Feed
from cagewatch.sources.metrics import MetricCatalog
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.handovers import TicketHandovers
from cagewatch.streaming.totals import (
    MetricTotals,
    SlidingAlerts,
    stream_sliding_alerts,
)
from cagewatch.streaming.transactions import (
    TransactionUpsert,
    VersionIngest,
    stream_transaction_upsert,
)
from cagewatch.streaming.visits import PatronVisits
from tests.builders import configured, noon, version
from tests.comparison import rows_of


def _open_job(name: str, tables: Tables, feed: Feed, folder: str) -> FeedStream:
    catalog = MetricCatalog.load(tables)
    job_factories = {
        "stream_feed_ingest": VersionIngest,
        "stream_transaction_upsert": TransactionUpsert,
        "stream_metric_daily_totals": partial(MetricTotals, catalog=catalog),
        "stream_sliding_alerts": partial(SlidingAlerts, catalog=catalog),
        "stream_patron_visits": PatronVisits,
        "stream_ticket_handovers": partial(TicketHandovers, catalog=catalog),
    }
    return job_factories[name](feed, folder)


def _run_with_injected_failure(
    job: FeedStream, cls: type, method: str, after_calls: int
) -> None:
    """Run the job and inject a failure after `after_calls` calls to the given write method."""
    original_write = getattr(cls, method)
    call_counter = itertools.count(1)

    def write_then_fail(*args: object) -> None:
        original_write(*args)
        if next(call_counter) == after_calls:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cls, method, write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up()


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = PatronVisits(feed, str(tmp_path))
    for hour_offsets in ([10, 14, 16.5], [12]):
        events = [version(1, transdt=noon(1, hours=offset)) for offset in hour_offsets]
        feed.deliver(inline_table(spark, events, TRANSACTIONS.schema))
        job.catch_up()
    visits = sorted(job.result().select("visit_start", "sightings").collect())
    assert visits == [(noon(1, hours=10), 3), (noon(1, hours=16.5), 1)]


def test_replays_date_partitioned_feed(spark, tmp_path):
    versions_df = inline_table(
        spark, [version(n, 1, n) for n in (0, 9, 20)], TRANSACTIONS.schema
    )
    Feed.of(Tables(spark, str(tmp_path))).deliver(versions_df)
    assert rows_of(stream_transaction_upsert(spark, str(tmp_path))) == rows_of(
        versions_df
    )


def test_processes_backlog_in_bounded_micro_batches_without_data_loss(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"))
    versions_df = inline_table(
        spark, [version(n, 1, n) for n in range(3)], TRANSACTIONS.schema
    )
    feed.deliver(versions_df)
    job = TransactionUpsert(feed, str(tmp_path))
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        job.catch_up()
    assert job.transactions.batches() == [0, 1, 2]
    assert rows_of(job.result()) == rows_of(versions_df)
