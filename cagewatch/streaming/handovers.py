"""A stream that flags tickets issued to one patron and redeemed by another shortly after."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cagewatch.functions.text import ticket_ref
from cagewatch.operators.skew import salted_join
from cagewatch.sinks.change_table import SIGN, ChangeTable, same_days, same_keys
from cagewatch.sinks.transactions import insert_unseen
from cagewatch.sources.feed import Feed
from cagewatch.sources.metrics import TICKETS_ISSUED, TICKETS_REDEEMED, MetricCatalog
from cagewatch.sources.specs import TableSpec
from cagewatch.sources.tables import Tables
from cagewatch.streaming.base import FeedStream
from cagewatch.streaming.replay import replay
from cagewatch.workspace import materialize

_TICKET_KEY_TYPES = {"src_property": "string", "ticket_ref": "string"}
_EVENT_COLUMN_TYPES = {
    "transid": "bigint",
    "ptnid": "bigint",
    "transdt": "timestamp_ntz",
}

# A ticket event (leg) is either an issuance or a redemption.
TICKET_EVENTS = TableSpec(
    "ticket_legs",
    {
        "metric_name": "string",
        **_TICKET_KEY_TYPES,
        **_EVENT_COLUMN_TYPES,
        "trans_date": "date",
    },
    sorted_by="trans_date",
)

HANDOVERS = TableSpec(
    "handovers",
    {
        **_TICKET_KEY_TYPES,
        **{
            f"{prefix}_{name}": dtype
            for prefix in ("issue", "redeem")
            for name, dtype in _EVENT_COLUMN_TYPES.items()
        },
    },
)


class TicketHandovers(FeedStream):
    """Appends a row for each issuance matched to another patron's redemption within ``within_days``.

    The two events can arrive in either order and arbitrarily far apart, so they are stored in a
    table instead of stream-stream join state.
    """

    def __init__(
        self, feed: Feed, folder: str, catalog: MetricCatalog, within_days: int = 3
    ):
        super().__init__(feed, folder)
        self.catalog = catalog
        self.within_days = within_days
        self.legs = ChangeTable(self.spark, folder, TICKET_EVENTS)
        self.handovers = ChangeTable(self.spark, folder, HANDOVERS)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        ticket_ref_col = ticket_ref("paperrefnum").alias("ticket_ref")
        return batch_df.select(
            "dttypid", "src_property", ticket_ref_col, *_EVENT_COLUMN_TYPES
        ).dropna()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert unseen ticket events and append the pairs that they complete."""
        batch_events = self.catalog.rows(batch_df, [TICKETS_ISSUED, TICKETS_REDEEMED])
        insert_unseen(self.legs, batch_id, batch_events)
        new_events = self.legs.changes(batch_id)
        candidate_filter = same_keys(
            new_events,
            list(_TICKET_KEY_TYPES),
            same_days(new_events, "trans_date", self.within_days),
        )
        existing_events = self.legs.read(candidate_filter, before=batch_id)
        events = existing_events.withColumn("is_new", F.lit(False)).unionByName(
            new_events.drop(SIGN).withColumn("is_new", F.lit(True))
        )
        self.handovers.insert(batch_id, self._new_pairs(materialize(events)))

    def result(self) -> DataFrame:
        return self.handovers.read()

    def _new_pairs(self, events: DataFrame) -> DataFrame:
        """Join issuances to other patrons' redemptions in the same or the next time bucket.

        Redemptions are first joined to the distinct issuing patrons, so a reference that one account
        reuses for all its tickets yields no candidates. Existing redemptions are joined only to new
        issuances.
        """

        def select_events(metric: str, prefix: str, time_bucket: Column) -> DataFrame:
            prefixed_columns = [
                F.col(name).alias(f"{prefix}_{name}")
                for name in (*_EVENT_COLUMN_TYPES, "is_new")
            ]
            metric_events = events.filter(F.col("metric_name") == metric)
            return metric_events.select(
                *_TICKET_KEY_TYPES, time_bucket.alias("band"), *prefixed_columns
            )

        time_bucket = F.floor(F.unix_date("trans_date") / self.within_days)
        issuances = select_events(TICKETS_ISSUED, "issue", time_bucket)
        redemptions = select_events(
            TICKETS_REDEEMED, "redeem", F.explode(F.array(time_bucket, time_bucket - 1))
        )
        issue_is_new = F.expr(
            "explode(if(redeem_is_new, array(true, false), array(true)))"
        )
        join_keys = [*_TICKET_KEY_TYPES, "band", "issue_is_new"]
        patron_join_keys = [*join_keys, "issue_ptnid"]
        candidates = salted_join(
            redemptions.withColumn("issue_is_new", issue_is_new),
            issuances.select(*patron_join_keys).distinct(),
            join_keys,
            spread_by=["redeem_transid"],
        ).filter("issue_ptnid != redeem_ptnid")

        issued_at = F.col("issue_transdt")
        deadline = issued_at + F.make_dt_interval(F.lit(self.within_days))
        return salted_join(
            issuances, candidates, patron_join_keys, spread_by=["issue_transid"]
        ).filter(
            (F.col("issue_transid") != F.col("redeem_transid"))
            & F.col("redeem_transdt").between(issued_at, deadline)
        )


def stream_ticket_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through `TicketHandovers` and return all handover pairs."""
    tables = Tables(spark, data_dir)
    return replay(tables, partial(TicketHandovers, catalog=MetricCatalog.load(tables)))
