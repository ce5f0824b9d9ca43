"""Queries that match paper ticket issues to payouts and analyse handovers between patrons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import MONEY_TOTAL_TYPE, sum_amounts
from cagewatch.functions.text import ticket_ref
from cagewatch.operators.components import connected_components
from cagewatch.operators.distances import find_nearest_seeds
from cagewatch.operators.pagerank import page_rank
from cagewatch.operators.sequences import with_preceding
from cagewatch.operators.skew import salted_join
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import alerted_patrons
from cagewatch.sources.metrics import (
    REDEMPTION_METRICS,
    TICKETS_ISSUED,
    TICKETS_REDEEMED,
    metric_rows,
)
from cagewatch.sources.patrons import reported_patrons
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize

_TICKET_KEY = ["ticket_ref", "src_property"]
_TICKET_EVENT_COLUMNS = ("src_property", "transid", "ptnid", "transdt", "ticket_ref")


def ticket_redemption_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each redemption to its latest preceding issue; flag a handover if patrons differ."""
    return _match_redemptions(_load_ticket_events(Tables(spark, data_dir)))


def repeated_paper_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets and slips paid out more than once, with the excess over the first payout."""
    paid_amount = F.coalesce("qualifieddebitamt", F.lit(0))
    payout = F.struct("transdt", "transid", paid_amount.alias("amount"))
    return (
        metric_rows(Tables(spark, data_dir))
        .filter("NOT is_repeat")
        .withColumn("ticket_ref", ticket_ref("paperrefnum"))
        .filter(F.col("ticket_ref").isNotNull())
        .groupBy(*_TICKET_KEY)
        .agg(
            F.count("*").alias("payouts"),
            F.count_distinct("ptnid").alias("patrons"),
            F.min(payout).alias("first"),
            sum_amounts("qualifieddebitamt").alias("amount"),
        )
        .filter(F.col("payouts") > 1)
        .select(
            "src_property",
            "ticket_ref",
            "payouts",
            "patrons",
            F.col("first.transid").alias("first_transid"),
            "amount",
            (F.col("amount") - F.col("first.amount"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_amount"),
        )
    )


def ticket_passing_rings(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    min_handovers: int = 2,
) -> DataFrame:
    """Return the patrons in each ring, a connected component of repeated ticket handovers."""
    ticket_events = _load_ticket_events(Tables(spark, data_dir), *REDEMPTION_METRICS)
    edges = materialize(
        _build_handover_edges(ticket_events)
        .selectExpr("least(giver, receiver) AS a", "greatest(giver, receiver) AS b")
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= min_handovers)
    )
    # Attribute each edge's handovers to one endpoint to avoid double counting in ring totals.
    patrons = (
        edges.selectExpr("stack(2, a, count, b, 0L) AS (ptnid, booked)")
        .groupBy("ptnid")
        .agg(F.count("*").alias("partners"), F.sum("booked").alias("handovers"))
    )
    components = connected_components(edges).withColumnRenamed("node", "ptnid")
    alerted_df = alerted_patrons(
        ticket_events.filter(F.col("metric_name") != TICKETS_ISSUED), settings
    )
    members = materialize(
        patrons.join(components, "ptnid").join(alerted_df, "ptnid", "left")
    )
    rings = members.groupBy("component").agg(
        F.min("ptnid").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("handovers").alias("ring_handovers"),
        F.count("is_alerted").alias("alerted_members"),
    )
    return salted_join(members, rings, ["component"], spread_by=["ptnid"]).select(
        "ptnid", "ring_id", "ring_size", "partners", "ring_handovers", "alerted_members"
    )


def hops_from_reported_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hops to the nearest reported patron in the undirected handover graph."""
    tables = Tables(spark, data_dir)
    seeds = reported_patrons(tables).select(F.col("ptnid").alias("node"))
    distances = find_nearest_seeds(
        _build_handover_edges(_load_ticket_events(tables)).toDF("a", "b"), seeds
    )
    return distances.toDF("ptnid", "hops", "nearest_reported")


def ticket_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the handover graph; the main recipients of passed tickets score highest."""
    edges = (
        _build_handover_edges(_load_ticket_events(Tables(spark, data_dir)))
        .groupBy("giver", "receiver")
        .count()
    )
    ranks = page_rank(edges.toDF("source", "target", "weight"))
    return ranks.toDF("ptnid", "tickets_given", "tickets_received", "score")


def _load_ticket_events(tables: Tables, *extra_metrics: str) -> DataFrame:
    """Load and materialize the rows for ticket issues, ticket redemptions and ``extra_metrics``."""
    metrics_df = metric_rows(tables, [TICKETS_ISSUED, TICKETS_REDEEMED, *extra_metrics])
    metrics_df = metrics_df.withColumn("ticket_ref", ticket_ref("paperrefnum"))
    return materialize(
        metrics_df.select(
            "metric_name", *_TICKET_EVENT_COLUMNS, "trans_date", "qualifieddebitamt"
        )
    )


def _match_redemptions(ticket_events: DataFrame) -> DataFrame:
    """Match redemptions to issues in event order, avoiding join fan-out on reused references."""
    is_redemption = F.col("metric_name") == TICKETS_REDEEMED
    events = ticket_events.filter(
        is_redemption | (F.col("metric_name") == TICKETS_ISSUED)
    ).select(
        *_TICKET_EVENT_COLUMNS,
        is_redemption.alias("is_redemption"),
        F.when(~is_redemption, F.struct("transid", "ptnid", "transdt")).alias("issue"),
    )
    has_reference = F.col("ticket_ref").isNotNull()
    timeline = with_preceding(
        events.filter(has_reference),
        _TICKET_KEY,
        ["transdt", "is_redemption", "transid"],
        "issue",
        ["last_issue", "issue_before"],
    )
    # A transaction type can belong to both metrics, so prevent a transaction from matching itself.
    is_self_match = F.col("last_issue.transid") == F.col("transid")
    issue = F.when(is_self_match, F.col("issue_before")).otherwise(F.col("last_issue"))
    return (
        timeline.unionByName(events.filter(~has_reference), allowMissingColumns=True)
        .filter("is_redemption")
        .select(
            *_TICKET_EVENT_COLUMNS,
            *[
                issue[name].alias(f"issue_{name}")
                for name in ("transid", "ptnid", "transdt")
            ],
            F.coalesce(F.col("ptnid") != issue["ptnid"], F.lit(False)).alias(
                "is_handover"
            ),
        )
    )


def _build_handover_edges(ticket_events: DataFrame) -> DataFrame:
    handovers = _match_redemptions(ticket_events).filter("is_handover")
    return handovers.select(
        F.col("issue_ptnid").alias("giver"), F.col("ptnid").alias("receiver")
    )
