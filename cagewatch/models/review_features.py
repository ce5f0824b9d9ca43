"""Point-in-time patron features as of each review date.

Each fact takes effect on the date it was first loaded, so later files cannot change a feature.
A correction or void reverses the previous version as of its own load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cagewatch.functions.text import ticket_ref
from cagewatch.operators.ranking import first_per_key
from cagewatch.rule.settings import RuleSettings
from cagewatch.sources.metrics import (
    CANCEL_CREDITS_REDEEMED,
    JACKPOTS_REDEEMED,
    REDEMPTION_METRICS,
    TICKETS_ISSUED,
    TICKETS_REDEEMED,
    MetricCatalog,
)
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.workspace import materialize

# Each flag becomes a feature: the share of a patron's redemptions that have it.
_REDEMPTION_FLAGS = (
    "qualified",
    "just_under",
    "large",
    "whole_tens",
    "cheque",
    "cancel_credit",
    "jackpot",
)
_PER_REDEMPTION_FEATURES = (
    *_REDEMPTION_FLAGS,
    "log_amount",
    "tickets_given",
    "tickets_received",
)
_COUNTERS = (*_PER_REDEMPTION_FEATURES, "redemptions", "properties")

REVIEW_FEATURES = (*_COUNTERS, "handovers")

# Smoothing pseudocount: shares are computed as if each patron had this many extra unflagged rows.
_PRIOR_REDEMPTIONS = 2


def build_review_features(
    reviews: DataFrame, feed: DataFrame, catalog: MetricCatalog, settings: RuleSettings
) -> DataFrame:
    """Compute `REVIEW_FEATURES` per distinct ``ptnid`` and ``review_date``; 0 if no activity."""
    metric_rows = catalog.rows(
        _get_effective_versions(feed), [*REDEMPTION_METRICS, TICKETS_ISSUED]
    ).select(
        *(
            "ptnid",
            "load_date",
            "transdt",
            "src_property",
            "metric_name",
            "qualifieddebitamt",
        ),
        "replaced_on",
        F.col("checknum").isNotNull().alias("by_cheque"),
        ticket_ref("paperrefnum").alias("ticket_ref"),
    )
    metric_rows = materialize(metric_rows.filter(F.col("ptnid").isNotNull()))
    review_dates = reviews.selectExpr(
        "ptnid", "review_date AS load_date", "true AS is_asked"
    )
    timeline = (
        _count_redemptions(metric_rows, settings)
        .unionByName(_count_handovers(metric_rows), allowMissingColumns=True)
        .unionByName(review_dates.distinct(), allowMissingColumns=True)
        .repartition("ptnid")
    )
    property_window = Window.partitionBy("ptnid", "src_property").orderBy("load_date")
    is_new_property = F.col("src_property").isNotNull() & (
        F.row_number().over(property_window) == 1
    )
    cumulative_window = Window.partitionBy("ptnid").orderBy("load_date")
    running_totals = (
        timeline.withColumn("properties", is_new_property.cast("int"))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in _COUNTERS})
        .filter("is_asked")
        .fillna(0)
    )
    smoothed_count = F.col("redemptions") + _PRIOR_REDEMPTIONS
    return running_totals.select(
        "ptnid",
        F.col("load_date").alias("review_date"),
        *[
            (F.col(name) / smoothed_count).alias(name)
            for name in _PER_REDEMPTION_FEATURES
        ],
        F.log1p("redemptions").alias("redemptions"),
        F.log1p(F.col("tickets_given") + F.col("tickets_received")).alias("handovers"),
        "properties",
    )


def _get_effective_versions(feed: DataFrame) -> DataFrame:
    """Return the versions current at the end of each load date, valid until ``replaced_on``."""
    daily_latest = first_per_key(
        feed, [*TRANSACTIONS.key, "load_date"], [F.desc("lastmoddate")]
    )
    load_window = Window.partitionBy(*TRANSACTIONS.key).orderBy("load_date")
    return (
        daily_latest.withColumn("newest", F.max("lastmoddate").over(load_window))
        .filter("lastmoddate = newest")
        .withColumn("replaced_on", F.lead("load_date").over(load_window))
    )


def _count_redemptions(metric_rows: DataFrame, settings: RuleSettings) -> DataFrame:
    amount = F.col("qualifieddebitamt").cast("double")
    metric = F.col("metric_name")
    conditions = {
        "qualified": amount >= settings.min_amount,
        "just_under": (amount < settings.min_amount)
        & (amount * 5 >= settings.min_amount * 4),
        "large": amount > settings.amount_1,
        "whole_tens": amount % 10 == 0,
        "cheque": F.col("by_cheque"),
        "cancel_credit": metric == CANCEL_CREDITS_REDEEMED,
        "jackpot": metric == JACKPOTS_REDEEMED,
    }
    sign = F.col("sign")
    return (
        metric_rows.filter(metric != TICKETS_ISSUED)
        .selectExpr("*", "stack(2, 1, load_date, -1, replaced_on) AS (sign, booked_on)")
        .dropna(subset="booked_on")
        .groupBy("ptnid", F.col("booked_on").alias("load_date"), "src_property")
        .agg(
            F.sum(sign).alias("redemptions"),
            F.sum(sign * F.log1p(F.greatest(amount, F.lit(0)))).alias("log_amount"),
            *[
                F.sum(F.when(conditions[name], sign).otherwise(0)).alias(name)
                for name in _REDEMPTION_FLAGS
            ],
        )
    )


def _count_handovers(metric_rows: DataFrame) -> DataFrame:
    """Count tickets whose first loaded issue and payout belong to different patrons."""
    event = F.struct("load_date", "transdt", "ptnid")
    handovers = (
        metric_rows.filter(F.col("ticket_ref").isNotNull())
        .groupBy("ticket_ref", "src_property")
        .agg(
            F.min(F.when(F.col("metric_name") == TICKETS_ISSUED, event)).alias("issue"),
            F.min(F.when(F.col("metric_name") == TICKETS_REDEEMED, event)).alias(
                "payout"
            ),
        )
        .filter(F.col("issue.ptnid") != F.col("payout.ptnid"))
    )
    return (
        handovers.select(
            F.greatest("issue.load_date", "payout.load_date").alias("load_date"),
            F.posexplode(F.array("issue.ptnid", "payout.ptnid")).alias("side", "ptnid"),
        )
        .groupBy("ptnid", "load_date")
        .agg(
            F.count_if(F.col("side") == 0).alias("tickets_given"),
            F.count_if(F.col("side") == 1).alias("tickets_received"),
        )
    )
