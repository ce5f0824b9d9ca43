"""Queries that fit a model on patron behaviour and use it to score patrons or reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import DateRange, add_days
from cagewatch.models.alert_features import (
    ALERT_FEATURES,
    HORIZON_DAYS,
    build_activity_snapshots,
)
from cagewatch.models.behaviour import (
    ProfileFeatureSpace,
    build_patron_profiles,
    with_segment,
)
from cagewatch.models.classifier import with_score
from cagewatch.models.review_features import REVIEW_FEATURES, build_review_features
from cagewatch.operators.skew import salted_join
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import alerted_patrons
from cagewatch.sources.metrics import MetricCatalog, metric_rows
from cagewatch.sources.patrons import CLEARED, REPORTED
from cagewatch.sources.specs import PATRON_REVIEWS, TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize


def review_outcome_model(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    scored_from: date = date(2024, 1, 25),
) -> DataFrame:
    """Train on reviews before ``scored_from``; predict the reporting probability of the rest."""
    tables = Tables(spark, data_dir)
    reviews = tables.read(PATRON_REVIEWS)
    features = build_review_features(
        reviews, tables.read(TRANSACTIONS), MetricCatalog.load(tables), settings
    )
    reviews = materialize(
        salted_join(
            reviews, features, ["ptnid", "review_date"], spread_by=["review_id"]
        )
    )
    in_scoring_period = F.col("review_date") >= scored_from
    outcome = F.col("outcome")
    training_df = reviews.filter(~in_scoring_period & outcome.isin(REPORTED, CLEARED))
    scored_df = with_score(
        training_df.withColumn("label", outcome == REPORTED),
        reviews.filter(in_scoring_period),
        REVIEW_FEATURES,
    )
    return scored_df.select("review_id", "ptnid", "review_date", "score")


def next_week_alert_risk(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    as_of: date = date(2024, 1, 22),
    training_weeks: int = 3,
) -> DataFrame:
    """Predict each patron's alert probability for the next week, using files loaded by ``as_of``.

    The classifier is trained on a bounded sample of labelled rows: one snapshot per patron for
    each of the last ``training_weeks`` weeks. All patrons are scored.
    """
    metrics_df = metric_rows(
        Tables(spark, data_dir), load_window=DateRange(date.min, as_of)
    )
    # The last training week ends the day before ``as_of``, the latest day with complete data.
    training_dates = [
        add_days(as_of, -1 - HORIZON_DAYS * week)
        for week in range(1, training_weeks + 1)
    ]
    snapshots = materialize(
        build_activity_snapshots(metrics_df, [as_of, *training_dates], settings).filter(
            "is_known"
        )
    )
    is_scoring_date = F.col("as_of") == as_of
    scored_df = with_score(
        snapshots.filter(~is_scoring_date),
        snapshots.filter(is_scoring_date),
        ALERT_FEATURES,
    )
    return scored_df.select("ptnid", "score")


def patron_segments(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    segments: int = 6,
) -> DataFrame:
    """Return each patron's redemption profile and segment, for per-segment threshold tuning."""
    profiles = build_patron_profiles(metric_rows(Tables(spark, data_dir)), settings)
    return with_segment(materialize(profiles), segments)


def patron_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each patron's distance-based anomaly score and whether they triggered an alert."""
    columns = ("ptnid", "transid", "trans_date", "metric_name", "qualifieddebitamt")
    metrics_df = materialize(metric_rows(Tables(spark, data_dir)).select(*columns))
    profiles = materialize(build_patron_profiles(metrics_df, settings))
    return profiles.join(alerted_patrons(metrics_df, settings), "ptnid", "left").select(
        "ptnid",
        ProfileFeatureSpace.fit(profiles).squared_distance().alias("score"),
        F.col("is_alerted").isNotNull().alias("is_alerted"),
    )
