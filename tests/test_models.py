"""Tests for the models: held-out accuracy, temporal leakage and degenerate training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cagewatch.plans.scoring import (
    next_week_alert_risk,
    patron_anomaly_scores,
    patron_segments,
    review_outcome_model,
)
from cagewatch.portable_sql import load_sql
from cagewatch.rule.windows import END
from cagewatch.sources.patrons import REPORTED
from tests.builders import version
from tests.comparison import sql_rows


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    """Return the path to a sample dataset with enough patrons to measure accuracy."""
    return str(samples / "sf0.1")


def _area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    scores, labels = map(np.array, zip(*scores_and_labels))
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def _profiles(data_dir: str) -> np.ndarray:
    """Return the four features of each patron, ordered by patron ID."""
    sql = f"""
        SELECT ln(1 + count(*)), ln(1 + sum(qualifieddebitamt)),
               avg((metric_name = 'tito_redeemed')::INT), avg((qualifieddebitamt >= 50)::INT)
        FROM ({load_sql("combined_metrics")})
        WHERE ptnid IS NOT NULL AND qualifieddebitamt > 0 GROUP BY ptnid ORDER BY ptnid"""
    return np.array(sql_rows(sql, data_dir))


def _collect_scores(scores_df: DataFrame) -> dict[int, float]:
    return {row[0]: row.score for row in scores_df.collect()}


def test_review_model_meets_min_auc_on_held_out_reviews(spark, large_dir):
    scores = _collect_scores(review_outcome_model(spark, large_dir))
    holdout_sql = "SELECT review_id, outcome FROM patron_reviews WHERE review_date >= '2024-01-25'"
    outcomes = dict(sql_rows(holdout_sql, large_dir))
    assert scores.keys() == outcomes.keys()
    scores_and_labels = [
        (scores[review_id], outcome == REPORTED)
        for review_id, outcome in outcomes.items()
        if outcome
    ]
    assert _area_under_roc(scores_and_labels) >= 0.75


def test_next_week_alert_risk_meets_min_auc_and_matches_base_rate(spark, large_dir):
    scores = _collect_scores(next_week_alert_risk(spark, large_dir))
    week_filter = f"{END} BETWEEN '2024-01-23' AND '2024-01-29'"
    sql = f"SELECT ptnid FROM ({load_sql('alert_windows')}) WHERE {week_filter}"
    alerted_ids = {ptnid for (ptnid,) in sql_rows(sql, large_dir)}
    scores_and_labels = [
        (score, ptnid in alerted_ids) for ptnid, score in scores.items()
    ]
    mean_score, alert_rate = np.mean(scores_and_labels, axis=0)
    assert _area_under_roc(scores_and_labels) >= 0.75
    assert mean_score == pytest.approx(alert_rate, abs=0.05)


def test_segments_are_compact_and_assign_patrons_to_nearest_centroid(spark, sample_dir):
    rows = sorted(patron_segments(spark, sample_dir).collect())
    profiles = _profiles(sample_dir)
    assert np.array([row[1:5] for row in rows]) == pytest.approx(profiles)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()
