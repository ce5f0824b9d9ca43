"""Patron redemption profiles, with k-means segmentation and outlier scoring."""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.rule.settings import RuleSettings
from cagewatch.sources.metrics import TICKETS_REDEEMED

logger = logging.getLogger(__name__)

PROFILE_FEATURES = ("log_count", "log_amount", "ticket_share", "qualified_share")

# Principal components of the standardized features below this variance are floating-point noise.
_MIN_VARIANCE = 1e-10


def build_patron_profiles(metric_rows: DataFrame, settings: RuleSettings) -> DataFrame:
    """Compute the `PROFILE_FEATURES` per patron from redemptions with a positive amount."""
    amount = F.col("qualifieddebitamt")
    row_count = F.count("*")
    return (
        metric_rows.filter(F.col("ptnid").isNotNull() & (amount > 0))
        .groupBy("ptnid")
        .agg(
            F.log1p(row_count).alias("log_count"),
            F.log1p(F.sum(amount)).alias("log_amount"),
            (F.count_if(F.col("metric_name") == TICKETS_REDEEMED) / row_count).alias(
                "ticket_share"
            ),
            (F.count_if(amount >= settings.min_amount) / row_count).alias(
                "qualified_share"
            ),
        )
    )


@dataclass(frozen=True)
class ProfileFeatureSpace:
    """Non-constant features scaled to zero mean and unit variance, and their correlation matrix."""

    standardized: list[Column]
    correlation: np.ndarray

    @classmethod
    def fit(cls, profiles: DataFrame) -> ProfileFeatureSpace:
        """Compute the feature statistics in a single aggregation."""
        names = PROFILE_FEATURES
        varying_flags, means, covariance = profiles.agg(
            F.array(*[F.min(name) < F.max(name) for name in names]),
            F.array(*[F.avg(name) for name in names]),
            F.array(*[F.array(*[F.covar_pop(a, b) for b in names]) for a in names]),
        ).first()
        varying_idx = [
            index for index, is_varying in enumerate(varying_flags) if is_varying
        ]
        covariance = np.array(covariance, dtype=float)[np.ix_(varying_idx, varying_idx)]
        stddevs = np.sqrt(np.diag(covariance))
        standardized = [
            (F.col(names[i]) - means[i]) / s
            for i, s in zip(varying_idx, stddevs.tolist())
        ]
        return cls(standardized, covariance / np.outer(stddevs, stddevs))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance from the mean, ignoring zero-variance axes."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation)
        distance = F.lit(0.0)
        for variance, eigenvector in zip(eigenvalues.tolist(), eigenvectors.T.tolist()):
            if variance > _MIN_VARIANCE:
                projection = reduce(
                    operator.add, map(operator.mul, self.standardized, eigenvector)
                )
                distance += F.pow(projection, 2) / variance
        return distance


def with_segment(profiles: DataFrame, num_segments: int, seed: int = 1) -> DataFrame:
    """Add each patron's zero-based k-means ``segment``. ``profiles`` is read several times."""
    standardized = ProfileFeatureSpace.fit(profiles).standardized
    if not standardized:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    model = estimator.fit(features_df)
    if model.summary.numIter >= estimator.getMaxIter():
        logger.warning(
            "The segments were still moving after %d iterations.",
            estimator.getMaxIter(),
        )
    return model.transform(features_df).drop("features")
