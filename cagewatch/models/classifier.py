"""A calibrated binary classifier over numeric feature columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

logger = logging.getLogger(__name__)

# L2 regularization strength, expressed as an equivalent number of training rows.
_PRIOR_ROWS = 10


def with_score(
    train_df: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the positive-class probability as ``score``.

    If either ``label`` class is missing, no model is fitted and all rows get the smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("label")
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn("score", F.lit((num_positives + 1) / (num_examples + 2)))
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_ROWS / num_examples, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(vector.alias("features"), F.col("label").cast("double"))
    )
    if model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning(
            "The weights were still moving after %d iterations.", estimator.getMaxIter()
        )
    scored_df = model.transform(df.withColumn("features", vector))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
