"""Approximate monitoring metrics from mergeable sketches whose size is independent of the feed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import week_start
from cagewatch.plans.windows import patron_daily_windows
from cagewatch.rule.settings import DEFAULT_SETTINGS, RuleSettings
from cagewatch.rule.windows import AMOUNT, COUNT, END, explode_to_windows
from cagewatch.sources.metrics import metric_rows
from cagewatch.sources.specs import TRANSACTIONS
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def approx_rolling_patrons(
    spark: SparkSession,
    data_dir: str,
    rolling_days: int = DEFAULT_SETTINGS.rolling_days,
) -> DataFrame:
    """Estimate distinct redeeming patrons per rolling window and property (null means all).

    Builds one HyperLogLog sketch per property and day, then unions the sketches for each window.
    """
    daily_sketches = (
        metric_rows(Tables(spark, data_dir))
        .filter(F.col("ptnid").isNotNull())
        .groupBy("src_property", F.col("trans_date").alias(END))
        .agg(
            F.hll_sketch_agg("ptnid", _HLL_LOG_REGISTERS).alias("patrons"),
            F.count("*").alias("rows"),
        )
    )
    return (
        explode_to_windows(daily_sketches, rolling_days)
        .withColumn("src_property", F.explode(F.array("src_property", F.lit(None))))
        .groupBy("src_property", END)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patrons")).alias("approx_patrons"),
            F.sum("rows").alias("metric_rows"),
            F.bool_or("is_anchored").alias("is_anchored"),
        )
        .filter("is_anchored")
        .drop("is_anchored")
    )


def approx_window_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate weekly percentiles of rolling counts and sums; each is a value seen that week."""
    windows = patron_daily_windows(spark, data_dir, settings)
    windows = materialize(
        windows.select(week_start(END).alias("week_start"), COUNT, AMOUNT)
    )
    windows = windows.withColumn("estimate", F.col(AMOUNT).cast("double"))
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("estimate", probabilities, _PERCENTILE_ACCURACY).alias(
            "estimate"
        ),
        F.percentile_approx(COUNT, probabilities, _PERCENTILE_ACCURACY).alias(
            "count_quantile"
        ),
    )
    estimates = (
        windows.groupBy("week_start")
        .agg(F.count("*").alias("window_count"), quantiles.alias("quantiles"))
        .select("week_start", "window_count", F.inline("quantiles"))
    )
    # The sketch uses doubles, which lose cents on very large sums; join back for the exact value.
    # There are only a few estimates per calendar week, so they are always safe to broadcast.
    return (
        windows.join(F.broadcast(estimates), ["week_start", "estimate"])
        .groupBy("week_start", "pct", "window_count")
        .agg(
            F.min(AMOUNT).alias("amount_quantile"),
            F.min("count_quantile").alias("count_quantile"),
        )
    )


def approx_heavy_patrons(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter accounts in each property's raw feed in one scan, without shuffling rows.

    Includes every patron with at least ``min_share`` of the rows, and none below half that share.
    """
    # The sketch overcounts by less than 3 / max_tracked of the rows, under a quarter of min_share.
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        Tables(spark, data_dir)
        .read(TRANSACTIONS)
        .filter(F.col("ptnid").isNotNull())
        .select(
            "src_property",
            "ptnid",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("src_property", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(ptnid, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("src_property")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("property_rows"),
        )
        .selectExpr(
            "src_property",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (ptnid, approx_rows)",
            "property_rows",
        )
        .filter(F.col("approx_rows") >= min_share * 0.75 * F.col("property_rows"))
    )
