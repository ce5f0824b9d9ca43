"""Back-tests and samples for choosing the rule's thresholds and window length."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cagewatch.functions.amounts import sum_counts
from cagewatch.operators.ranking import top_per_key
from cagewatch.operators.sequences import with_running_total
from cagewatch.plans.windows import patron_daily_windows
from cagewatch.rule.settings import DEFAULT_SETTINGS, AlertCondition, RuleSettings
from cagewatch.rule.windows import (
    AMOUNT,
    COUNT,
    END,
    daily_totals,
    is_alert,
    filter_qualifying_rows,
    rolling_columns,
    rolling_windows,
)
from cagewatch.sources.metrics import metric_rows
from cagewatch.sources.patrons import reported_patrons
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.workspace import materialize

# A peak at or above this fraction of the upper threshold falls in the "near" band.
NEAR_THRESHOLD_RATIO = Decimal("0.8")


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_amounts: Sequence[int] = (25, 50, 100),
    min_counts: Sequence[int] = (3, 5, 8),
    lower_amounts: Sequence[int] = (400, 600),
    upper_amounts: Sequence[int] = (700, 1000, 2000),
    rolling_days: int = DEFAULT_SETTINGS.rolling_days,
) -> DataFrame:
    """Count alerting windows, alerted patrons and those reported, per threshold combination.

    Windows are computed once per minimum amount; the other thresholds are applied as filters.
    """
    tables = Tables(spark, data_dir)
    threshold_columns = ["min_amount", "min_count", "amount_1", "amount_2"]
    conditions = list(itertools.product(min_counts, lower_amounts, upper_amounts))
    grid = [
        dict(zip(threshold_columns, (min_amount, *condition)))
        for min_amount in min_amounts
        for condition in conditions
    ]

    keys = ["ptnid", "min_amount"]
    metrics_df = metric_rows(tables).withColumn(
        "min_amount", F.explode(F.lit(list(min_amounts)))
    )
    daily_df = daily_totals(
        filter_qualifying_rows(metrics_df, F.col("min_amount")), keys
    ).repartition("ptnid")
    condition_array = F.array(
        *[
            F.struct(
                *[F.lit(v).alias(n) for n, v in zip(threshold_columns[1:], condition)]
            )
            for condition in conditions
        ]
    )
    counts = (
        rolling_windows(daily_df, rolling_days, keys)
        .select(*keys, COUNT, AMOUNT, F.inline(condition_array))
        .filter(is_alert(AlertCondition(*map(F.col, threshold_columns[1:]))))
        .groupBy("ptnid", *threshold_columns)
        .count()
        .join(reported_patrons(tables), "ptnid", "left")
        .groupBy(*threshold_columns)
        .agg(
            F.sum("count").alias("alert_count"),
            F.count("*").alias("patrons"),
            F.count("is_reported").alias("reported_patrons"),
        )
    )
    schema = ", ".join(f"{name} int" for name in threshold_columns)
    return (
        inline_table(spark, grid, schema)
        .join(counts, threshold_columns, "left")
        .fillna(0)
    )


def window_length_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    other_lengths: Sequence[int] = (1, 3, 14, 28),
) -> DataFrame:
    """Compare each patron's first alert date per window length against the configured length."""
    baseline_length = settings.rolling_days + 1
    daily_df = daily_totals(
        filter_qualifying_rows(
            metric_rows(Tables(spark, data_dir)), settings.min_amount
        )
    )
    windows = []
    for days in sorted({baseline_length, *other_lengths}):
        window_columns = rolling_columns(["ptnid"], days - 1)
        totals = [window_columns[name].alias(name) for name in (COUNT, AMOUNT)]
        windows.append(F.struct(F.lit(days).alias("window_days"), *totals))
    baseline_first_alert = F.min(
        F.when(F.col("window_days") == baseline_length, F.col("first_alert_date"))
    )
    days_earlier = F.datediff(
        baseline_first_alert.over(Window.partitionBy("ptnid")), "first_alert_date"
    )
    return (
        daily_df.withColumn("windows", F.array(*windows))
        .select("ptnid", END, F.inline("windows"))
        .filter(is_alert(settings.alert_test))
        .groupBy("window_days", "ptnid")
        .agg(
            F.count("*").alias("alert_count"),
            F.min(END).alias("first_alert_date"),
            F.max(AMOUNT).alias("peak_amount"),
        )
        .withColumn("days_earlier", days_earlier)
    )


def threshold_for_budget(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    budget_percents: Sequence[int] = (1, 2, 5, 10, 20),
) -> DataFrame:
    """Find the exact lowest amount-only threshold that flags at most a given share of patrons."""
    peak_counts = materialize(
        patron_daily_windows(spark, data_dir, settings)
        .groupBy("ptnid")
        .agg(F.max(AMOUNT).alias("peak"))
        .groupBy("peak")
        .count()
    )
    total_patrons = peak_counts.agg(F.sum("count")).first()[0] or 0
    budgets = []
    for percent in budget_percents:
        allowed_patrons = total_patrons * percent // 100
        is_within_budget = F.col("reached_by") <= allowed_patrons
        budgets.append(
            F.struct(
                F.lit(percent).alias("budget_percent"),
                F.lit(total_patrons).cast("long").alias("all_patrons"),
                F.lit(allowed_patrons).cast("long").alias("allowed_patrons"),
                F.min(F.when(is_within_budget, F.col("peak"))).alias("threshold"),
                sum_counts(F.when(is_within_budget, F.col("count"))).alias(
                    "alerted_patrons"
                ),
            )
        )
    cumulative_counts = with_running_total(
        peak_counts, [F.desc("peak")], "count", "reached_by"
    )
    return cumulative_counts.agg(F.array(*budgets).alias("budgets")).select(
        F.inline("budgets")
    )


def below_the_line_sample(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    seed: str = "draw1",
    samples_per_band: int = 100,
) -> DataFrame:
    """Sample never-alerted patrons, stratified by peak amount relative to the thresholds.

    Patrons are ordered by a hash of the seed and their id, so an auditor can reproduce the
    sample with any tool.
    """
    peak = F.col("peak_amount")
    band = (
        F.when(peak >= settings.amount_2 * NEAR_THRESHOLD_RATIO, "near")
        .when(peak > settings.amount_1, "middle")
        .otherwise("low")
    )
    population = materialize(
        patron_daily_windows(spark, data_dir, settings)
        .groupBy("ptnid")
        .agg(
            F.max(AMOUNT).alias("peak_amount"),
            F.max_by(END, F.struct(AMOUNT, END)).alias("peak_date"),
            F.bool_or(is_alert(settings.alert_test)).alias("is_alerted"),
        )
        .filter(~F.col("is_alerted"))
        .withColumn("band", band)
    )
    sampling_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("ptnid").cast("string")), 256
    )
    band_sizes = population.groupBy("band").agg(F.count("*").alias("band_size"))
    return (
        top_per_key(
            population, ["band"], [sampling_hash], samples_per_band, "draw_order"
        )
        .join(band_sizes, "band")
        .select("ptnid", "band", "draw_order", "band_size", "peak_amount", "peak_date")
    )
