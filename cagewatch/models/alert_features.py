"""Weekly snapshots of each patron's activity, labelled with whether an alert followed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, functions as F

from cagewatch.functions.amounts import sum_amounts
from cagewatch.functions.dates import date_literal
from cagewatch.rule.settings import RuleSettings
from cagewatch.rule.windows import END, is_alert, rolling_windows

HORIZON_DAYS = 7

ALERT_FEATURES = (
    "last_3_count",
    "last_3_amount",
    "last_6_count",
    "last_6_amount",
    "month_rows",
    "month_count",
    "month_amount",
    "month_active_days",
    "month_alerts",
    "week_alerts",
)


def build_activity_snapshots(
    metric_rows: DataFrame, as_of_dates: Sequence[date], settings: RuleSettings
) -> DataFrame:
    """Compute the `ALERT_FEATURES` per patron and ``as_of`` date from the preceding days.

    ``label`` is true if a window triggers an alert in the following week, and ``is_known`` if the
    patron appears in any file loaded on or before that date. Activity on the ``as_of`` date itself
    is excluded because its file has not arrived yet.
    """
    amount = F.col("qualifieddebitamt")
    qualified_amount = F.when(amount >= settings.min_amount, amount)
    daily_totals = (
        metric_rows.filter(F.col("ptnid").isNotNull())
        .groupBy("ptnid", F.col("trans_date").alias(END))
        .agg(
            F.count("*").alias("day_rows"),
            F.count(qualified_amount).alias("day_count"),
            sum_amounts(qualified_amount).alias("day_amount"),
            F.min("load_date").alias("load_date"),
        )
    )
    has_alert = (F.col("day_count") > 0) & is_alert(settings.alert_test)
    daily_activity = (
        rolling_windows(daily_totals, settings.rolling_days)
        .withColumn("alerts", has_alert.cast("int"))
        # Cap daily amounts at the upper threshold; larger values make an alert no more likely.
        .withColumn(
            "day_amount", F.least("day_amount", F.lit(settings.amount_2)).cast("double")
        )
        .withColumn("as_of", F.explode(F.array(*map(date_literal, as_of_dates))))
    )

    age_days = F.datediff("as_of", END)
    scaled_amount = F.col("day_amount") / max(float(settings.min_amount), 1.0)
    feature_specs = {
        "last_3_count": (3, F.col("day_count")),
        "last_3_amount": (3, scaled_amount),
        "last_6_count": (6, F.col("day_count")),
        "last_6_amount": (6, scaled_amount),
        "month_rows": (21, F.col("day_rows")),
        "month_count": (21, F.col("day_count")),
        "month_amount": (21, scaled_amount),
        "month_active_days": (21, F.lit(1)),
        "month_alerts": (21, F.col("alerts")),
        "week_alerts": (7, F.col("alerts")),
    }
    return daily_activity.groupBy("ptnid", "as_of").agg(
        *[
            F.log1p(
                F.sum(F.when(age_days.between(1, lookback_days), value).otherwise(0))
            ).alias(name)
            for name, (lookback_days, value) in feature_specs.items()
        ],
        F.bool_or(age_days.between(-HORIZON_DAYS, -1) & (F.col("alerts") == 1)).alias(
            "label"
        ),
        F.bool_or(F.col("load_date") <= F.col("as_of")).alias("is_known"),
    )
