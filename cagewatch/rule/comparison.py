"""Compare the alerts produced by two runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from cagewatch.rule.windows import AMOUNT, COUNT, END

_COMPARED_COLUMNS = {"end": END, "count": COUNT, "amount": AMOUNT}


def compare_windows(
    windows: DataFrame, status_column: str, unmatched_labels: Mapping[str, str]
) -> DataFrame:
    """Compare each patron's window end, count and amount, given one window per ``side``.

    ``unmatched_labels`` maps the two side names to the ``status_column`` value for patrons alerted
    only on that side. Patrons alerted on both sides are labelled "same" or "changed".
    """
    (left, left_only_label), (right, right_only_label) = unmatched_labels.items()
    window_struct = F.struct(*_COMPARED_COLUMNS.values())
    patrons = windows.groupBy("ptnid").agg(
        *[
            F.max(F.when(F.col("side") == side, window_struct)).alias(side)
            for side in unmatched_labels
        ]
    )
    return patrons.select(
        "ptnid",
        F.when(F.col(right).isNull(), left_only_label)
        .when(F.col(left).isNull(), right_only_label)
        .when(F.col(left) == F.col(right), "same")
        .otherwise("changed")
        .alias(status_column),
        *[
            F.col(side)[column].alias(f"{side}_{name}")
            for side in unmatched_labels
            for name, column in _COMPARED_COLUMNS.items()
        ],
    )
