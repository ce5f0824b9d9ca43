"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

The candidate cutoffs are fixed in advance: every rule's baseline limit times one of the `SCALES`,
so all labelled documents can serve as the holdout set. In each stratum the scales are tested from
loosest to strictest with an exact binomial bound, stopping at the first failure, and the
significance level is split equally across strata. This fixed-sequence test with a Bonferroni
correction makes the guarantee hold simultaneously for all strata and all passing scales.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.functions.names import make_unique_column_name
from cagewatch.llm.binomial import clopper_pearson_upper_bound
from cagewatch.llm.text_statistics import STATISTICS, text_statistics
from cagewatch.operators.key_filter import filter_possible_matches
from cagewatch.operators.skew import broadcast_if_small, salted_join
from cagewatch.workspace import scratch_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """Rejects a document when the ratio of statistics ``part / whole`` exceeds the cutoff."""

    part: str
    whole: str
    usual_limit: float


RULES = {
    "symbols_per_word": Rule("n_symbols", "n_words", 0.1),
    "duplicate_line_share": Rule("n_dup_lines", "n_lines", 0.35),
    "stutter_share": Rule("n_stutters", "n_words", 0.2),
    "mean_word_length": Rule("word_chars", "n_words", 12.0),
    "capital_share": Rule("n_capitals", "word_chars", 0.25),
    "digit_share": Rule("n_digits", "word_chars", 0.4),
}

# Multipliers for the baseline limits, from 8x down to 0.5x.
SCALES = tuple(2 ** (step / 4) for step in range(12, -5, -1))

_CHOICES = pa.schema(
    {
        "stratum": pa.string(),
        "n_good": pa.int64(),
        "scale": pa.float64(),
        "false_rejections": pa.int64(),
        "risk_bound": pa.float64(),
    }
)


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    Applies to documents that pass the base checks, and assumes the labelled documents are an
    independent sample of them.
    """

    risk: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "risk must lie between 0 and 1, and confidence between 0.5 and 1."
            )


@dataclass(frozen=True)
class Thresholds:
    """The result of `calibrate`.

    ``table`` has one row per ``stratum`` with its ``n_good`` labelled documents, the selected
    ``scale``, the ``cutoffs`` by rule, their ``false_rejections`` and the ``risk_bound``. The null
    stratum represents the pooled strata. An infinite scale means no cutoff met the guarantee, so
    the rules reject nothing.
    """

    stratify_by: str
    rules: Mapping[str, Rule]
    table: DataFrame


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratify_by: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
    rules: Mapping[str, Rule] = RULES,
) -> Thresholds:
    """Calibrate per-stratum cutoffs on all documents with a ``quality`` label of 0 or 1.

    Among scales that meet the guarantee, select the one with the fewest misclassifications,
    breaking ties by closeness to 1. Strata with too few good documents to pass any test are pooled
    with the null stratum, and the guarantee holds for that pool as a whole. Labels with a null id
    or quality are ignored. Duplicate rows count once, and conflicting labels resolve to good.
    """
    deduplicated_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    stratified = docs.select(
        "doc_id", "text", F.col(stratify_by).cast("string").alias("stratum")
    )
    scored_docs = scratch_table(
        with_statistics(filter_possible_matches(stratified, labels, ["doc_id"])).select(
            "doc_id",
            "stratum",
            "base_failed",
            _most_severe_rule(rules)["severity"].alias("severity"),
        )
    )
    holdout = (
        scored_docs.filter("NOT base_failed")
        .distinct()
        .join(deduplicated_labels, "doc_id")
    )
    scales_passed = sum((F.col("severity") <= scale).cast("int") for scale in SCALES)
    histogram = scratch_table(
        holdout.groupBy("stratum", "good", scales_passed.alias("passed")).count()
    )
    num_strata = histogram.select("stratum").distinct().count()
    significance = (1 - guarantee.confidence) / max(num_strata, 1)

    def select_scales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _select_scale(row, guarantee.risk, significance)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _CHOICES)

    min_good_docs = math.log(significance) / math.log1p(-guarantee.risk)
    scales = _count_errors_by_scale(histogram, min_good_docs).mapInArrow(
        select_scales,
        "stratum string, n_good bigint, scale double, false_rejections bigint, risk_bound double",
    )
    cutoffs = F.map_from_arrays(
        F.lit(list(rules)),
        F.array(*[F.col("scale") * rule.usual_limit for rule in rules.values()]),
    )
    return Thresholds(
        stratify_by, rules, scratch_table(scales.withColumn("cutoffs", cutoffs))
    )


def apply_quality_rules(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the `with_statistics` columns, a ``kept`` flag and a ``rejected_by`` reason.

    The reason is ``base`` or the most severely violated rule; a value equal to its cutoff passes.
    Null and unknown strata fall back to the pooled cutoffs. Without labels, only the base checks
    apply. All rows are retained, including duplicates, and existing columns with these names are
    overwritten.
    """
    pooled_row = thresholds.table.filter("stratum IS NULL").first()
    stratum_col = make_unique_column_name(docs, "stratum")
    scale_col = make_unique_column_name(docs, "scale")
    scales = broadcast_if_small(
        thresholds.table.select("stratum", "scale").toDF(stratum_col, scale_col)
    )
    docs_with_stats = with_statistics(
        docs.withColumn(stratum_col, F.col(thresholds.stratify_by).cast("string"))
    )
    worst = _most_severe_rule(thresholds.rules)
    threshold = F.coalesce(
        scale_col, F.lit(pooled_row.scale if pooled_row else math.inf)
    )
    reason = F.when(F.col("base_failed"), "base").when(
        worst["severity"] > threshold, worst["rule"]
    )
    return (
        salted_join(
            docs_with_stats, scales, [stratum_col], "left", spread_by=["doc_id"]
        )
        .withColumns({"kept": reason.isNull(), "rejected_by": reason})
        .drop(stratum_col, scale_col)
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `text_statistics` columns and flag null, very short or repetitive text as ``base_failed``."""
    statistics = text_statistics("text")
    num_words = F.col("n_words")
    num_repeats = F.col("n_repeat_words")
    return docs.withColumns({name: statistics[name] for name in STATISTICS}).withColumn(
        "base_failed",
        (num_words < MIN_WORDS) | (100 * num_repeats > MAX_REPEAT_PERCENT * num_words),
    )


def _most_severe_rule(rules: Mapping[str, Rule]) -> Column:
    """Return the ``rule`` with the highest ``severity``: its value divided by its baseline limit."""
    severities = [
        F.struct(
            (F.col(numerator) / F.greatest(denominator, F.lit(1)) / baseline).alias(
                "severity"
            ),
            F.lit(name).alias("rule"),
        )
        for name, (numerator, denominator, baseline) in rules.items()
    ]
    return F.array_max(F.array(*severities))


def _count_errors_by_scale(histogram: DataFrame, min_good_docs: float) -> DataFrame:
    """Count false rejections and false acceptances per scale and stratum, pooling small strata."""

    def sum_counts(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))")

    good_counts = histogram.groupBy("stratum").agg(sum_counts("good").alias("size"))
    indices = range(len(SCALES))
    return (
        histogram.join(good_counts, "stratum", "left")
        .groupBy(
            F.when(F.col("size") >= min_good_docs, F.col("stratum")).alias("stratum")
        )
        .agg(
            sum_counts("good").alias("n_good"),
            F.array(*[sum_counts(f"good AND passed <= {i}") for i in indices]).alias(
                "rejected"
            ),
            F.array(*[sum_counts(f"NOT good AND passed > {i}") for i in indices]).alias(
                "missed"
            ),
        )
    )


def _select_scale(error_counts: Mapping, max_risk: float, significance: float) -> dict:
    candidates = []
    for scale, false_rejects, false_accepts in zip(
        SCALES, error_counts["rejected"], error_counts["missed"]
    ):
        bound = clopper_pearson_upper_bound(
            false_rejects, error_counts["n_good"], significance
        )
        if bound > max_risk:
            break
        candidates.append(
            (
                false_rejects + false_accepts,
                abs(math.log(scale)),
                scale,
                false_rejects,
                bound,
            )
        )
    *_, scale, false_rejects, bound = min(candidates, default=(math.inf, 0, 0.0))
    return {
        **error_counts,
        "scale": scale,
        "false_rejections": false_rejects,
        "risk_bound": bound,
    }
