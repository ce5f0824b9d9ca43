"""Tests for text statistics against a Python reference and for calibrated cutoff risk bounds."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from cagewatch.llm.binomial import clopper_pearson_upper_bound
from cagewatch.llm.quality import (
    Thresholds,
    calibrate,
    apply_quality_rules,
    with_statistics,
)
from cagewatch.llm.queries import quality_verdicts
from cagewatch.sources.tables import inline_table
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, words

LABEL_SCHEMA = "doc_id bigint, quality int"
BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _reference_statistics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    non_blank_lines = [
        line for line in (text or "").split("\n") if word_pattern.search(line)
    ]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def _make_text_with_symbols(rng: Random, n_symbols: int) -> str:
    """Generate 100 synthetic words followed by ``n_symbols`` hash signs."""
    return words(rng, 100) + "#" * n_symbols


@pytest.fixture(scope="module")
def thresholds(spark) -> Thresholds:
    """Calibrate on data where good prose has few symbols and good code has many.

    Two strata have too few labels to be calibrated separately.
    """
    rng = Random(1)
    groups = [
        ("prose", 1, 150, range(5)),
        ("prose", 0, 20, range(15, 40)),
        ("code", 1, 400, range(60)),
        ("code", 0, 600, range(25, 90)),
        ("art", 1, 150, range(70, 200)),
        ("rare", 1, 50, range(5)),
        (None, 1, 50, range(5)),
    ]
    rows = [
        (_make_text_with_symbols(rng, rng.choice(symbol_range)), lang, quality)
        for lang, quality, count, symbol_range in groups
        for _ in range(count)
    ]
    labels = [{"doc_id": doc_id, "quality": row[2]} for doc_id, row in enumerate(rows)]
    labels += [labels[0], {"doc_id": 1, "quality": 0}, {"doc_id": 2}, {"quality": 1}]
    docs = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return calibrate(
        documents(spark, docs + docs[:9]), inline_table(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 40), (39, 40), (400, 900)]
)
def test_binomial_cdf_at_upper_bound_equals_alpha(events, trials):
    rate = Fraction(
        clopper_pearson_upper_bound(events, trials, 0.0125)
    ).limit_denominator(10**7)
    hit = rate.numerator
    miss = rate.denominator - rate.numerator
    cdf_numerator = sum(
        math.comb(trials, k) * hit**k * miss ** (trials - k) for k in range(events + 1)
    )
    assert cdf_numerator / rate.denominator**trials == pytest.approx(0.0125, rel=1e-6)


def test_statistics_match_reference(spark):
    rng = Random(2)
    passage = words(rng, 5)
    texts = [text for _, text in edge_case_rows()]
    texts += [
        words(rng, 9),
        words(rng, 10),
        "a\n\n \n \na\na \na\r\n",
        "é\xa0<|> \x1c$",
    ]
    texts += [f"{passage} {words(rng, n_filler)}\n{passage}" for n_filler in (39, 40)]
    texts += ["".join(rng.choices("ab  \n", k=rng.randrange(90))) for _ in range(300)]
    actual = (
        with_statistics(documents(spark, enumerate(texts)))
        .select(*BASE_STAT_COLUMNS)
        .collect()
    )
    assert actual == list(map(_reference_statistics, texts))


def test_calibration_pools_small_strata_and_ignores_duplicates(thresholds):
    sizes = dict(thresholds.table.select("stratum", "n_good").collect())
    assert sizes == {"prose": 150, "code": 400, "art": 150, None: 100}


def test_cutoffs_respect_corrected_risk_bound(thresholds):
    by_stratum = {row.stratum: row for row in thresholds.table.collect()}
    code = by_stratum["code"]
    assert by_stratum["prose"].cutoffs["symbols_per_word"] == 0.1
    assert code.cutoffs["symbols_per_word"] > 0.57
    assert code.risk_bound == pytest.approx(
        clopper_pearson_upper_bound(code.false_rejections, 400, 0.05 / 5)
    )
    assert by_stratum["art"].scale == math.inf
    assert all(row.risk_bound <= 0.05 for row in by_stratum.values())


def test_cutoffs_are_applied_per_stratum(spark, thresholds):
    expected = {
        ("prose", 10): None,
        ("prose", 11): "symbols_per_word",
        ("code", 55): None,
        ("code", 85): "symbols_per_word",
        ("art", 500): None,
        ("unseen", 3): None,
        ("unseen", 30): "symbols_per_word",
        (None, 30): "symbols_per_word",
    }
    rows = [
        (n_symbols, _make_text_with_symbols(Random(3), n_symbols), lang)
        for lang, n_symbols in expected
    ]
    actual = apply_quality_rules(documents(spark, rows), thresholds).collect()
    assert {(row.lang, row.doc_id): row.rejected_by for row in actual} == expected
    assert all(row.kept == (row.rejected_by is None) for row in actual)


def test_insufficient_labels_fall_back_to_base_checks(spark, odd_docs):
    labels_df = inline_table(spark, [{"doc_id": 5, "quality": 1}], LABEL_SCHEMA)
    actual = (
        apply_quality_rules(odd_docs, calibrate(odd_docs, labels_df))
        .select("doc_id", "kept")
        .collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, doc_id not in (1, 2, 3, -7)) for doc_id, _ in edge_case_rows()
    )


def test_empty_input_returns_no_verdicts(spark):
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(
            empty_df, calibrate(empty_df, inline_table(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_dir, tmp_path, capsys):
    labels = read_sample_rows(sample_dir, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    inline_table(spark, labels[100:], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    verdicts_df = quality_verdicts(spark, str(tmp_path))
    verdicts_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    verdicts_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    confusion_matrix = Counter(
        (label["quality"], verdicts_by_id[label["doc_id"]].kept)
        for label in labels[:100]
        if not verdicts_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
