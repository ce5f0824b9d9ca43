"""Tests for run date windows and for batching runs into shared passes over the feed."""

from __future__ import annotations

from datetime import date

import pytest

from cagewatch.functions.dates import DateRange
from cagewatch.rule.runs import RUNS_PER_PASS, Run, RunSet
from tests.builders import day, version


def test_run_has_13_day_review_window_and_14_day_load_window():
    run = Run(date(2023, 6, 20))
    assert run.review_window == DateRange(date(2023, 6, 7), date(2023, 6, 19))
    assert run.recent_ends == DateRange(date(2023, 6, 13), date(2023, 6, 19))
    assert run.load_window == DateRange(date(2023, 6, 7), date(2023, 6, 20))


def test_load_window_is_clamped_to_min_date():
    assert Run(date(1, 1, 3)).load_window == DateRange(date.min, date(1, 1, 3))


def test_runs_are_batched_into_passes_in_order():
    runs = [Run(day(days_back)) for days_back in range(RUNS_PER_PASS * 2 + 1)]
    passes = list(RunSet.passes(runs))
    assert [len(run_set) for run_set in passes] == [RUNS_PER_PASS, RUNS_PER_PASS, 1]
    assert [run for run_set in passes for run in run_set] == runs
    with pytest.raises(ValueError, match="Expected 1 to"):
        RunSet(runs)
