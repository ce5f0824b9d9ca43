"""Default dates and arguments for the named queries."""

from __future__ import annotations

from datetime import date

from cagewatch.functions.dates import DateRange
from cagewatch.jobs.daily import RunArguments
from cagewatch.rule.runs import Run
from cagewatch.sources.requests import PRODUCTION_SCHEMA

DEFAULT_RUN = Run(date(2024, 1, 31), job_run_id=9001)
DEFAULT_ARGUMENTS = RunArguments(
    "PROD",
    PRODUCTION_SCHEMA,
    str(DEFAULT_RUN.job_run_id),
    str(DEFAULT_RUN.process_date),
)
# A run old enough for late-arriving files to have landed since.
DEFAULT_PAST_RUN = Run(date(2024, 1, 24))
DEFAULT_LOOKBACK = DateRange(date(2023, 12, 12), date(2024, 2, 5))
