"""Ingest raw extract lines into a typed table and quarantine invalid lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession, functions as F

from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.sinks.parquet import ParquetTable, append_missing
from cagewatch.sinks.transactions import CURRENT_TRANSACTIONS
from cagewatch.sources.landing import LandingZone, parse_lines
from cagewatch.sources.specs import LANDING, TRANSACTIONS, TableSpec
from cagewatch.workspace import materialize

ACCEPTED_LINES = TableSpec(
    "accepted_lines",
    {"line_id": "bigint", **TRANSACTIONS.columns},
    key=LANDING.key,
    dated_by="load_date",
)

QUARANTINE = TableSpec(
    "quarantine",
    {**LANDING.columns, "reason": "string", "bad_value": "string"},
    key=LANDING.key,
    dated_by="load_date",
)

# Break version ties by the highest line_id; rows with a null line_id rank lowest.
LANDED_TRANSACTIONS = replace(
    CURRENT_TRANSACTIONS,
    name="landed_transactions",
    columns=ACCEPTED_LINES.columns,
    version=(*TRANSACTIONS.version, "line_id"),
)


class LineLoader:
    """Loads the accepted and quarantine tables under one folder, both partitioned by load date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.accepted = ParquetTable(spark, folder, ACCEPTED_LINES, by_day=True)
        self.quarantine = ParquetTable(spark, folder, QUARANTINE, by_day=True)

    def load(self, zone: LandingZone, load_dates: DateRange = ALL_DAYS) -> None:
        """Accept or quarantine each line in ``load_dates``, skipping lines already loaded."""
        parsed_df = materialize(parse_lines(zone.read(load_dates)))
        is_valid = F.col("reason").isNull()
        append_missing(self.accepted, parsed_df.filter(is_valid), load_dates)
        append_missing(self.quarantine, parsed_df.filter(~is_valid), load_dates)
