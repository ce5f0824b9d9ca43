"""Builders for small source tables used in tests. All patrons, names and amounts are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cagewatch.functions.amounts import MONEY_TYPE
from cagewatch.operators.skew import HOT_KEY_ROWS_SETTING
from cagewatch.plans.defaults import DEFAULT_ARGUMENTS
from cagewatch.sources.metrics import (
    CANCEL_CREDITS_REDEEMED,
    JACKPOTS_REDEEMED,
    TICKETS_ISSUED,
    TICKETS_REDEEMED,
)
from cagewatch.sources.specs import TRANSACTIONS, TableSpec

# Forces small inputs through the large-scale code paths: salted keys and shuffle joins.
LARGE_SCALE_CONFIG = {
    HOT_KEY_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# The last date that the default run reviews.
LAST_DAY = date(2024, 1, 30)

(
    TICKET_PAID,
    CREDIT_PAID,
    JACKPOT_PAID,
    IN_TWO_METRICS,
    TICKET_ISSUED,
    EXCHANGED,
    VOID,
) = range(1, 8)

_TYPES = {
    TICKET_PAID: ("Ticket Out", [TICKETS_REDEEMED]),
    CREDIT_PAID: ("Cancel Credit", [CANCEL_CREDITS_REDEEMED]),
    JACKPOT_PAID: ("Jackpot", [JACKPOTS_REDEEMED]),
    IN_TWO_METRICS: ("Hand Pay", [CANCEL_CREDITS_REDEEMED, JACKPOTS_REDEEMED]),
    TICKET_ISSUED: ("Ticket Printed", [TICKETS_ISSUED]),
    EXCHANGED: ("Ticket Exchange", [TICKETS_ISSUED, TICKETS_REDEEMED]),
    VOID: ("Void", []),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(14, 2),
}


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(days_back: int) -> date:
    """Return the date ``days_back`` days before `LAST_DAY`."""
    return LAST_DAY - timedelta(days_back)


def noon(days_back: int, **offset: float) -> datetime:
    """Return noon on the given `day`, plus an optional offset given as ``timedelta`` arguments."""
    return datetime.combine(day(days_back), time(12)) + timedelta(**offset)


def version(
    transid: int | None,
    ptnid: int | None = 1,
    days_back: int = 0,
    amount: str | None = "100",
    **columns: object,
) -> dict:
    """Build a feed row, by default a ticket paid at noon and delivered in the next day's file."""
    return {
        "transid": transid,
        "ptnid": ptnid,
        "dttypid": TICKET_PAID,
        "debitamt": amount and Decimal(amount),
        "lastmoddate": noon(days_back),
        "transdt": noon(days_back),
        "transsource": "CAGE",
        "src_property": "NORTH",
        "load_date": day(days_back - 1),
        **columns,
    }


def run_request(process_date: str | None = "2024-01-31", **columns: str | None) -> dict:
    """Build a run request from valid production defaults and the given overrides."""
    return {**asdict(DEFAULT_ARGUMENTS), "process_date": process_date, **columns}


def with_ids(id_column: str, rows: Iterable[dict]) -> list[dict]:
    """Return the rows with sequential IDs in ``id_column``, starting at 1."""
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, start=1)]


def write_rows(path: Path, spec: TableSpec, rows: Sequence[dict]) -> None:
    """Write the rows to a single Parquet file, filling missing columns with nulls."""
    extra_columns = {"remarks": "string"} if spec is TRANSACTIONS else {}
    columns = {**spec.columns, **extra_columns}
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def case_hash(prefix: str, *transids: int) -> str:
    """Compute the expected case hash without Spark."""
    return hashlib.sha256(
        (prefix + "".join(sorted(map(str, transids)))).encode()
    ).hexdigest()
