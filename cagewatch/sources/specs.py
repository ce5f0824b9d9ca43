"""Schemas and keys of the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.functions.amounts import MONEY_TYPE

FEED_GROUP = "feed"
LOOKUP_GROUPS = ("types", "customers", "settings")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout. Undeclared columns are never read.

    Among rows with the same ``key``, the one with the highest ``version`` values is current.
    Tables queried by streaming jobs are written in ``sorted_by`` order so scans can skip pages.
    ``dated_by`` is the date column used for partitioning, and ``searched_by`` is the column used
    for hash lookups. Each ``group`` of source tables can be configured with its own location.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    group: str | None = None
    sorted_by: str | None = None
    dated_by: str | None = None
    searched_by: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def newest_first(self) -> list[Column]:
        """The sort expressions that put each key's latest version first."""
        return [F.desc(name) for name in self.version]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )


# Fields of an extract line, in order. The remaining columns come from the partition path.
EXTRACT_FIELDS = {
    "transid": "bigint",
    "ptnid": "bigint",
    "dttypid": "bigint",
    "creditamt": MONEY_TYPE,
    "debitamt": MONEY_TYPE,
    "devid": "bigint",
    "compexpire": "timestamp_ntz",
    "paperrefnum": "string",
    "checknum": "string",
    "lastmoddate": "timestamp_ntz",
    "transdt": "timestamp_ntz",
    "transsource": "string",
}

TRANSACTIONS = TableSpec(
    "devtrans",
    {**EXTRACT_FIELDS, "src_property": "string", "load_date": "date"},
    key=("transid", "src_property"),
    version=("lastmoddate", "load_date"),
    group=FEED_GROUP,
)

LANDING = TableSpec(
    "devtrans_landing",
    {
        "line_id": "bigint",
        "src_property": "string",
        "load_date": "date",
        "raw_line": "string",
    },
    key=("line_id",),
)

TRANSACTION_TYPES = TableSpec(
    "devtranstype",
    {"dttypid": "bigint", "dttypname": "string", "lastmoddate": "timestamp_ntz"},
    key=("dttypid",),
    version=("lastmoddate",),
    group="types",
)

METRIC_TYPES = TableSpec(
    "metric_types", {"metric_name": "string", "dttypname": "string"}, group="types"
)

CUSTOMERS = TableSpec(
    "mdm_customer",
    {
        "customernumber": "bigint",
        "customername": "string",
        "merged_into": "bigint",
        "lastmoddate": "timestamp_ntz",
    },
    key=("customernumber",),
    version=("lastmoddate",),
    group="customers",
)

RULE_PARAMETERS = TableSpec(
    "rule_params",
    {
        "param_id": "bigint",
        "env_schema": "string",
        "ruleid": "string",
        "param_name": "string",
        "param_value": "string",
        "lastmoddate": "timestamp_ntz",
    },
    key=("env_schema", "ruleid", "param_name"),
    version=("lastmoddate", "param_id"),
    group="settings",
)

RUN_REQUESTS = TableSpec(
    "run_requests",
    {
        "request_id": "bigint",
        "jobrunid": "string",
        "env": "string",
        "env_schema": "string",
        "ruleid": "string",
        "process_date": "string",
        "run_test_mode": "string",
        "islookback": "string",
    },
    key=("request_id",),
)

STORED_CASES = TableSpec(
    "stored_cases",
    {
        "case_id": "bigint",
        "transmonitoringcasehashval": "string",
        "ruleid": "string",
        "ptnid": "bigint",
        "transsource": "string",
        "windowstartdate": "date",
        "windowenddate": "date",
        "windowtransactioncount": "bigint",
        "windowtransactionamount": MONEY_TYPE,
        "jobrunid": "bigint",
        "islookback": "string",
        "process_date": "date",
    },
    key=("case_id",),
)

STORED_CASE_DETAILS = TableSpec(
    "stored_case_details",
    {
        "case_id": "bigint",
        "src_property": "string",
        "transid": "bigint",
        "transdt": "timestamp_ntz",
        "qualifieddebitamt": MONEY_TYPE,
        "transattributeval": "string",
    },
    key=("transid", "src_property", "case_id"),
)

PATRON_REVIEWS = TableSpec(
    "patron_reviews",
    {
        "review_id": "bigint",
        "ptnid": "bigint",
        "review_date": "date",
        "outcome": "string",
    },
    key=("review_id",),
)
