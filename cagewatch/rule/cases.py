"""The case model: four tables joined on case id, and transforms that populate them from alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cagewatch.functions.amounts import MONEY_TYPE
from cagewatch.functions.payload import PayloadField, serialize_payload
from cagewatch.operators.key_filter import filter_possible_matches
from cagewatch.operators.ranking import first_per_key
from cagewatch.rule.alerts import CASE_HASH, Alerts
from cagewatch.rule.runs import RUN, RunSet
from cagewatch.rule.windows import AMOUNT, COUNT, END, START, WINDOW_TYPES
from cagewatch.sources.specs import STORED_CASE_DETAILS, TableSpec

SOURCE_NAME = "ALL PROPERTIES"

# Payload keys read by the investigators' tool, with their source columns and types.
CASE_PAYLOAD = (
    PayloadField("CustomerNumber", "ptnid", "bigint"),
    PayloadField("LegalCustomerName", "customername", "string"),
    PayloadField("TransactionType", "transtypname", "string"),
    PayloadField("TransactionDebitAmt", "qualifieddebitamt", "double"),
    PayloadField("DebitAmt", AMOUNT, "double"),
    PayloadField("TotalCustomerTransactions", COUNT, "bigint"),
    PayloadField("PreviousValue", "paperrefnum", "string"),
    PayloadField("Change_Attribute", "checknum", "string"),
)

# Case attribute names mapped to their source columns.
CASE_ATTRIBUTES = {
    "WindowStartDate": START,
    "WindowEndDate": END,
    "WindowTransactionCount": COUNT,
    "WindowTransactionAmount": AMOUNT,
}

CASES = TableSpec(
    "dim_case",
    {
        "case_id": "bigint",
        CASE_HASH: "string",
        "ruleid": "string",
        "ptnid": "bigint",
        "customername": "string",
        "transsource": "string",
        **WINDOW_TYPES,
        "jobrunid": "bigint",
        "islookback": "string",
        "process_date": "date",
    },
    key=(CASE_HASH,),
    dated_by="process_date",
    searched_by=CASE_HASH,
)

# Foreign keys and process date that link a child table row to its case.
_CASE_REFERENCE_COLUMNS = {
    "case_id": "bigint",
    CASE_HASH: "string",
    "process_date": "date",
}

ATTRIBUTES = TableSpec(
    "dim_case_attribute",
    {
        **_CASE_REFERENCE_COLUMNS,
        "attribute_name": "string",
        "attribute_value": "string",
    },
    key=(CASE_HASH, "attribute_name"),
    dated_by="process_date",
)

CREATIONS = TableSpec(
    "fact_case_creation",
    {
        "case_id": "bigint",
        CASE_HASH: "string",
        "ruleid": "string",
        "ptnid": "bigint",
        "jobrunid": "bigint",
        "islookback": "string",
        "srcname": "string",
        "process_date": "date",
        "review_start": "date",
        "review_end": "date",
        "detail_rows": "bigint",
        "first_transdt": "timestamp_ntz",
        "last_transdt": "timestamp_ntz",
        "property_names": "array<string>",
        "filed_by": "string",
    },
    key=(CASE_HASH,),
    dated_by="process_date",
    searched_by=CASE_HASH,
)

# An imported detail whose case is missing has a case id, but a null hash and process date.
DETAILS = TableSpec(
    "fact_case_detail",
    {**_CASE_REFERENCE_COLUMNS, **STORED_CASE_DETAILS.columns},
    key=("transid", "src_property", CASE_HASH),
    dated_by="process_date",
)

# Alert rows without a source have no hash and so no case; they are retained for manual review.
UNHASHED_ALERTS = TableSpec(
    "unhashed_alert",
    {
        "ruleid": "string",
        "process_date": "date",
        "jobrunid": "bigint",
        "ptnid": "bigint",
        "src_property": "string",
        "transid": "bigint",
        "transdt": "timestamp_ntz",
        "qualifieddebitamt": MONEY_TYPE,
    },
    key=("transid", "src_property", "process_date", "ruleid"),
    dated_by="process_date",
)

# Archived details with no matching case during migration.
ORPHANED_DETAILS = TableSpec(
    "orphaned_detail", STORED_CASE_DETAILS.columns, STORED_CASE_DETAILS.key
)

# Tombstones for purged cases: only the hash is retained.
PURGED_HASHES = TableSpec(
    "purged_hash", {CASE_HASH: "string"}, key=(CASE_HASH,), searched_by=CASE_HASH
)

# New case ids are assigned above these reserved ids, which need not belong to a stored case.
RESERVED_IDS = TableSpec("reserved_case_id", {"case_id": "bigint"}, key=("case_id",))

_ID_BUCKETS = 1024


def add_run_metadata(df: DataFrame, runs: RunSet) -> DataFrame:
    """Add the job run id, lookback flag and dates of each row's run."""
    return df.withColumns(
        {
            "jobrunid": runs.column(lambda run: run.job_run_id).cast("long"),
            "islookback": runs.column(lambda run: "1" if run.is_lookback else "0"),
            "srcname": F.lit(SOURCE_NAME),
            "filed_by": runs.column(lambda run: run.filed_by),
            "process_date": runs.column(lambda run: run.process_date),
            "review_start": runs.column(lambda run: run.review_window.start),
            "review_end": runs.column(lambda run: run.review_window.end),
        }
    )


def deduplicate_cases(cases: DataFrame) -> DataFrame:
    """Drop cases with a null hash and deduplicate by hash, keeping the earliest run's row."""
    return first_per_key(cases.dropna(subset=CASE_HASH), [CASE_HASH], [RUN, "ptnid"])


def new_cases(detected_cases: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Return deduplicated cases not in ``known_hashes``, prefiltered to reduce the shuffle."""
    possible_matches = filter_possible_matches(
        known_hashes.select(CASE_HASH), detected_cases, [CASE_HASH]
    )
    return deduplicate_cases(detected_cases).join(
        possible_matches.distinct(), CASE_HASH, "left_anti"
    )


def assign_case_ids(cases: DataFrame, last_id: int) -> DataFrame:
    """Add a unique ``case_id`` above ``last_id``, deterministic for the same set of cases.

    Cases are bucketed by hash so that interleaved ids can be assigned in parallel.
    """
    bucket = F.pmod(F.xxhash64(CASE_HASH), _ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(CASE_HASH)).cast("long")
    )
    return cases.withColumn(
        "case_id", (row_number - 1) * _ID_BUCKETS + bucket + (last_id + 1)
    )


def attribute_rows(cases: DataFrame) -> DataFrame:
    """Unpivot each case's window attributes into name/value rows, dropping null values."""
    values = [
        F.col(column).cast("string").alias(name)
        for name, column in CASE_ATTRIBUTES.items()
    ]
    return (
        cases.select(*_CASE_REFERENCE_COLUMNS, *values)
        .unpivot(
            list(_CASE_REFERENCE_COLUMNS),
            list(CASE_ATTRIBUTES),
            "attribute_name",
            "attribute_value",
        )
        .dropna(subset="attribute_value")
    )


def detail_rows(alerts: Alerts, payload: Sequence[PayloadField]) -> DataFrame:
    """Return case transactions with their JSON payloads. Cases must have ids and run metadata."""
    transactions = alerts.transactions("case_id", "process_date")
    return transactions.withColumn("transattributeval", serialize_payload(payload))
