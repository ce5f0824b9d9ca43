"""Tests for JSON payload serialization and parsing against Python's ``json`` module."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from cagewatch.functions.payload import (
    PayloadField,
    with_payload_fields,
    serialize_payload,
)
from cagewatch.plans.case_history import stored_payload_fields
from cagewatch.rule.cases import CASE_PAYLOAD
from tests.comparison import rows_of, sql_rows

# Synthetic malformed and edge-case payloads.
_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    '[{"CustomerNumber": 1}]',
    '{"CustomerNumber": 1',
    '{"CustomerNumber": 1,}',
    '{"CustomerNumber": 1} and more',
    '{"CustomerNumber": 1},{"CustomerNumber": 2}',
    '{"CustomerNumber": 1}]',
    "{'CustomerNumber': 1}",
    '{"CustomerNumber": 01}',
    '{"DebitAmt": NaN}',
    '{"PreviousValue": "a\tb"}',
    ' \n{ "DebitAmt" : 1.5E2 , "CustomerNumber" : -9223372036854775808 }\t',
    '{"CustomerNumber": 9223372036854775808, "DebitAmt": 9223372036854775808}',
    '{"CustomerNumber": 1.0, "TotalCustomerTransactions": 1e2, "DebitAmt": 7}',
    '{"CustomerNumber": "1", "DebitAmt": "1.5", "PreviousValue": 7, "Change_Attribute": true}',
    '{"LegalCustomerName": {"a": 1}, "TransactionType": ["a"], "DebitAmt": null}',
    '{"CustomerNumber": 1, "CustomerNumber": 2, "DebitAmt": 1, "DebitAmt": null}',
    '{"customernumber": 1, "other": {"CustomerNumber": 2, "a": 1, "a": 2}, "_end": 5}',
    '{"CustomerNumber": 3, "PreviousValue": {"a": 1, "a": 2}, "DebitAmt": 4}',
    '{"Customer\\u004eumber": 5, "LegalCustomerName": " \\"Zo\\u00eb\\" \\\\ \\ud83c\\udfb0"}',
    '{"TransactionDebitAmt": 0.1234567890123456789012345678901234567890123, "DebitAmt": 1e-400}',
    '{"TransactionDebitAmt": 999999999999.99, "DebitAmt": 1e400, "CustomerNumber": -0}',
    '{"LegalCustomerName":"Zo\\u00e","CustomerNumber":4}',
    '{"DebitAmt":[3x],"CustomerNumber":4}',
    '{"PreviousValue":{"b":{"a":1,"a":2},"c":9},"DebitAmt":1}',
    '{"PreviousValue":"x","PreviousValue":{"a":1,"a":2}}',
    '{"CustomerNumber": 1, "CustomerNumber": "2", "DebitAmt": "Infinity", "TransactionType": ""}',
    '{"LegalCustomerName": "' + 'a\\"' * 50_000 + '"}',
]


def _reference_parse_payload(text: str | None) -> tuple:
    """Parse a payload in Python and return ``is_parsed`` followed by the field values."""
    try:
        payload = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return (False, *[None] * len(CASE_PAYLOAD))
    return (
        True,
        *[
            _coerce_value(payload.get(field.key), field.data_type)
            for field in CASE_PAYLOAD
        ],
    )


def _coerce_value(value: object, data_type: str) -> object:
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    if data_type == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return value if type(value) is str else None


def _fuzz_payloads(count: int) -> list[str]:
    """Mutate payloads by randomly inserting, deleting or replacing characters or JSON fragments."""
    rng = Random(1)
    seed_payloads = [
        text
        for text in _PAYLOADS
        if _reference_parse_payload(text)[0] and 2 < len(text) < 200
    ]
    fragments = [
        *'{}[]":,\\ \n\x00-+.e0159xu/',
        "",
        "",
        "null",
        "true",
        '"DebitAmt":',
        ',"a":1',
    ]
    mutated_payloads = []
    for text in rng.choices(
        [text for text in seed_payloads if "ud83c" not in text], k=count
    ):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        mutated_payloads.append(text)
    return mutated_payloads


def test_stored_payload_fields_match_reference_parser(spark, sample_dir):
    stored_rows = sql_rows(
        "SELECT case_id, src_property, transid, transattributeval FROM stored_case_details",
        sample_dir,
    )
    expected = Counter(
        (*key, *_reference_parse_payload(text)) for *key, text in stored_rows
    )
    assert rows_of(stored_payload_fields(spark, sample_dir)) == expected


def test_payload_round_trip_preserves_values(spark):
    rows = [
        (' "Zoë" \\ \n\x00', 2**63 - 1, 12345678.9),
        ("007", None, 0.01),
        (None, 0, None),
    ]
    df = spark.createDataFrame(rows, "name string, number bigint, amount double")
    fields = [
        PayloadField(f"The_{column}", column, data_type)
        for column, data_type in df.dtypes
    ]
    serialized_df = df.select(serialize_payload(fields).alias("payload"))
    parsed_df = with_payload_fields(serialized_df, "payload", fields).drop(
        "payload", "is_parsed"
    )
    assert rows_of(parsed_df) == Counter(rows)
