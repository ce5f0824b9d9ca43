"""Serialize and parse the JSON payload shown to investigators for each case transaction."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON string and captures its content in group 1.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Prefix added to every JSON string to distinguish it from other value types after parsing.
_STRING_MARKER = "s"


class PayloadField(NamedTuple):
    """A payload field's JSON key, source alert column and data type."""

    key: str
    column: str
    data_type: str


def serialize_payload(fields: Sequence[PayloadField]) -> Column:
    """Serialize the given fields as a JSON object, omitting null values."""
    return F.to_json(
        F.struct(*[F.col(f.column).cast(f.data_type).alias(f.key) for f in fields])
    )


def with_payload_fields(
    df: DataFrame, payload: str, fields: Sequence[PayloadField]
) -> DataFrame:
    """Add ``is_parsed`` and one column per payload field, named after its lowercased key.

    ``is_parsed`` is true only if the payload is exactly one JSON object. A missing key or type
    mismatch yields null for that column only. For duplicate keys, the last value is used.
    """
    # Spark reads any valid value as a string and keeps the last value of a duplicate key, but it
    # loses the original JSON type, so mark the strings before parsing.
    marked = F.regexp_replace(payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    schema = ", ".join(f"`{_STRING_MARKER}{field.key}` string" for field in fields)
    parsed_df = df.withColumn(
        "_values", F.when(_is_single_json_object(payload), F.from_json(marked, schema))
    )
    values = F.col("_values")
    return parsed_df.select(
        *df.columns,
        values.isNotNull().alias("is_parsed"),
        *[
            _cast_json_value(values[_STRING_MARKER + f.key], f.data_type).alias(
                f.key.lower()
            )
            for f in fields
        ],
    )


def _is_single_json_object(column: str) -> Column:
    """Check for exactly one valid JSON object, skipping value conversion that could mask errors.

    Spark stops reading after the first JSON value. To detect trailing content, the input is wrapped
    in an array and followed by a sentinel object with a random key that stored data cannot predict.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit("["), column, F.lit(f',{{"{sentinel}":true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{sentinel}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return elements == F.expr(
        f"array(named_struct('{sentinel}', NULL), named_struct('{sentinel}', true))"
    )


def _cast_json_value(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(
            value.startswith(_STRING_MARKER),
            F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
        )
    # A number that overflows a double is returned as "Infinity", including the quotes.
    return F.btrim(value, F.lit('"')).try_cast(data_type)
