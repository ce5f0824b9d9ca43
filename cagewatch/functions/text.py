"""Strict parsing and normalisation of source text."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F

from cagewatch.functions.amounts import MONEY_TYPE

UNSIGNED_AMOUNT_PATTERN = r"[0-9]{1,12}(\.[0-9]{1,2})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Regex for the only accepted format of each declared type.
TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    MONEY_TYPE: "-?" + UNSIGNED_AMOUNT_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_strict(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse ``text`` as ``data_type``, returning null if the format or the value is invalid.

    A plain cast would round, trim and accept exponents, letting malformed values through.
    """
    if data_type == "string":
        return F.when(text != "", text)
    anchored_pattern = rf"\A(?:{pattern or TYPE_PATTERNS[data_type]})\z"
    return F.when(text.rlike(anchored_pattern), text.try_cast(data_type))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def ticket_ref(ticket_number: Column | str) -> Column:
    """Normalise a ticket or slip number for matching: trim it and uppercase ASCII letters."""
    trimmed = F.trim(ticket_number)
    uppercased = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(trimmed.rlike("[a-z]"), uppercased).when(trimmed != "", trimmed)
