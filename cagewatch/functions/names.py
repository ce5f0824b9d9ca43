"""Utilities for naming temporary columns and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a name derived from ``base_name`` that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
