"""DuckDB SQL reference implementations of the queries, for tests and auditors.

Each statement is stored in ``sql/NAME.sql`` next to the query's code and reads the source tables
by name. A ``${other}`` placeholder expands to the contents of ``other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: "\n" + load_sql(match[1]), template)
