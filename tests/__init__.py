"""Tests for the library. Sample tables are read from the folder set in TEST_DATA_DIR."""

from __future__ import annotations

import pytest

pytest.register_assert_rewrite("tests.comparison")
