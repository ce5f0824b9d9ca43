"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cagewatch.workspace import scratch_table
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the public tokenizer files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder of the tokenizer files.", False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return `edge_case_rows` with extra columns whose names collide with operator columns."""
    return with_clashing_columns(scratch_table(documents(spark, edge_case_rows())))
