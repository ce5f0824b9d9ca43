"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cagewatch.session import build_session
from tests.builders import LARGE_SCALE_CONFIG, configured

# The tests run thousands of tiny stages, too short to benefit from the JVM's optimizing compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": " ".join(
            [f"-Dderby.system.home={base_dir}", *_FAST_STARTUP_JVM_OPTIONS]
        ),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    return str(samples / "sf0.01")


@pytest.fixture(params=["whole_keys", "split_keys"])
def any_key_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test with both the default and the large-scale configuration."""
    with configured(spark, LARGE_SCALE_CONFIG if request.param == "split_keys" else {}):
        yield
