"""Landing zone storage, parsing and schema validation for raw extract lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.dates import ALL_DAYS, DateRange
from cagewatch.functions.text import parse_strict
from cagewatch.sources.specs import LANDING, TRANSACTIONS, TableSpec

FIELD_SEPARATOR = r"\|"


@dataclass(frozen=True)
class LandingZone:
    """Numbered raw lines stored under ``folder/property=NAME/load_date=yyyy-MM-dd/``."""

    spark: SparkSession
    folder: str

    def deliver(self, lines_df: DataFrame) -> None:
        """Append lines, URL-encoding the partition value since property names can be any text."""
        (
            lines_df.withColumn("property", F.url_encode("src_property"))
            .hint("rebalance", "property", "load_date")
            .write.mode("append")
            .partitionBy("property", "load_date")
            .parquet(self.folder)
        )

    def read(self, load_window: DateRange = ALL_DAYS) -> DataFrame:
        """Read the raw lines for the given load dates."""
        lines_df = self.spark.read.schema(LANDING.schema).parquet(self.folder)
        return lines_df.filter(load_window.holds("load_date")).select(*LANDING.columns)


def parse_lines(lines_df: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Parse ``raw_line`` into typed columns, setting ``reason`` and ``bad_value`` if invalid.

    Each line contains, in order, the ``spec`` columns not already in ``lines_df``. Key and version
    columns are required. ``reason`` is "field_count" or the name of the first invalid field.
    """
    field_types = {
        name: dtype
        for name, dtype in spec.columns.items()
        if name not in lines_df.columns
    }
    parts = F.col("_parts")
    raw_values = {name: F.col(f"_{name}") for name in field_types}
    # Store each step's results in intermediate columns. Inlining the expressions would make the
    # generated code too large for the JVM to compile.
    parsed_df = (
        lines_df.withColumn("_parts", F.split("raw_line", FIELD_SEPARATOR, -1))
        .withColumns(
            {f"_{name}": F.trim(F.get(parts, i)) for i, name in enumerate(field_types)}
        )
        .withColumns(
            {
                name: parse_strict(raw_values[name], dtype)
                for name, dtype in field_types.items()
            }
        )
    )

    # Index of the first invalid field, or -1 if the field count is wrong.
    error_index = F.when(F.isnull("raw_line") | (F.size(parts) != len(field_types)), -1)
    for index, name in enumerate(field_types):
        is_required = name in spec.key + spec.version
        is_invalid = (
            F.isnull(name) if is_required else F.isnull(name) & (raw_values[name] != "")
        )
        error_index = error_index.when(is_invalid, index)
    return parsed_df.withColumn("_fault", error_index).select(
        *lines_df.columns,
        *field_types,
        F.get(F.lit(["field_count", *field_types]), F.col("_fault") + 1).alias(
            "reason"
        ),
        F.trim(F.get(parts, "_fault")).alias("bad_value"),
    )
