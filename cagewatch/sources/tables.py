"""Access to the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cagewatch.sources.specs import LOOKUP_GROUPS, TableSpec
from cagewatch.sources.typed_files import cast_strictly, read_with_schema

# Append a table group's name to get the Spark config key for that group's location.
LOCATION_SETTING_PREFIX = "spark.cagewatch.home."
# Marks a location as a catalog schema rather than a folder.
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Tables:
    """A folder that stores each table as ``NAME.parquet``: a single file or a partitioned directory.

    The feed, types, customers and settings groups can each override their location through ``homes``
    or a Spark config key under `LOCATION_SETTING_PREFIX`. A location is another folder or, except
    for the feed, ``catalog:SCHEMA``. ``lookup_schema`` sets one catalog schema for all three groups
    of lookup tables.
    """

    spark: SparkSession
    folder: str
    lookup_schema: str | None = None
    homes: Mapping[str, str] = field(default_factory=dict)

    def location(self, spec: TableSpec) -> str:
        """Return the path to the table's files."""
        return f"{self._home(spec)}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table with its declared schema, raising an error if a column is missing."""
        if table_name := self._catalog_name(spec):
            return cast_strictly(self.spark.table(table_name), spec, F.lit(table_name))
        return read_with_schema(self.spark, self.location(spec), spec)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a Parquet directory or a catalog table."""
        writer = spec.conform(df).write.mode("append")
        if table_name := self._catalog_name(spec):
            writer.saveAsTable(table_name)
        else:
            writer.parquet(self.location(spec))

    def _catalog_name(self, spec: TableSpec) -> str | None:
        location = self._home(spec)
        return (
            f"{location[len(CATALOG_PREFIX) :]}.{spec.name}"
            if location.startswith(CATALOG_PREFIX)
            else None
        )

    def _home(self, spec: TableSpec) -> str:
        if spec.group in self.homes:
            return self.homes[spec.group]
        if spec.group in LOOKUP_GROUPS and self.lookup_schema:
            return CATALOG_PREFIX + self.lookup_schema
        configured_location = spec.group and self.spark.conf.get(
            LOCATION_SETTING_PREFIX + spec.group, None
        )
        return configured_location or self.folder


def inline_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as job arguments, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
