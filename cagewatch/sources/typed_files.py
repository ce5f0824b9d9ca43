"""Schema enforcement for Parquet reads.

Spark reads a missing column as nulls, so schema drift in an extract could be mistaken for a day with
little activity. Each file's schema is therefore validated first, using its footer. Files missing a
declared column are rejected, and columns with mismatched types are cast. Column name case, column
order and extra columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cagewatch.folders import is_file, get_java_class, literal_path, resolve_hadoop_path
from cagewatch.sources.specs import TableSpec

_FOOTER_BATCH_SIZE = 32

# Spark column types, cached by Parquet schema.
_schema_cache: dict[str, dict[str, str]] = {}


class MissingColumns(ValueError):
    """Raised before any rows are read when a source is missing declared columns."""


@dataclass(frozen=True)
class FileLayout:
    """Files under ``base`` that share the same ``stored`` column types and partition columns."""

    spark: SparkSession
    base: str
    paths: Sequence[str]
    stored: dict[str, str]
    partitions: tuple[str, ...]

    def missing(self, spec: TableSpec) -> list[str]:
        """Return the declared columns absent from both the file schema and the partition columns."""
        return [
            name
            for name in spec.columns
            if name not in {*self.stored, *self.partitions}
        ]

    def retyped(self, spec: TableSpec) -> list[str]:
        """Return the columns whose stored type differs from the declared type."""
        return [
            name
            for name, dtype in self._types(spec).items()
            if dtype != spec.columns[name]
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the files with the declared schema."""
        if missing_columns := self.missing(spec):
            raise MissingColumns(
                f"{self.paths[0]} has no column {', '.join(missing_columns)}"
            )
        reader = self.spark.read.schema(TableSpec(spec.name, self._types(spec)).schema)
        if self.partitions:
            reader = reader.option("basePath", self.base)
        df = reader.parquet(*map(literal_path, self.paths))
        if not self.partitions and not self.retyped(spec):
            return df
        return cast_strictly(df, spec, F.col("_metadata.file_path"))

    def _types(self, spec: TableSpec) -> dict[str, str]:
        return {
            name: dtype if name in self.partitions else self.stored.get(name, dtype)
            for name, dtype in spec.columns.items()
        }


def read_with_schema(
    spark: SparkSession, base: str, spec: TableSpec, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the table at ``base``, or only the given ``paths`` under it, with the declared schema."""
    dfs = [layout.read(spec) for layout in find_layouts(spark, base, paths)]
    return reduce(DataFrame.union, dfs or [spark.read.schema(spec.schema).parquet()])


def find_layouts(
    spark: SparkSession, base: str, paths: Sequence[str] | None = None
) -> list[FileLayout]:
    """Recursively list the files in ``base``, or in ``paths`` under it, and group them by layout."""
    paths = [base] if paths is None else paths
    if not paths or is_file(spark, base):
        files = paths
    else:
        listing_reader = spark.read.schema("any int").option(
            "recursiveFileLookup", True
        )
        files = sorted(
            map(unquote, listing_reader.parquet(*map(literal_path, paths)).inputFiles())
        )

    files_by_layout = defaultdict(list)
    for file, metadata in zip(files, _read_file_metadata(spark, base, files)):
        files_by_layout[metadata].append(file)
    layouts = []
    for (schema, partition_keys), layout_files in files_by_layout.items():
        if schema not in _schema_cache:
            dtypes = spark.read.parquet(literal_path(layout_files[0])).dtypes
            _schema_cache[schema] = {name.lower(): dtype for name, dtype in dtypes}
        # Let Spark discover the files of a uniform table, which avoids a separate check per file.
        read_paths = (
            paths if len(files_by_layout) == 1 and all(partition_keys) else layout_files
        )
        partitions = tuple(filter(None, partition_keys))
        layouts.append(
            FileLayout(spark, base, read_paths, _schema_cache[schema], partitions)
        )
    return layouts


def cast_strictly(df: DataFrame, spec: TableSpec, source_name: Column) -> DataFrame:
    """Select and cast the declared columns. An invalid cast fails the job and reports the value."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing_columns := [name for name in spec.columns if name not in actual_types]:
        raise MissingColumns(f"{spec.name} has no column {', '.join(missing_columns)}")

    def cast_column(name: str, dtype: str) -> Column:
        value = F.col(name)
        if actual_types[name] == dtype:
            return value
        error_message = F.format_string(
            f"%s: {name} '%s' is no {dtype}", source_name, value.cast("string")
        )
        return F.coalesce(
            value.try_cast(dtype),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    return df.select(
        *[cast_column(name, dtype).alias(name) for name, dtype in spec.columns.items()]
    )


def _read_file_metadata(
    spark: SparkSession, base: str, files: Sequence[str]
) -> list[tuple[str, tuple[str, ...]]]:
    """Return each file's Parquet schema and partition keys.

    There is one key per folder between ``base`` and the file, with "" for non-partition folders.
    """
    path_class = get_java_class(spark, "org.apache.hadoop.fs.Path")
    read_footer = get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    converter_class = get_java_class(
        spark, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    schema_only = converter_class.SKIP_ROW_GROUPS
    file_system, base_path = resolve_hadoop_path(spark, base)
    base_depth = file_system.makeQualified(base_path).depth()

    def read_metadata(file: str) -> tuple[str, tuple[str, ...]]:
        path = path_class(file)
        schema = (
            read_footer(hadoop_conf, path, schema_only)
            .getFileMetaData()
            .getSchema()
            .toString()
        )
        segments = file.split("/")
        folders = segments[len(segments) - (path.depth() - base_depth) : -1]
        return schema, tuple(name.rpartition("=")[0].lower() for name in folders)

    if len(files) <= _FOOTER_BATCH_SIZE:
        return list(map(read_metadata, files))
    with ThreadPoolExecutor(_FOOTER_BATCH_SIZE) as pool:
        return list(pool.map(read_metadata, files))
