"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str) -> JavaObject:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark readers treat the location as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if absent. The name holds all the data, which avoids partial writes."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return sorted entry names from one listing, or an empty list if there is no directory."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.isDirectory(path):
        return []
    statuses = file_system.listStatus(path)
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Fetching the array as one string takes a single Py4J call instead of several per entry.
    listing = get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = file_system.makeQualified(path).toString().rstrip("/")
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def get_size_in_bytes(spark: SparkSession, *locations: str) -> int:
    """Return the total size of the given files or directories in bytes."""
    resolved = (resolve_hadoop_path(spark, location) for location in locations)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved
    )
