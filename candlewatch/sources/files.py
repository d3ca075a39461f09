"""File and directory utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {source} to {target}")


def to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters, so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def check_schema(spark: SparkSession, path: str, schema: str) -> None:
    """Raise ``SchemaError`` unless the Parquet table has every declared column with its declared type.

    Without this check a missing column would be read as nulls. Timestamps without a time zone are
    accepted as UTC. Extra columns are ignored, and a directory with no files yet passes the check.
    """
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    mismatches = []
    for field in StructType.fromDDL(schema):
        actual = actual_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual.replace("timestamp_ntz", "timestamp") != expected:
            mismatches.append(f"{field.name} should be {expected} but is {actual}")
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


def read_small_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Return the contents of a single file, raising ``ValueError`` if it exceeds ``max_bytes``."""
    df = spark.read.format("binaryFile").load(path)
    sizes = df.select("length").take(2)
    if len(sizes) != 1 or sizes[0].length > max_bytes:
        raise ValueError(f"{path} must be one file of 1 to {max_bytes} bytes")
    return bytes(df.first().content)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
