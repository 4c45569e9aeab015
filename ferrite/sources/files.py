"""Batch readers.

Each returns a lazy DataFrame; nothing is read until an action runs, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a ``value`` column; lines end at a line feed alone."""
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_schema(spark: SparkSession, path: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """Headerless comma text with a declared schema.

    Values keep their leading and trailing spaces; an empty unquoted field is NULL.
    Sub-folders named ``key=value`` add partition columns when the schema names them.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
    )
    return reader.options(**options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Comma text with a header line and inferred column types.

    Inference costs an extra pass over the input, so declared schemas are the
    default elsewhere; this reader is for small, self-describing files.
    """
    return spark.read.options(header="true", inferSchema="true", **options).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines; with a schema no inference pass is made and bad lines give NULL fields."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_key_value(
    spark: SparkSession,
    path: str,
    key: str = "key",
    value: str = "value",
    key_type: str = "bigint",
    value_type: str = "string",
) -> DataFrame:
    """``key,value`` lines as a typed two-column frame; a blank value is NULL."""
    return read_csv_schema(spark, path, f"`{key}` {key_type}, `{value}` {value_type}")
