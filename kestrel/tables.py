"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_with_position(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table together with each row's stored position.

    Adds ``_src`` (the Parquet file the row sits in) and ``_row`` (its 0-based index inside that
    file). Both come from Spark's hidden ``_metadata`` column, so they describe the order in which
    rows are stored, whatever the file splits or partitioning.
    """
    return spark.read.parquet(table_path(base, name)).select(
        "*",
        "_metadata.file_path",
        "_metadata.row_index",
    ).withColumnRenamed("file_path", "_src").withColumnRenamed("row_index", "_row")


def stream_source(path: str) -> str:
    """``path`` as a glob that matches exactly it, for Spark's file stream source.

    The file source takes a plain path as the folder of its files and rejects a single file; a
    glob (the last character written as a one-letter class) works for a table stored as one
    file or as a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
