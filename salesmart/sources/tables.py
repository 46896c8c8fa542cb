"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``; filters and column choice reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales already loaded into bronze, one row per loaded line."""
    return read_table(spark, folder, "sale_records")


def sale_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The correction feed: full new images of transactions."""
    return read_table(spark, folder, "sale_updates")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files not yet loaded, one row per line: file_path, line_no, line."""
    return read_table(spark, folder, "raw_lines")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of the landing area: path, size_bytes, modified_at, etag."""
    return read_table(spark, folder, "landed_files")
