"""Taking back landed files that proved bad, from bronze through silver to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salesmart.functions.columns import utc_date
from salesmart.plans.gold import note_stale_days, refresh_gold
from salesmart.plans.ingest import BRONZE_LAYER, STORED_SCHEMA, bronze_as_sales, sales_as_bronze
from salesmart.plans.silver import read_silver, replace_transactions, silver_rows
from salesmart.session import Lakehouse, stage

# Bronze partitioned by the month of loading, so that taking a file back rewrites only the months that hold it.
MONTHLY_BRONZE = "sales_by_load_month"
_MONTH = "load_month"
_MONTHLY_SCHEMA = StructType([*STORED_SCHEMA.fields, StructField(_MONTH, DateType(), True)])


def store_by_load_month(sales: DataFrame, lake: Lakehouse) -> None:
    """Replace the monthly bronze table with these sale records; months are few, so each task writes its own files."""
    month = F.trunc(utc_date("ingestion_timestamp"), "month")
    lake.write(sales_as_bronze(sales).withColumn(_MONTH, month), BRONZE_LAYER, MONTHLY_BRONZE, "overwrite", [_MONTH], rebalance=False)


def read_by_load_month(lake: Lakehouse) -> DataFrame:
    return lake.read(BRONZE_LAYER, MONTHLY_BRONZE, _MONTHLY_SCHEMA)


def withdraw_files(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Remove the rows of ``files`` (``file_path``) from bronze, and bring silver and gold in line with what remains.

    Only transactions whose silver row came from these files are decided anew, from the bronze rows that they
    have left. Returns one row per such transaction: 'restored' with the row that took over, or 'removed'. What is left
    to do is read from the tables themselves, so a run that was stopped can be repeated, and a second run changes nothing.
    """
    files = stage(files.select("file_path").distinct(), "withdrawn-files")
    withdrawn = stage(
        read_silver(lake).join(files, F.col("source_file") == F.col("file_path"), "left_semi").select("transaction_id", F.col("row_id").alias("withdrawn_row_id")),
        "withdrawn-rows",
    )
    bronze = read_by_load_month(lake)
    months = [r[0] for r in bronze.join(files, "file_path", "left_semi").select(_MONTH).distinct().collect()]
    if months:
        kept = bronze.where(F.col(_MONTH).isin(months)).join(files, "file_path", "left_anti")
        lake.replace_partitions(kept.select(bronze.columns), BRONZE_LAYER, MONTHLY_BRONZE, _MONTH, months, rebalance=False)
    ids = withdrawn.select(F.col("transaction_id").alias("_id"))
    same = F.col("transaction_id").eqNullSafe(F.col("_id"))
    left = bronze_as_sales(read_by_load_month(lake)).join(ids, same, "left_semi")
    restored = stage(silver_rows(left).select(read_silver(lake).columns), "restored-rows")
    if not withdrawn.isEmpty():
        replace_transactions(lake, restored, null_is_id=True, before_write=lambda days: note_stale_days(lake, days), gone=withdrawn)
    refresh_gold(lake)
    now = restored.select(F.col("transaction_id").alias("_id"), "row_id", "sale_date", "sale_amount", F.lit("restored").alias("_outcome"))
    outcome = F.coalesce("_outcome", F.lit("removed")).alias("outcome")
    return withdrawn.join(now, same, "left").select("transaction_id", "withdrawn_row_id", outcome, "row_id", "sale_date", "sale_amount")
