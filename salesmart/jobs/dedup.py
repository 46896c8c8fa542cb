"""Deduplication jobs over sale_records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.columns import parse_date
from salesmart.jobs.common import iso_date_sql, sales
from salesmart.operators import dedup


def dedup_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per transaction_id: latest ingested_at, then greatest row_id."""
    kept = dedup.dedup_latest(sales(spark, sf_dir), ["transaction_id"], "ingested_at", [("row_id", "desc")])
    return kept.select("transaction_id", "row_id")


LATEST_LOAD_PER_TRANSACTION_SQL = """SELECT transaction_id, row_id FROM (
  SELECT transaction_id, row_id,
         row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST, row_id DESC) AS rn
  FROM sale_records) WHERE rn = 1"""


def dedup_earliest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per transaction_id: undated first, then earliest sale date, then least row_id."""
    kept = dedup.dedup_earliest(
        sales(spark, sf_dir), ["transaction_id"], parse_date("sale_date", "yyyy-MM-dd"), [("row_id", "asc")]
    )
    return kept.select("transaction_id", "row_id")


EARLIEST_SALE_PER_TRANSACTION_SQL = f"""SELECT transaction_id, row_id FROM (
  SELECT transaction_id, row_id,
         row_number() OVER (PARTITION BY transaction_id
                            ORDER BY {iso_date_sql('sale_date')} ASC NULLS FIRST, row_id ASC) AS rn
  FROM sale_records) WHERE rn = 1"""


def dedup_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One whole row per transaction_id, whichever comes; shown by its key."""
    return dedup.dedup_any(sales(spark, sf_dir), ["transaction_id"]).select("transaction_id")


DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT transaction_id FROM sale_records"


def flag_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row with the size of its transaction_id group (NULL for a NULL id)."""
    return dedup.flag_duplicates(sales(spark, sf_dir), ["transaction_id"]).select("row_id", "transaction_id", "duplicate_count")


TRANSACTION_GROUP_SIZES_SQL = """SELECT row_id, transaction_id,
  CASE WHEN transaction_id IS NOT NULL THEN count(*) OVER (PARTITION BY transaction_id) END AS duplicate_count
FROM sale_records"""


def duplicate_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals, distinct keys, duplicated keys, surplus rows and their share for transaction_id."""
    return dedup.duplicate_summary(sales(spark, sf_dir), ["transaction_id"])


TRANSACTION_DUPLICATION_SQL = """WITH k AS (SELECT transaction_id, count(*) AS n FROM sale_records GROUP BY transaction_id),
t AS (
  SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records, count(*) AS unique_keys,
         count(*) FILTER (WHERE n > 1) AS duplicate_keys,
         CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_records
  FROM k
)
SELECT total_records, unique_keys, duplicate_keys, duplicate_records,
  CASE WHEN total_records > 0 THEN round(CAST(duplicate_records AS DOUBLE) / total_records * 100.0, 2) ELSE 0.0 END
    AS duplicate_percentage
FROM t"""


def dedup_customer_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (customer_id, sale_date text): the greatest row_id."""
    kept = dedup.dedup_customer_time(sales(spark, sf_dir), "customer_id", "sale_date", [("row_id", "desc")])
    return kept.select("customer_id", "sale_date", "row_id")


LAST_ROW_PER_CUSTOMER_DAY_SQL = """SELECT customer_id, sale_date, row_id FROM (
  SELECT customer_id, sale_date, row_id,
         row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY row_id DESC) AS rn
  FROM sale_records) WHERE rn = 1"""
