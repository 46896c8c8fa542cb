"""Parameters the jobs run with, and table access by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.columns import ALLOWED_REGIONS
from salesmart.plans.silver import silver_rows
from salesmart.sources.tables import read_table, sale_records

# The load time stamped on rows and the clock for freshness (UTC).
AS_OF = "2025-01-01 02:00:00+00:00"
AS_OF_UTC = dt.datetime(2025, 1, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
# The sale date the quality stage checks.
TARGET_DATE = "2024-06-15"
RUN_ID = "nightly-2025-01-01"

# SQL spellings of the same parameters, for reference queries.
AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 02:00:00+00'"
REGIONS_SQL = ", ".join(f"'{r}'" for r in ALLOWED_REGIONS)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sale_records(spark, sf_dir)


def silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows computed from all of sale_records (lazily, not stored)."""
    return silver_rows(sales(spark, sf_dir))


# DuckDB fragments shared by reference queries.

# The whole text as yyyy-MM-dd, else NULL.
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)
# The whole text as MM/dd/yyyy, else NULL.
US_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def iso_date_sql(c: str) -> str:
    return ISO_DATE_SQL.format(c=c)


def sale_date_sql(c: str) -> str:
    return f"coalesce({ISO_DATE_SQL.format(c=c)}, {US_DATE_SQL.format(c=c)})"


# a / q rounded half up at 2 places, as Spark rounds the decimal form of a double.
def unit_price_sql(a: str, q: str) -> str:
    x = f"({a} / {q})"
    return (
        f"CASE WHEN {q} IS NULL OR {q} = 0 THEN NULL WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END"
    )


def missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


# Silver rows of sale_records, as a CTE named silver.
SILVER_CTE = f"""silver AS (
  SELECT row_id, transaction_id, sale_date, customer_id, product_id, store_id, sale_amount, quantity,
         region, discount, source_file, ingested_at,
         sale_amount * quantity AS net_revenue,
         {unit_price_sql('sale_amount', 'quantity')} AS unit_price
  FROM (
    SELECT * EXCLUDE (sale_date, _d), _d AS sale_date,
           row_number() OVER (PARTITION BY transaction_id ORDER BY _d DESC NULLS LAST, row_id DESC) AS _rn
    FROM (
      SELECT *, {sale_date_sql('sale_date')} AS _d FROM sale_records
      WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND sale_amount IS NULL)
        AND sale_amount > 0 AND quantity >= 0
    )
  ) WHERE _rn = 1
)"""
