"""Jobs that bring stored tables up to date instead of building them anew, and the versions silver went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import utc_date
from salesmart.jobs.common import AS_OF, RUN_ID, SILVER_CTE, sale_date_sql, sales, table
from salesmart.plans import gold, nightly, withdraw
from salesmart.plans import silver as plan
from salesmart.session import job_lakehouse, stage

# Valid sales with their parsed date and UTC load day, as a CTE named v.
_VALID_SQL = f"""v AS (
  SELECT row_id, transaction_id, {sale_date_sql('sale_date')} AS sale_date, sale_amount, quantity,
    CAST(timezone('UTC', ingested_at) AS DATE) AS day
  FROM sale_records
  WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND sale_amount IS NULL) AND sale_amount > 0 AND quantity >= 0)"""


def silver_incremental_by_load_date(spark: SparkSession, sf_dir: str, load_date: str | None = None) -> DataFrame:
    """Silver rows of the sale dates that one night's bronze rows touch, after only those dates were rewritten.

    ``load_date`` is a UTC day, by default the newest one.
    """
    lake = job_lakehouse(spark, "silver_incremental_by_load_date", sf_dir)
    loaded = sales(spark, sf_dir).withColumn("_day", utc_date("ingested_at"))
    night = F.lit(load_date or loaded.agg(F.max("_day")).first()[0]).cast("date")
    plan.build_silver(loaded.where(F.col("_day") < night).drop("_day"), lake)
    dates = plan.add_bronze_rows(lake, loaded.where(F.col("_day") == night).drop("_day"))
    return plan.in_dates(plan.read_silver(lake), dates).select("transaction_id", "row_id", "sale_date", "sale_amount", "quantity", "net_revenue")


TOUCHED_SILVER_SQL = f"""WITH {_VALID_SQL}, n AS (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) AS night FROM sale_records),
old AS (SELECT v.* FROM v, n WHERE day < night
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sale_date DESC NULLS LAST, row_id DESC) = 1),
now AS (SELECT v.* FROM v, n WHERE day <= night
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sale_date DESC NULLS LAST, row_id DESC) = 1),
t AS (SELECT DISTINCT s.sale_date FROM (FROM old UNION ALL FROM now) s
  JOIN (SELECT DISTINCT transaction_id FROM v, n WHERE day = night) a ON s.transaction_id IS NOT DISTINCT FROM a.transaction_id)
SELECT transaction_id, row_id, now.sale_date, sale_amount, quantity, sale_amount * quantity AS net_revenue
FROM now JOIN t ON now.sale_date IS NOT DISTINCT FROM t.sale_date"""


def silver_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of a transaction that silver has shown, with the days on which it was current."""
    return plan.version_history(sales(spark, sf_dir))


# Silver of each transaction is worked out afresh for each day on which it was loaded.
SILVER_VERSIONS_SQL = f"""WITH {_VALID_SQL}, s AS (
  SELECT v.*, d.day AS shown FROM v JOIN (SELECT DISTINCT transaction_id, day FROM v) d
    ON v.transaction_id IS NOT DISTINCT FROM d.transaction_id AND v.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY v.transaction_id, d.day ORDER BY sale_date DESC NULLS LAST, row_id DESC) = 1),
f AS (SELECT row_id, transaction_id, sale_date, sale_amount, quantity, min(shown) AS valid_from FROM s GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY valid_from) AS valid_to FROM f"""


def gold_refresh_after_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sale day, the revenue of corrected transactions before and after the correction feed is applied.

    The feed is merged into stored silver, and gold is brought up to date for the days that this touched.
    """
    lake = job_lakehouse(spark, "gold_refresh_after_corrections", sf_dir)
    updates = table(spark, sf_dir, "sale_updates")
    ids = updates.select("transaction_id").distinct()
    plan.build_silver(sales(spark, sf_dir), lake)
    gold.refresh_gold(lake, everything=True)
    before = stage(plan.read_silver(lake).join(ids, "transaction_id", "left_semi").select("sale_date", "sale_amount"), "before-corrections")
    plan.merge_updates(lake, updates, before_write=lambda days: gold.note_stale_days(lake, days))
    gold.refresh_gold(lake)
    after = plan.read_silver(lake).join(ids, "transaction_id", "left_semi").select("sale_date", "sale_amount")
    rows = before.withColumn("_after", F.lit(False)).union(after.withColumn("_after", F.lit(True)))
    amount = F.coalesce("sale_amount", F.lit(0.0))
    return rows.groupBy("sale_date").agg(
        F.count_if(~F.col("_after")).alias("transactions_before"),
        F.count_if("_after").alias("transactions_after"),
        F.sum(F.when(~F.col("_after"), amount).otherwise(0.0)).alias("revenue_before"),
        F.sum(F.when(F.col("_after"), amount).otherwise(0.0)).alias("revenue_after"),
    )


RESTATED_REVENUE_SQL = f"""WITH {_VALID_SQL}, u AS (
  SELECT transaction_id, {sale_date_sql('sale_date')} AS sale_date, sale_amount FROM sale_updates WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1),
b AS (SELECT transaction_id, sale_date, sale_amount FROM v WHERE transaction_id IN (SELECT transaction_id FROM u)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sale_date DESC NULLS LAST, row_id DESC) = 1)
SELECT sale_date, sum(b) AS transactions_before, sum(a) AS transactions_after, sum(rb) AS revenue_before, sum(ra) AS revenue_after
FROM (SELECT sale_date, 1 AS b, 0 AS a, coalesce(sale_amount, 0) AS rb, 0.0::DOUBLE AS ra FROM b
  UNION ALL SELECT sale_date, 0, 1, 0, coalesce(sale_amount, 0) FROM u) GROUP BY sale_date"""


def nightly_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole silver table after the newly landed files were added to the sales loaded so far."""
    lake = job_lakehouse(spark, "nightly_incremental_run", sf_dir)
    nightly.start_from(sales(spark, sf_dir), lake)
    run = nightly.add_new_files(spark, table(spark, sf_dir, "raw_lines"), lake, RUN_ID, table(spark, sf_dir, "products"), AS_OF)
    failed = [r["stage"] for r in run.where("status <> 'SUCCESS'").collect()]
    if failed:
        raise RuntimeError(f"the nightly run stopped at {failed[0]}")
    return plan.read_silver(lake).select(
        "transaction_id", "sale_date", "customer_id", "product_id", "store_id", "sale_amount", "quantity", "region", "discount", "source_file", "net_revenue"
    )


# The files that are taken back: those landed in June 2024.
BAD_FILES = "/2024/06/"


def withdraw_bad_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per silver row that came from the bad files, the version that silver shows once the files are taken back."""
    lake = job_lakehouse(spark, "withdraw_bad_load", sf_dir)
    loaded = sales(spark, sf_dir)
    withdraw.store_by_load_month(loaded, lake)
    plan.build_silver(loaded, lake)
    gold.refresh_gold(lake, everything=True)
    return withdraw.withdraw_files(lake, loaded.select(F.col("source_file").alias("file_path")).where(F.col("file_path").contains(BAD_FILES)))


WITHDRAWN_ROWS_SQL = f"""WITH kept AS (SELECT * FROM sale_records WHERE NOT contains(source_file, '{BAD_FILES}')),
later AS (WITH sale_records AS (SELECT * FROM kept), {SILVER_CTE} SELECT *, 1 AS here FROM silver),
{SILVER_CTE}
SELECT s.transaction_id, s.row_id AS withdrawn_row_id, CASE WHEN l.here = 1 THEN 'restored' ELSE 'removed' END AS outcome,
  l.row_id, l.sale_date, l.sale_amount
FROM silver s LEFT JOIN later l ON s.transaction_id IS NOT DISTINCT FROM l.transaction_id WHERE contains(s.source_file, '{BAD_FILES}')"""
