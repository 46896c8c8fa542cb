"""Silver and gold jobs: transform, funnel, corrections, rebuild, gold tables, nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import AS_OF, RUN_ID, SILVER_CTE, sales, table, unit_price_sql
from salesmart.jobs.ingest import CSV_ROWS_CTE
from salesmart.operators.compare import row_changes
from salesmart.plans import gold, nightly
from salesmart.plans import silver as plan
from salesmart.session import job_lakehouse, stage
from salesmart.sources.tables import raw_lines

# The sale date the nightly run validates.
NIGHTLY_TARGET_DATE = "2024-12-15"


def transform_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver from all of sale_records, stored partitioned by sale_date; returns the stored table."""
    lake = job_lakehouse(spark, "transform_bronze_to_silver", sf_dir)
    return plan.transform(spark, sales(spark, sf_dir), lake)


SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"


def transform_run_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read, after cleansing, after dedup, and duplicates removed, in one aggregate."""
    return plan.run_funnel(sales(spark, sf_dir))


SILVER_FUNNEL_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT count(*) AS n FROM sale_records
      WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND sale_amount IS NULL)
        AND sale_amount > 0 AND quantity >= 0)
SELECT (SELECT count(*) FROM sale_records) AS bronze_records, c.n AS cleansed_records,
  (SELECT count(*) FROM silver) AS deduped_records, c.n - (SELECT count(*) FROM silver) AS duplicates_removed
FROM c"""


_MERGED_COLUMNS = [
    "transaction_id", "row_id", "sale_date", "customer_id", "product_id", "store_id",
    "sale_amount", "quantity", "region", "discount", "net_revenue", "unit_price",
]


def merge_sale_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver after upserting the newest correction of each transaction."""
    lake = job_lakehouse(spark, "merge_sale_updates", sf_dir)
    plan.build_silver(sales(spark, sf_dir), lake)
    plan.merge_updates(lake, table(spark, sf_dir, "sale_updates"))
    return plan.read_silver(lake).select(*_MERGED_COLUMNS)


MERGED_SILVER_SQL = f"""WITH {SILVER_CTE},
u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS rn
    FROM sale_updates) WHERE rn = 1
)
SELECT transaction_id, row_id, sale_date, customer_id, product_id, store_id, sale_amount, quantity, region, discount,
  net_revenue, unit_price
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.transaction_id = s.transaction_id)
UNION ALL
SELECT transaction_id, CAST(NULL AS BIGINT), CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END, customer_id, product_id, store_id, sale_amount, quantity,
  region, discount, sale_amount * quantity, {unit_price_sql('sale_amount', 'quantity')}
FROM u"""


def rebuild_silver_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rebuilt from all of bronze as a full replacement; one row per transaction."""
    lake = job_lakehouse(spark, "rebuild_silver_full", sf_dir)
    return plan.transform(spark, sales(spark, sf_dir), lake).select("transaction_id", "sale_date")


SILVER_KEYS_SQL = f"WITH {SILVER_CTE} SELECT transaction_id, sale_date FROM silver"


def build_gold_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold summary tables written from silver rows; one report row per table.

    Silver is computed once and staged, so the gold tables share one
    deduplication instead of repeating it per table.
    """
    lake = job_lakehouse(spark, "build_gold_tables", sf_dir)
    built = stage(plan.silver_rows(sales(spark, sf_dir)), "gold-silver")
    return gold.build_gold(built, lake, weekly=False)


GOLD_REPORT_SQL = f"""WITH {SILVER_CTE}
SELECT 'daily_summary' AS table_name, count(*) AS row_count, sum(r) AS total_revenue
FROM (SELECT sale_date, sum(sale_amount) AS r FROM silver GROUP BY 1)
UNION ALL SELECT 'monthly_summary', count(*), sum(r)
FROM (SELECT year(sale_date), month(sale_date), sum(sale_amount) AS r FROM silver GROUP BY 1, 2)
UNION ALL SELECT 'product_summary', count(*), sum(r) FROM (SELECT product_id, sum(sale_amount) AS r FROM silver GROUP BY 1)
UNION ALL SELECT 'customer_summary', count(*), sum(r) FROM (SELECT customer_id, sum(sale_amount) AS r FROM silver GROUP BY 1)"""


def nightly_etl_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the landed CSV files, build silver from them, validate; one row per stage that ran."""
    lake = job_lakehouse(spark, "nightly_etl_run", sf_dir)
    return nightly.nightly_run(spark, raw_lines(spark, sf_dir), lake, RUN_ID, AS_OF, NIGHTLY_TARGET_DATE)


NIGHTLY_RUN_SQL = f"""WITH {CSV_ROWS_CTE},
kept AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) AS d
  FROM csv_rows
  WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND sale_amount IS NULL)
    AND sale_amount > 0 AND quantity >= 0
),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY d DESC NULLS LAST, file_path DESC,
      line_no DESC) AS rn FROM kept) WHERE rn = 1),
checked AS (SELECT count(*) AS n FROM s WHERE d = DATE '{NIGHTLY_TARGET_DATE}')
SELECT '{RUN_ID}' AS run_id, 'ingest' AS stage, 'SUCCESS' AS status, (SELECT count(*) FROM csv_rows) AS rows_out, 'SUCCESS' AS run_status
UNION ALL SELECT '{RUN_ID}', 'transform', 'SUCCESS', (SELECT count(*) FROM s), 'SUCCESS'
UNION ALL SELECT '{RUN_ID}', 'validate', 'SUCCESS',
  CASE WHEN (SELECT n FROM checked) > 0 THEN (SELECT n FROM checked) ELSE (SELECT count(*) FROM s) END, 'SUCCESS'"""


REJECTED_SALES = "rejected_sales"


def trace_bronze_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each bronze row reached silver and, if not, what kept it out; rejected rows are quarantined with their reason."""
    lake = job_lakehouse(spark, "trace_bronze_rows", sf_dir)
    bronze = sales(spark, sf_dir)
    built = plan.transform(spark, bronze, lake)
    lake.write(bronze.withColumn("reason", plan.rejection()).where("reason IS NOT NULL"), "quarantine", REJECTED_SALES)
    return plan.trace_rows(bronze, built)


BRONZE_OUTCOMES_SQL = f"""WITH {SILVER_CTE}
SELECT b.row_id, CASE WHEN b.row_id = s.row_id THEN 'silver'
  WHEN b.transaction_id IS NULL AND b.sale_date IS NULL AND b.sale_amount IS NULL THEN 'empty'
  WHEN b.sale_amount IS NULL OR NOT b.sale_amount > 0 THEN 'bad_amount'
  WHEN b.quantity IS NULL OR b.quantity < 0 THEN 'bad_quantity' ELSE 'superseded' END AS outcome, s.row_id AS silver_row_id
FROM sale_records b LEFT JOIN silver s ON b.transaction_id IS NOT DISTINCT FROM s.transaction_id"""


_COMPARED_COLUMNS = ["customer_id", "discount", "product_id", "quantity", "region", "sale_amount", "sale_date", "store_id"]


def compare_silver_builds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The transactions that the correction feed adds to silver or changes there, with the columns that differ."""
    before = stage(plan.silver_rows(sales(spark, sf_dir)), "silver-before")
    after = plan.merge_rows(before, table(spark, sf_dir, "sale_updates"))
    return row_changes(before, after, "transaction_id", _COMPARED_COLUMNS)


SILVER_CHANGES_SQL = f"""WITH old AS (WITH {SILVER_CTE} SELECT *, 1 AS here FROM silver), new AS (SELECT *, 1 AS here FROM ({MERGED_SILVER_SQL})),
c AS (SELECT coalesce(o.transaction_id, n.transaction_id) AS transaction_id,
  CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
  concat_ws(',', {", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED_COLUMNS)}) AS names
  FROM old o FULL JOIN new n ON o.transaction_id IS NOT DISTINCT FROM n.transaction_id)
SELECT transaction_id, change, CASE WHEN change = 'changed' THEN names END AS changed_columns FROM c WHERE change <> 'changed' OR names <> ''"""
