"""Quality-check jobs over sale_records and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import utc_date
from salesmart.jobs.common import AS_OF, AS_OF_SQL, REGIONS_SQL, RUN_ID, SILVER_CTE, TARGET_DATE, sales, silver, table
from salesmart.operators import quality
from salesmart.plans import validate as stage
from salesmart.plans.silver import build_silver, transform
from salesmart.session import job_lakehouse
from salesmart.session import stage as staged


def check_record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of sale_records against a minimum of 100 rows."""
    return quality.check_record_count(sales(spark, sf_dir), min_count=quality.DEFAULT_MIN_RECORDS)


RECORD_COUNT_CHECK_SQL = """SELECT 'record_count' AS check_name, count(*) AS actual_count, 0.0 AS variance,
  CASE WHEN count(*) < 100 THEN 'FAIL' ELSE 'PASS' END AS status
FROM sale_records"""


# The columns of sale_records with whether each is floating point.
SALE_RECORD_COLUMNS = [
    ("row_id", False),
    ("transaction_id", False),
    ("sale_date", False),
    ("customer_id", False),
    ("product_id", False),
    ("store_id", False),
    ("sale_amount", True),
    ("quantity", False),
    ("region", False),
    ("discount", True),
    ("source_file", False),
    ("ingested_at", False),
]


def check_null_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null share of every column of sale_records against 5%."""
    return quality.check_null_rate(sales(spark, sf_dir), None, quality.DEFAULT_NULL_THRESHOLD)


NULL_RATE_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'null_percentage' AS check_name, '{c}' AS column_name, n AS null_count,
  CASE WHEN t > 0 THEN n / t ELSE 0.0 END AS null_rate,
  CASE WHEN t = 0 THEN 'WARNING' WHEN n / t > 0.05 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if floating else ''}) AS n, count(*) AS t FROM sale_records)"""
    for c, floating in SALE_RECORD_COLUMNS
)


def check_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours from the newest ingested_at to the run clock, against 24 hours."""
    return quality.check_freshness(sales(spark, sf_dir), "ingested_at", AS_OF, quality.DEFAULT_MAX_AGE_HOURS)


FRESHNESS_CHECK_SQL = f"""SELECT 'data_freshness' AS check_name, latest,
  (epoch_us({AS_OF_SQL}) - epoch_us(latest)) / 3600000000.0 AS age_hours,
  CASE WHEN latest IS NULL THEN 'WARNING'
       WHEN (epoch_us({AS_OF_SQL}) - epoch_us(latest)) / 3600000000.0 > 24 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT max(ingested_at) AS latest FROM sale_records)"""


def check_range_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_amount values below 0.01 and above 100000."""
    return quality.check_range_rules(sales(spark, sf_dir), quality.DEFAULT_RANGE_RULES)


RANGE_RULE_CHECK_SQL = """SELECT 'business_rules' AS check_name, 'sale_amount' AS column_name, rule, violations,
  CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT 'min' AS rule, count(*) FILTER (WHERE sale_amount < 0.01) AS violations FROM sale_records
      UNION ALL
      SELECT 'max', count(*) FILTER (WHERE sale_amount > 100000) FROM sale_records)"""


def check_allowed_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-null regions outside North, South, East and West (exact text)."""
    return quality.check_allowed_values(sales(spark, sf_dir), quality.DEFAULT_ALLOWED_VALUES)


ALLOWED_REGION_CHECK_SQL = f"""SELECT 'business_rules' AS check_name, 'region' AS column_name, 'allowed_values' AS rule,
  violations, CASE WHEN violations > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN ({REGIONS_SQL})) AS violations FROM sale_records)"""


def check_product_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale rows whose product_id is not in the product dimension."""
    return quality.check_referential_integrity(sales(spark, sf_dir), table(spark, sf_dir, "products"), ["product_id"])


PRODUCT_ORPHAN_CHECK_SQL = """SELECT 'referential_integrity' AS check_name, n AS orphan_rows,
  CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT count(*) AS n FROM sale_records s
      WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id))"""


def check_customer_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sale rows whose customer_id is not in the customer dimension (exact text)."""
    return quality.check_referential_integrity(sales(spark, sf_dir), table(spark, sf_dir, "shoppers"), ["customer_id"])


CUSTOMER_ORPHAN_CHECK_SQL = """SELECT 'referential_integrity' AS check_name, n AS orphan_rows,
  CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT count(*) AS n FROM sale_records s
      WHERE NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id))"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count, rounded percentage and status of the five key columns of sale_records."""
    return quality.null_profile(sales(spark, sf_dir)).select("column_name", "null_count", "null_percentage", "status")


def _profile_sql(source: str) -> str:
    parts = []
    for c in quality.PROFILE_COLUMNS:
        missing = f"{c} IS NULL OR isnan({c})" if c == "sale_amount" else f"{c} IS NULL"
        parts.append(
            f"""SELECT '{c}' AS column_name, n AS null_count, round(n / t, 4) AS null_percentage,
  CASE WHEN t = 0 THEN 'SKIPPED' WHEN n / t > 0.05 THEN 'FAIL' ELSE 'PASS' END AS status, t AS records_checked
FROM (SELECT count(*) FILTER (WHERE {missing}) AS n, count(*) AS t FROM {source})"""
        )
    return "\nUNION ALL\n".join(parts)


KEY_COLUMN_PROFILE_SQL = f"SELECT column_name, null_count, null_percentage, status FROM ({_profile_sql('sale_records')})"


def scan_table_for_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows of the target sale date, read from the stored silver table."""
    lake = job_lakehouse(spark, "scan_table_for_date", sf_dir)
    stored = transform(spark, sales(spark, sf_dir), lake)
    return stored.where(F.col("sale_date") == F.lit(TARGET_DATE).cast("date")).select("transaction_id", "sale_date")


SILVER_ROWS_OF_DATE_SQL = f"""WITH {SILVER_CTE}
SELECT transaction_id, sale_date FROM silver WHERE sale_date = DATE '{TARGET_DATE}'"""


def validate_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null profile of the stored silver table for the target date, with the run verdict."""
    lake = job_lakehouse(spark, "validate_silver", sf_dir)
    build_silver(sales(spark, sf_dir), lake)
    return stage.validate_stored(lake, TARGET_DATE, fail_on_critical=False)


SILVER_DATE_PROFILE_SQL = f"""WITH {SILVER_CTE},
checked AS (
  SELECT * FROM silver
  WHERE sale_date = DATE '{TARGET_DATE}' OR NOT EXISTS (SELECT 1 FROM silver WHERE sale_date = DATE '{TARGET_DATE}')
),
p AS ({_profile_sql('checked')})
SELECT column_name, null_count, null_percentage, status,
  CASE WHEN (SELECT count(*) FROM p WHERE status = 'SKIPPED') > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS verdict,
  records_checked
FROM p"""


def run_quality_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pipeline's checks over silver, appended to the quality history with its run id."""
    lake = job_lakehouse(spark, "run_quality_suite", sf_dir)
    # The fused checks and the integrity join both read silver: stage it once.
    checked = staged(silver(spark, sf_dir), "suite-silver")
    return stage.record_run(stage.sales_report(checked, table(spark, sf_dir, "products"), AS_OF), lake, RUN_ID)


def _silver_null_checks() -> str:
    columns = [
        ("row_id", False), ("transaction_id", False), ("sale_date", False), ("customer_id", False),
        ("product_id", False), ("store_id", False), ("sale_amount", True), ("quantity", False),
        ("region", False), ("discount", True), ("source_file", False), ("ingested_at", False),
        ("net_revenue", True), ("unit_price", True),
    ]
    return " OR ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if f else ''}) > 0.05 * count(*)" for c, f in columns
    )


QUALITY_SUITE_SQL = f"""WITH {SILVER_CTE},
c AS (
  SELECT 'record_count' AS check_name, CASE WHEN count(*) < 100 THEN 'FAIL' ELSE 'PASS' END AS status, true AS critical FROM silver
  UNION ALL
  SELECT 'null_percentage', CASE WHEN count(*) = 0 THEN 'WARNING' WHEN {_silver_null_checks()} THEN 'FAIL' ELSE 'PASS' END, true FROM silver
  UNION ALL
  SELECT 'data_freshness', CASE WHEN max(ingested_at) IS NULL THEN 'WARNING'
    WHEN (epoch_us({AS_OF_SQL}) - epoch_us(max(ingested_at))) / 3600000000.0 > 24 THEN 'FAIL' ELSE 'PASS' END, true FROM silver
  UNION ALL
  SELECT 'business_rules', CASE WHEN count(*) FILTER (WHERE sale_amount < 0.01 OR sale_amount > 100000
    OR (region IS NOT NULL AND region NOT IN ({REGIONS_SQL}))) > 0 THEN 'FAIL' ELSE 'PASS' END, false FROM silver
  UNION ALL
  SELECT 'referential_integrity', CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END, false
  FROM silver s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
)
SELECT '{RUN_ID}' AS run_id, check_name, status, critical,
  CASE WHEN (SELECT count(*) FROM c WHERE critical AND status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END AS overall_status,
  (SELECT count(*) FROM c WHERE status = 'PASS') AS passed,
  (SELECT count(*) FROM c WHERE status = 'FAIL') AS failed,
  (SELECT count(*) FROM c WHERE status = 'WARNING') AS warnings,
  (SELECT count(*) FROM c WHERE status = 'ERROR') AS errors
FROM c"""


def load_volume_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each UTC load day's row count against the median of the same weekday in the eight weeks before."""
    days = sales(spark, sf_dir).groupBy(utc_date("ingested_at").alias("load_date")).agg(F.count("*").alias("actual_count"))
    return quality.daily_volume_check(days)


LOAD_VOLUME_SQL = """WITH n AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, count(*) AS n FROM sale_records GROUP BY 1
), c AS (
  SELECT CAST(d AS DATE) AS load_date, coalesce(n, 0) AS actual_count
  FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS d FROM n) LEFT JOIN n ON load_date = d
), h AS (
  SELECT c.load_date, c.actual_count, list(p.actual_count) AS past
  FROM c LEFT JOIN c p ON p.load_date < c.load_date AND p.load_date >= c.load_date - 56 AND (c.load_date - p.load_date) % 7 = 0
  GROUP BY ALL
), e AS (
  SELECT *, CASE WHEN len(list_filter(past, lambda x: x IS NOT NULL)) = 8 THEN list_median(past) END AS expected_count FROM h
), s AS (
  SELECT *, CASE WHEN expected_count IS NOT NULL THEN list_median(list_transform(past, lambda x: abs(x - expected_count))) END AS spread FROM e
)
SELECT load_date, actual_count, CAST(expected_count AS DOUBLE) AS expected_count, CAST(spread AS DOUBLE) AS spread,
  CASE WHEN expected_count IS NULL THEN 'SKIPPED'
    WHEN abs(actual_count - expected_count) > 0.1 * expected_count AND abs(actual_count - expected_count) > 5 * spread THEN 'FAIL'
    ELSE 'PASS' END AS status FROM s"""
