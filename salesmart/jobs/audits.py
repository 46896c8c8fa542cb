"""Audit reports over the raw sales: orphans, repeats, lateness, spellings, freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ALLOWED_REGIONS, ascii_trim, hours_between, parse_sale_date, utc_date
from salesmart.operators.quality import history_trend
from salesmart.sources import landed
from salesmart.jobs.common import AS_OF, AS_OF_SQL, missing_sql, sale_date_sql, sales, table


def orphan_product_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product ids in sales that the product dimension lacks, with row counts and first load time.

    Sales are reduced to one row per product before the anti join, so the
    join handles distinct products, not sales.
    """
    per_product = (
        sales(spark, sf_dir)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("rows"), F.min("ingested_at").alias("first_seen"))
    )
    return per_product.join(table(spark, sf_dir, "products").select("product_id"), "product_id", "left_anti")


ORPHAN_PRODUCTS_SQL = """SELECT product_id, count(*) AS rows, min(ingested_at) AS first_seen
FROM sale_records s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
GROUP BY product_id"""


def duplicate_rate_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows repeating an earlier-loaded transaction, and their share."""
    s = sales(spark, sf_dir)
    first = s.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.min("row_id").alias("_first"))
    # Rows without an id find no match and repeat nothing.
    flagged = s.join(first, "transaction_id", "left").select(
        "ingested_at", F.coalesce(F.col("row_id") > F.col("_first"), F.lit(False)).alias("_repeat")
    )
    return (
        flagged.groupBy(utc_date("ingested_at").alias("load_date"))
        .agg(F.count("*").alias("rows"), F.count_if("_repeat").alias("repeats"))
        .withColumn("repeat_share", F.col("repeats") / F.col("rows"))
    )


REPEATS_BY_LOAD_DAY_SQL = """WITH f AS (
  SELECT *, row_id > min(row_id) OVER (PARTITION BY transaction_id) AND transaction_id IS NOT NULL AS rep FROM sale_records
)
SELECT CAST(ingested_at AS DATE) AS load_date, count(*) AS rows, count(*) FILTER (WHERE rep) AS repeats,
  count(*) FILTER (WHERE rep) / count(*) AS repeat_share
FROM f GROUP BY 1"""


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per load delay in days (UTC load day minus sale day); undated rows left out."""
    d = parse_sale_date("sale_date")
    s = sales(spark, sf_dir).where(d.isNotNull())
    delay = F.datediff(utc_date("ingested_at"), d).cast("int")
    return s.groupBy(delay.alias("delay_days")).agg(F.count("*").alias("rows"))


LOAD_DELAY_SQL = f"""SELECT CAST(CAST(ingested_at AS DATE) - {sale_date_sql('sale_date')} AS INTEGER) AS delay_days, count(*) AS rows
FROM sale_records WHERE {sale_date_sql('sale_date')} IS NOT NULL GROUP BY 1"""


def null_rate_by_source_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loaded file: its modification time, rows, rows without customer and without amount."""
    s = sales(spark, sf_dir)
    per_file = s.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("sale_amount").isNull() | F.isnan("sale_amount")).alias("null_amount"),
    )
    listing = table(spark, sf_dir, "landed_files").select(F.col("path").alias("source_file"), "modified_at")
    return per_file.join(listing, "source_file", "left").select("source_file", "modified_at", "rows", "null_customer", "null_amount")


NULLS_BY_SOURCE_FILE_SQL = f"""SELECT s.source_file, l.modified_at, s.rows, s.null_customer, s.null_amount
FROM (SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
             count(*) FILTER (WHERE {missing_sql('sale_amount')}) AS null_amount
      FROM sale_records GROUP BY source_file) s
LEFT JOIN landed_files l ON l.path = s.source_file"""


def region_spelling_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each raw region spelling, its count, its trimmed upper-case form and whether that is allowed."""
    per_spelling = sales(spark, sf_dir).groupBy("region").agg(F.count("*").alias("rows"))
    cleaned = F.upper(ascii_trim("region"))
    allowed = F.coalesce(cleaned.isin([r.upper() for r in ALLOWED_REGIONS]), F.lit(False))
    return per_spelling.select("region", "rows", cleaned.alias("cleaned"), allowed.alias("allowed"))


REGION_SPELLINGS_SQL = """SELECT region, count(*) AS rows, upper(trim(region, ' ')) AS cleaned,
  coalesce(upper(trim(region, ' ')) IN ('NORTH', 'SOUTH', 'EAST', 'WEST'), false) AS allowed
FROM sale_records GROUP BY region"""


def correction_date_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions whose loaded versions carry more than one sale date."""
    s = sales(spark, sf_dir).where(F.col("transaction_id").isNotNull()).withColumn("_d", parse_sale_date("sale_date"))
    per_tx = s.groupBy("transaction_id").agg(
        F.count("*").alias("versions"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )
    return per_tx.where(F.col("first_date") < F.col("last_date"))


DATE_MOVING_TRANSACTIONS_SQL = f"""SELECT transaction_id, count(*) AS versions,
  min({sale_date_sql('sale_date')}) AS first_date, max({sale_date_sql('sale_date')}) AS last_date
FROM sale_records WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(DISTINCT {sale_date_sql('sale_date')}) >= 2"""


def freshness_by_store(spark: SparkSession, sf_dir: str, limit_hours: float = 24) -> DataFrame:
    """Per store: newest load time, hours from it to the run clock, and PASS or FAIL."""
    per_store = sales(spark, sf_dir).groupBy("store_id").agg(F.max("ingested_at").alias("latest"))
    age = hours_between(F.lit(AS_OF).cast("timestamp"), F.col("latest"))
    return per_store.select(
        "store_id",
        "latest",
        age.alias("age_hours"),
        F.when(age > F.lit(float(limit_hours)), "FAIL").otherwise("PASS").alias("status"),
    )


STORE_FRESHNESS_SQL = f"""SELECT store_id, latest, (epoch_us({AS_OF_SQL}) - epoch_us(latest)) / 3600000000.0 AS age_hours,
  CASE WHEN (epoch_us({AS_OF_SQL}) - epoch_us(latest)) / 3600000000.0 > 24 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT store_id, max(ingested_at) AS latest FROM sale_records GROUP BY store_id)"""


def store_region_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per store and raw region spelling: sale rows whose region disagrees with the store dimension.

    A row disagrees when its region, trimmed of ASCII spaces and upper-cased,
    differs from the upper-cased region of its store, or when its store has
    no region in the dimension. Rows without a region are not counted. Sales
    are reduced to one row per (store, spelling) before the join.
    """
    per_spelling = (
        sales(spark, sf_dir).where(F.col("region").isNotNull()).groupBy("store_id", "region").agg(F.count("*").alias("rows"))
    )
    stores = table(spark, sf_dir, "stores").select("store_id", F.col("region").alias("store_region"))
    joined = per_spelling.join(stores, "store_id", "left")
    differs = F.col("store_region").isNull() | (F.upper(ascii_trim("region")) != F.upper(F.col("store_region")))
    return joined.where(differs).select("store_id", "store_region", "region", "rows")


STORE_REGION_MISMATCH_SQL = """SELECT s.store_id, st.region AS store_region, s.region, count(*) AS rows
FROM sale_records s LEFT JOIN stores st ON st.store_id = s.store_id
WHERE s.region IS NOT NULL AND (st.region IS NULL OR upper(trim(s.region, ' ')) <> upper(st.region))
GROUP BY s.store_id, st.region, s.region"""


def customer_id_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer ids that match no shopper as typed but match one once trimmed and upper-cased.

    One row per such raw id with the shopper id it repairs to and its sale
    rows: the orphans a normalising load would recover. Sales are counted per
    raw id before both joins.
    """
    per_id = sales(spark, sf_dir).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("rows"))
    shoppers = table(spark, sf_dir, "shoppers").select("customer_id")
    orphans = per_id.join(shoppers, "customer_id", "left_anti").withColumn("repaired_id", F.upper(ascii_trim("customer_id")))
    known = shoppers.select(F.col("customer_id").alias("repaired_id"))
    return orphans.join(known, "repaired_id", "left_semi").select("customer_id", "repaired_id", "rows")


CUSTOMER_ID_REPAIRS_SQL = """SELECT s.customer_id, upper(trim(s.customer_id, ' ')) AS repaired_id, count(*) AS rows
FROM sale_records s
WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id)
  AND EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = upper(trim(s.customer_id, ' ')))
GROUP BY s.customer_id"""


def landing_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of every file of the landing area, listed or not; see ``landed.audit_files``."""
    loaded = sales(spark, sf_dir).select(F.col("source_file").alias("path"))
    return landed.audit_files(table(spark, sf_dir, "landed_files"), table(spark, sf_dir, "raw_lines"), loaded)


LANDING_FILE_STATUS_SQL = """WITH f AS (SELECT path, any_value(size_bytes) AS size_bytes FROM landed_files GROUP BY 1),
l AS (SELECT file_path AS path, count(*) AS lines, sum(coalesce(strlen(line), 0) + 1) AS bytes FROM raw_lines GROUP BY 1),
s AS (SELECT source_file AS path, count(*) AS loaded_rows FROM sale_records GROUP BY 1),
p AS (SELECT path FROM f UNION SELECT path FROM l UNION SELECT path FROM s)
SELECT path, CASE WHEN path NOT IN (SELECT path FROM f WHERE path IS NOT NULL) THEN 'unlisted'
  WHEN NOT regexp_full_match(path, 'landing/sales/(.*/)?[^/_.][^/]*[.](csv|json)', 's') THEN 'ignored'
  WHEN size_bytes = 0 THEN 'empty' WHEN loaded_rows > 0 THEN 'loaded' WHEN lines IS NULL THEN 'missing'
  WHEN size_bytes IS DISTINCT FROM bytes THEN 'damaged' ELSE 'ready' END AS status,
  size_bytes, coalesce(lines, 0) AS lines, coalesce(loaded_rows, 0) AS loaded_rows
FROM p LEFT JOIN f USING (path) LEFT JOIN l USING (path) LEFT JOIN s USING (path) WHERE path IS NOT NULL"""


def quality_history_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each quality check across all recorded runs: status and observed value, and how both moved."""
    return history_trend(table(spark, sf_dir, "quality_results"))


QUALITY_TREND_SQL = """WITH r AS (
  SELECT * FROM quality_results QUALIFY row_number() OVER (
    PARTITION BY run_id, check_name, column_name, rule ORDER BY checked_at DESC NULLS LAST, result_id DESC NULLS LAST) = 1)
SELECT run_id, check_name, column_name, rule, checked_at, status, observed,
  lag(status) OVER w AS previous_status, observed - lag(observed) OVER w AS observed_change
FROM r WINDOW w AS (PARTITION BY check_name, column_name, rule ORDER BY checked_at NULLS FIRST, result_id NULLS FIRST)"""
