"""Reports for the business: the wide sales table, market baskets, and amounts over the last four weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.common import SILVER_CTE, silver, table
from salesmart.operators.baskets import item_pairs
from salesmart.plans import reporting
from salesmart.session import job_lakehouse, stage

# Stands for all walk-in sales, so its purchases of a day are not one person's.
HOUSE_ACCOUNT = "C0000000001"
TRAILING_DAYS = 28


def build_reporting_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored reporting table: every silver sale with the attributes of its product, store and shopper."""
    lake = job_lakehouse(spark, "build_reporting_table", sf_dir)
    dimensions = [table(spark, sf_dir, name) for name in ("products", "stores", "shoppers")]
    return reporting.publish_report(reporting.reporting_rows(stage(silver(spark, sf_dir), "report-silver"), *dimensions), lake)


WIDE_SALES_SQL = f"""WITH {SILVER_CTE}
SELECT s.transaction_id, s.sale_date, s.product_id, s.store_id, s.sale_amount, s.quantity, s.net_revenue, p.category, p.brand,
  t.region AS store_region, t.city, coalesce(e.customer_id, r.customer_id) AS shopper_id,
  CASE WHEN e.customer_id IS NOT NULL THEN e.loyalty_tier ELSE r.loyalty_tier END AS loyalty_tier
FROM silver s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN stores t ON t.store_id = s.store_id
LEFT JOIN shoppers e ON e.customer_id = s.customer_id LEFT JOIN shoppers r ON r.customer_id = upper(trim(s.customer_id))"""


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products that one shopper bought on one day: in how many baskets, and how much more often than chance."""
    rows = silver(spark, sf_dir).select(F.upper(F.trim("customer_id")).alias("customer_id"), "sale_date", "product_id")
    baskets = rows.dropna().where(F.col("customer_id") != HOUSE_ACCOUNT).distinct()
    pairs = item_pairs(stage(baskets, "baskets"), ["customer_id", "sale_date"], "product_id")
    return pairs.withColumnsRenamed({"product_id_a": "product_a", "product_id_b": "product_b"})


PRODUCT_PAIRS_SQL = f"""WITH {SILVER_CTE}, b AS (
  SELECT DISTINCT upper(trim(customer_id)) AS customer_id, sale_date, product_id FROM silver
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL AND upper(trim(customer_id)) <> '{HOUSE_ACCOUNT}'
), n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM b)),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets::DOUBLE * n.n / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b, n"""


def trailing_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the sale amounts of the four weeks up to each day, from stored sketches."""
    sketches = reporting.store_amount_sketches(silver(spark, sf_dir), job_lakehouse(spark, "trailing_amount_percentiles", sf_dir))
    return reporting.trailing_percentiles(sketches, TRAILING_DAYS, [0.5, 0.95])
